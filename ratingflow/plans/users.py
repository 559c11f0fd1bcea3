"""Reviewer queries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.text import url_user
from ratingflow.operators import broadcast_if_small, hot_key_join, one_row_per_key, top_k
from ratingflow.operators.joins import DEFAULT_HOT_ROWS
from ratingflow.plans.reviews import area_keys
from ratingflow.functions.text import trim_control
from ratingflow.plans.sql_parts import trim_control_sql
from ratingflow.session import stored

_BLOCK_USERS = 4 << 20  # reviewers in the sets of one block of businesses
_LEAST_BLOCKS = 6  # 21 tasks, however few reviews there are
_PAIRS_AT_ONCE = 2 << 20  # pairs of businesses in memory at once


def user_review_stats(review: DataFrame) -> DataFrame:
    """Per user id: all rows, rated rows, mean stars and distinct businesses."""
    return review.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_rows"), F.count("stars").alias("rated_rows"),
        F.avg("stars").alias("avg_stars"), F.count_distinct("business_id").alias("businesses"))


USER_REVIEW_STATS_SQL = """
SELECT user_id, count(*) AS review_rows, count(stars) AS rated_rows, avg(stars) AS avg_stars,
       count(DISTINCT business_id) AS businesses
FROM review GROUP BY user_id
"""


def reviewer_names(reviewer: DataFrame) -> DataFrame:
    """Greatest non-null name per user id (null when there is none)."""
    return reviewer.groupBy("user_id").agg(F.max("name").alias("name"))


def top_reviewers(review: DataFrame, reviewer: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most review rows, with their display name."""
    counts = review.groupBy("user_id").agg(F.count(F.lit(1)).alias("review_rows"))
    top = top_k(counts, "review_rows", "user_id", k)
    names = reviewer.join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    return top.join(reviewer_names(names), "user_id", "left") \
              .orderBy(F.col("review_rows").desc(), F.col("user_id").asc()) \
              .select("user_id", "review_rows", "name")


TOP_REVIEWERS_SQL = """
SELECT t.user_id, t.review_rows, n.name
FROM (SELECT user_id, count(*) AS review_rows FROM review GROUP BY user_id
      ORDER BY review_rows DESC, user_id LIMIT 10) t
LEFT JOIN (SELECT user_id, max(name) AS name FROM reviewer GROUP BY user_id) n USING (user_id)
ORDER BY t.review_rows DESC, t.user_id
"""


def reviewer_one_per_id(reviewer: DataFrame) -> DataFrame:
    """One reviewer row per user id: greatest name, ties by greatest url."""
    return one_row_per_key(reviewer, "user_id", ["name", "url"])


REVIEWER_ONE_PER_ID_SQL = """
SELECT user_id, name, url FROM reviewer
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY name DESC NULLS LAST, url DESC NULLS LAST) = 1
"""


def reviewer_url_mismatch(reviewer: DataFrame) -> DataFrame:
    """Reviewer rows whose profile link is missing or names another user."""
    named = reviewer.select("user_id", "url", url_user("url").alias("url_user"))
    return named.filter(F.col("url_user").isNull() | (F.col("url_user") != F.col("user_id")))


REVIEWER_URL_MISMATCH_SQL = """
SELECT user_id, url, url_user FROM (
  SELECT user_id, url,
         CASE WHEN strpos(url, 'userid=') > 0
              THEN split_part(substr(url, strpos(url, 'userid=') + 7), '&', 1) END AS url_user
  FROM reviewer)
WHERE url_user IS NULL OR url_user <> user_id
"""


def area_reviews_with_names(business: DataFrame, review: DataFrame, reviewer: DataFrame,
                            area: str = "Stanford", hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Reviews of businesses whose address contains ``area`` (trimmed ids, as
    in ``area_reviews``), with the reviewer's greatest display name."""
    # the review id spreads the rows of one reviewer over all sub-keys of the name join
    probe = review.select("review_id", "user_id", "stars", trim_control("business_id").alias("_key"))
    keys = broadcast_if_small(area_keys(business, area).distinct())
    rows = probe.join(keys, "_key", "left_semi").select("review_id", "user_id", "stars")
    named = hot_key_join(rows, reviewer_names(reviewer), "user_id", "left", hot_rows)
    return named.select("user_id", "stars", "name")


AREA_REVIEWS_WITH_NAMES_SQL = f"""
SELECT r.user_id, r.stars, n.name
FROM review r LEFT JOIN (SELECT user_id, max(name) AS name FROM reviewer GROUP BY user_id) n USING (user_id)
WHERE {trim_control_sql('r.business_id')} IN
      (SELECT {trim_control_sql('business_id')} FROM business WHERE contains(full_address, 'Stanford'))
"""


def user_rating_deviation(review: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per user: rated rows and the mean of (stars - that business's mean).

    Reviews are reduced to (user, business) counts and sums first, so the
    business means meet one row per pair instead of one per review."""
    rated = review.filter(F.col("stars").isNotNull())
    means = rated.groupBy("business_id").agg(F.avg("stars").alias("mean"))
    pairs = rated.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"),
                                                         F.sum("stars").alias("s"))
    joined = hot_key_join(pairs, means, "business_id", "inner", hot_rows)
    return joined.groupBy("user_id").agg(
        F.sum("n").alias("rated_rows"),
        (F.sum(F.col("s") - F.col("n") * F.col("mean")) / F.sum("n")).alias("avg_deviation"))


USER_RATING_DEVIATION_SQL = """
SELECT r.user_id, count(*) AS rated_rows, avg(r.stars - m.mean) AS avg_deviation
FROM review r JOIN (SELECT business_id, avg(stars) AS mean FROM review
                    WHERE stars IS NOT NULL GROUP BY business_id) m USING (business_id)
WHERE r.stars IS NOT NULL
GROUP BY r.user_id
"""


def business_coreview_pairs(review: DataFrame, m: int = 3, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Pairs of businesses whose reviewer sets share at least ``m`` users,
    with the shared count and the Jaccard index, exactly.

    Users are numbered by how many businesses they reviewed, rarest first, and
    businesses are dealt into blocks.  Every two blocks meet in one task, which
    counts what their businesses share (``_shared_reviewers``), so only the
    reviewer sets are shuffled and no pair before it is known to be a result.
    """
    if m < 1:
        raise ValueError("m must be at least 1")
    pairs = stored(review.select("business_id", "user_id").distinct(), "reviewed")
    users = stored(pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("f")).repartitionByRange("f", "user_id")
                   .sortWithinPartitions("f", "user_id").select("user_id", F.monotonically_increasing_id().alias("user")), "users")
    sets = stored(hot_key_join(pairs, users, "user_id", "inner", hot_rows)
                  .groupBy("business_id").agg(F.collect_list("user").alias("users")).filter(F.size("users") >= m), "reviewer-sets")
    total = sets.agg(F.sum(F.size("users").cast("bigint"))).first()[0] or 0
    blocks = max(_LEAST_BLOCKS, total // _BLOCK_USERS + 1)
    own, other = F.col("own"), F.col("other")
    return sets.withColumn("own", F.pmod(F.xxhash64("business_id"), F.lit(blocks)).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .select(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), (own <= other).alias("left"),
                (own >= other).alias("right"), "business_id", "users") \
        .groupBy("i", "j").applyInArrow(lambda block: _shared_reviewers(block, m),
                                        "business_a string, business_b string, shared_users bigint, jaccard double")


def _shared_reviewers(block: pa.Table, m: int) -> pa.Table:
    """The pairs of a left and a right business of ``block`` that share ``m`` users.

    The ``m - 1`` most frequent reviewers of a business are its suffix, the rest
    its prefix.  Two businesses sharing ``m`` reviewers share one in their
    prefixes, as the rarest shared one has ``m - 1`` shared ones after it.  So
    only rare reviewers bring businesses together; whether a pair also shares
    reviewers of a suffix is looked up.
    """
    # in binary order, so that the first of two businesses is the smaller
    block = block.take(pa.array(np.argsort(np.array([name.encode() for name in block["business_id"].to_pylist()], object))))
    names, lists = block["business_id"].combine_chunks(), block["users"].combine_chunks()
    left, right = (block[side].to_numpy() for side in ("left", "right"))
    sizes = np.diff(lists.offsets.to_numpy())
    distinct, user = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    n, span = len(names), len(distinct)
    known = np.sort(np.repeat(np.arange(n), sizes) * span + user)  # business and user in one number
    ends = np.cumsum(sizes)
    suffix = [known[ends - i] % span for i in range(1, m)]
    owner, user = np.divmod(known, span)
    prefix = np.arange(len(known)) < ends[owner] - (m - 1)
    meeting = np.flatnonzero(prefix & right[owner])
    meeting = meeting[np.argsort(user[meeting], kind="stable")]
    asking = np.flatnonzero(prefix & left[owner])
    first = np.searchsorted(user[meeting], user[asking])
    met = np.searchsorted(user[meeting], user[asking], "right") - first
    upto = np.concatenate([[0], np.cumsum(met)])
    owners = np.flatnonzero(np.diff(owner[asking], prepend=-1))  # where the rows of each business start
    found = []
    start = 0
    while start < len(asking):
        later = owners[(owners > start)]
        stop = later[max(np.searchsorted(upto[later], upto[start] + _PAIRS_AT_ONCE) - 1, 0)] if len(later) \
            and upto[-1] - upto[start] > _PAIRS_AT_ONCE else len(asking)
        times = met[start:stop]
        at = np.arange(times.sum()) + np.repeat(first[start:stop] - (upto[start:stop] - upto[start]), times)
        x, y = np.repeat(owner[asking[start:stop]], times), owner[meeting[at]]
        both = left[y] & right[x]  # met from both sides
        pair, shared = np.unique((np.minimum(x, y) * n + np.maximum(x, y))[(x != y) & (~both | (x < y))], return_counts=True)
        a, b = np.divmod(pair, n)
        for common in suffix:
            shared += _among(known, b * span + common[a])
            shared += _among(known, a * span + common[b]) & (common[b] < suffix[-1][a])
        enough = shared >= m
        found.append((a[enough], b[enough], shared[enough]))
        start = stop
    a, b, shared = (np.concatenate([f[i] for f in found] or [np.array([], np.int64)]) for i in range(3))
    return pa.table({"business_a": names.take(pa.array(a)), "business_b": names.take(pa.array(b)), "shared_users": shared,
                     "jaccard": shared / (sizes[a] + sizes[b] - shared)})


def _among(known: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Which of ``asked`` are in the sorted ``known``."""
    return known[np.minimum(np.searchsorted(known, asked), len(known) - 1)] == asked


BUSINESS_COREVIEW_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT business_id, user_id FROM review),
s AS (SELECT business_id, count(*) AS n FROM p GROUP BY business_id)
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS shared_users,
       count(*) / (sa.n + sb.n - count(*)) AS jaccard
FROM p a JOIN p b ON a.user_id = b.user_id AND a.business_id < b.business_id
JOIN s sa ON sa.business_id = a.business_id JOIN s sb ON sb.business_id = b.business_id
GROUP BY a.business_id, b.business_id, sa.n, sb.n
HAVING count(*) >= 3
"""
