"""Review and business queries: ratings, rankings, area look-ups and joins.

The seven original batch jobs are ``categories_in_area``, ``top_rated``,
``top_rated_details``, ``area_reviews``, ``area_reviews_distinct``,
``top_distinct_rated_details`` (here) and ``weighted_in_degree`` (graph).  Two
pairs look alike but differ on purpose: ``top_rated_details`` ranks by the mean
of all ratings and keeps winners without a business row, while
``top_distinct_rated_details`` ranks by the mean of distinct star values and
drops them; ``area_reviews`` matches a substring on trimmed ids and keeps every
review, while ``area_reviews_distinct`` matches a pattern on exact ids and
de-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.text import category_items, detail_text, trim_control
from ratingflow.operators import (
    broadcast_if_small,
    broadcast_semi_join,
    distinct_rows,
    distinct_values,
    drop_undefined,
    enrich_top_k,
    explode_list,
    filter_contains,
    filter_regex,
    global_positions,
    group_mean,
    group_mean_distinct,
    inner_join,
    lookup_join,
    one_row_per_key,
    top_k,
    trim_columns,
)
from ratingflow.operators.joins import DEFAULT_HOT_ROWS
from ratingflow.plans.sql_parts import ONE_BUSINESS_SQL, category_items_sql, trim_control_sql

BUSINESS_ORDER = ["full_address", "categories_raw"]
STANFORD_PATTERN = r"Stanford,+\s+CA"


# --- business table -------------------------------------------------------

def business_one_per_id(business: DataFrame) -> DataFrame:
    """One row per business id: the greatest address, ties by the greatest
    category text (null below any text), both from the same row."""
    return one_row_per_key(business, "business_id", BUSINESS_ORDER)


BUSINESS_ONE_PER_ID_SQL = ONE_BUSINESS_SQL


def businesses_with_address_text(business: DataFrame, text: str = "Stanford") -> DataFrame:
    """Business rows whose address contains ``text`` (case-sensitive)."""
    return filter_contains(business, "full_address", text)


BUSINESSES_WITH_ADDRESS_TEXT_SQL = """
SELECT business_id, full_address, categories_raw FROM business
WHERE contains(full_address, 'Stanford')
"""


def businesses_matching_address_pattern(business: DataFrame,
                                        pattern: str = STANFORD_PATTERN) -> DataFrame:
    """Business rows whose address contains a match of ``pattern``."""
    return filter_regex(business, "full_address", pattern)


BUSINESSES_MATCHING_ADDRESS_PATTERN_SQL = r"""
SELECT business_id, full_address, categories_raw FROM business
WHERE regexp_matches(full_address, 'Stanford,+\s+CA')
"""


def business_category_items(business: DataFrame) -> DataFrame:
    """One row per category item of each business row, with its 1-based
    position in the list."""
    items = business.select("business_id", category_items("categories_raw").alias("_items"))
    return explode_list(items, "_items", "category", position="position")


BUSINESS_CATEGORY_ITEMS_SQL = f"""
SELECT business_id, CAST(pos AS INTEGER) AS position, items[pos] AS category
FROM (SELECT business_id, items, unnest(range(1, len(items) + 1)) AS pos
      FROM (SELECT business_id, {category_items_sql('categories_raw')} AS items
            FROM business WHERE categories_raw IS NOT NULL))
"""


def business_detail_text(business: DataFrame) -> DataFrame:
    """One ``address categories`` text per business id, as detail lines show it."""
    one = business_one_per_id(business)
    return one.select("business_id", detail_text("full_address", "categories_raw").alias("details"))


BUSINESS_DETAIL_TEXT_SQL = f"""
SELECT business_id, coalesce(full_address, '') || ' ' || coalesce(categories_raw, '') AS details
FROM ({ONE_BUSINESS_SQL})
"""


def categories_in_area(business: DataFrame, area: str = "Palo Alto") -> DataFrame:
    """Sorted distinct category names of businesses whose address contains
    ``area``.  The filter reaches the Parquet scan; the distinct aggregates
    partially before its shuffle."""
    rows = filter_contains(business.select("full_address", "categories_raw"), "full_address", area)
    items = rows.select(F.explode(category_items("categories_raw")).alias("category"))
    return items.distinct().orderBy("category")


CATEGORIES_IN_AREA_SQL = f"""
SELECT DISTINCT unnest({category_items_sql('categories_raw')}) AS category
FROM business WHERE contains(full_address, 'Palo Alto')
ORDER BY category
"""


# --- review table ----------------------------------------------------------

def business_rating_stats(review: DataFrame) -> DataFrame:
    """Per business id: all rows, rated rows, star sum and mean."""
    stats = group_mean(review.select("business_id", "stars"), "business_id", "stars")
    return stats.select("business_id", F.col("rows").alias("review_rows"),
                        F.col("rated").alias("rated_rows"), F.col("sum").alias("star_sum"),
                        F.col("mean").alias("avg_stars"))


BUSINESS_RATING_STATS_SQL = """
SELECT business_id, count(*) AS review_rows, count(stars) AS rated_rows,
       sum(stars) AS star_sum, avg(stars) AS avg_stars
FROM review GROUP BY business_id
"""


def business_distinct_mean(review: DataFrame) -> DataFrame:
    """Per business id: number and mean of its distinct star values."""
    stats = group_mean_distinct(review.select("business_id", "stars"), "business_id", "stars")
    return stats.select("business_id", "distinct_values",
                        F.col("distinct_mean").alias("avg_distinct_stars"))


BUSINESS_DISTINCT_MEAN_SQL = """
SELECT business_id, count(DISTINCT stars) AS distinct_values,
       avg(DISTINCT stars) AS avg_distinct_stars
FROM review GROUP BY business_id
"""


def rated_means(review: DataFrame) -> DataFrame:
    """``business_id, avg_stars, rated_reviews`` for businesses with a rating."""
    stats = group_mean(review.select("business_id", "stars"), "business_id", "stars")
    return drop_undefined(stats, "mean").select(
        "business_id", F.col("mean").alias("avg_stars"), F.col("rated").alias("rated_reviews"))


def top_rated(review: DataFrame, k: int = 10) -> DataFrame:
    """The k businesses with the highest mean rating, best first; ties by id."""
    return top_k(rated_means(review), "avg_stars", "business_id", k).select("business_id", "avg_stars")


TOP_RATED_SQL = """
SELECT business_id, avg(stars) AS avg_stars FROM review
GROUP BY business_id HAVING count(stars) > 0
ORDER BY avg_stars DESC, business_id LIMIT 10
"""


def businesses_ranked_by_mean(review: DataFrame) -> DataFrame:
    """Every rated business with its 1-based place by mean descending, id ascending."""
    means = rated_means(review).select("business_id", "avg_stars")
    ranked = global_positions(means, [F.col("avg_stars").desc(), F.col("business_id").asc()])
    return ranked.select("business_id", "avg_stars", F.col("position").cast("bigint"))


BUSINESSES_RANKED_BY_MEAN_SQL = """
SELECT business_id, avg_stars,
       row_number() OVER (ORDER BY avg_stars DESC, business_id) AS position
FROM (SELECT business_id, avg(stars) AS avg_stars FROM review
      GROUP BY business_id HAVING count(stars) > 0)
"""


def reviewed_business_ids(review: DataFrame) -> DataFrame:
    return distinct_values(review, "business_id")


REVIEWED_BUSINESS_IDS_SQL = "SELECT DISTINCT business_id FROM review"


def distinct_reviews(review: DataFrame) -> DataFrame:
    return distinct_rows(review.select("review_id", "user_id", "business_id", "stars"))


DISTINCT_REVIEWS_SQL = "SELECT DISTINCT review_id, user_id, business_id, stars FROM review"


def trimmed_review_keys(review: DataFrame) -> DataFrame:
    """Review rows with user and business ids trimmed of U+0000 to U+0020."""
    return trim_columns(review.select("review_id", "user_id", "business_id", "stars"),
                        "user_id", "business_id")


TRIMMED_REVIEW_KEYS_SQL = f"""
SELECT review_id, {trim_control_sql('user_id')} AS user_id,
       {trim_control_sql('business_id')} AS business_id, stars FROM review
"""


def star_histogram_per_business(review: DataFrame) -> DataFrame:
    """Per business id: rows per star value 1 to 5, unrated rows and other values."""
    s = F.col("stars")
    counts = [F.count(F.when(s == v, 1)).alias(f"stars_{v}") for v in range(1, 6)]
    other = F.count(F.when(s.isNotNull() & ~s.isin(1.0, 2.0, 3.0, 4.0, 5.0), 1)).alias("other")
    return review.groupBy("business_id").agg(*counts, F.count(F.when(s.isNull(), 1)).alias("unrated"), other)


STAR_HISTOGRAM_PER_BUSINESS_SQL = """
SELECT business_id,
       count(*) FILTER (WHERE stars = 1.0) AS stars_1, count(*) FILTER (WHERE stars = 2.0) AS stars_2,
       count(*) FILTER (WHERE stars = 3.0) AS stars_3, count(*) FILTER (WHERE stars = 4.0) AS stars_4,
       count(*) FILTER (WHERE stars = 5.0) AS stars_5, count(*) FILTER (WHERE stars IS NULL) AS unrated,
       count(*) FILTER (WHERE stars NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS other
FROM review GROUP BY business_id
"""


def distinct_reviewers_per_business(review: DataFrame) -> DataFrame:
    """Exact number of distinct user ids per business id.  The distinct pairs
    are shuffled on (business, user), which spreads a hot business."""
    return review.groupBy("business_id").agg(F.count_distinct("user_id").alias("reviewers"))


DISTINCT_REVIEWERS_PER_BUSINESS_SQL = """
SELECT business_id, count(DISTINCT user_id) AS reviewers FROM review GROUP BY business_id
"""


# --- joins of reviews and businesses ---------------------------------------

def review_business_pairs(business: DataFrame, review: DataFrame) -> DataFrame:
    """Every (review row, business row) pair with equal business id."""
    return inner_join(review, business.select("business_id", "full_address", "categories_raw"),
                      "business_id").select(
        "review_id", "user_id", "business_id", "stars", "full_address", "categories_raw")


REVIEW_BUSINESS_PAIRS_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars, b.full_address, b.categories_raw
FROM review r JOIN business b USING (business_id)
"""


def reviews_with_business_details(business: DataFrame, review: DataFrame,
                                  hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every review row once, with its business's address and categories
    (one business row per id), empty text where unknown.  Businesses with at
    least ``hot_rows`` reviews are split over several tasks."""
    cols = ["review_id", "user_id", "business_id", "stars"]
    return lookup_join(review.select(*cols), business, "business_id", BUSINESS_ORDER, hot_rows=hot_rows)


REVIEWS_WITH_BUSINESS_DETAILS_SQL = f"""
SELECT r.review_id, r.user_id, r.business_id, r.stars,
       coalesce(b.full_address, '') AS full_address, coalesce(b.categories_raw, '') AS categories_raw
FROM review r LEFT JOIN ({ONE_BUSINESS_SQL}) b USING (business_id)
"""


def reviews_without_business(business: DataFrame, review: DataFrame) -> DataFrame:
    """Review rows whose business id matches no business row exactly."""
    return review.select("review_id", "user_id", "business_id", "stars").join(
        business.select("business_id"), "business_id", "left_anti").select(
        "review_id", "user_id", "business_id", "stars")


REVIEWS_WITHOUT_BUSINESS_SQL = """
SELECT review_id, user_id, business_id, stars FROM review
WHERE business_id NOT IN (SELECT business_id FROM business)
"""


def businesses_without_reviews(business: DataFrame, review: DataFrame) -> DataFrame:
    """Distinct business ids that no review names."""
    return business.select("business_id").distinct().join(
        review.select("business_id").distinct(), "business_id", "left_anti")


BUSINESSES_WITHOUT_REVIEWS_SQL = """
SELECT DISTINCT business_id FROM business
WHERE business_id NOT IN (SELECT business_id FROM review)
"""


def top_rated_details(business: DataFrame, review: DataFrame, k: int = 10) -> DataFrame:
    """Address and categories of the ``top_rated`` winners, best first.

    Winners without a business row are kept with empty details.  The business
    table is only scanned: it is semi-joined to the broadcast winners (at most
    k ids) before being collapsed to one row per id.
    """
    winners = top_k(rated_means(review), "avg_stars", "business_id", k).select("business_id", "avg_stars")
    candidates = business.join(F.broadcast(winners.select("business_id")), "business_id", "left_semi")
    details = lookup_join(winners, candidates, "business_id", BUSINESS_ORDER, hot_rows=None)
    return details.orderBy(F.col("avg_stars").desc(), F.col("business_id").asc()).select(
        "business_id", "full_address", "categories_raw")


TOP_RATED_DETAILS_SQL = f"""
SELECT t.business_id, coalesce(b.full_address, '') AS full_address,
       coalesce(b.categories_raw, '') AS categories_raw
FROM ({TOP_RATED_SQL}) t LEFT JOIN ({ONE_BUSINESS_SQL}) b USING (business_id)
ORDER BY t.avg_stars DESC, t.business_id
"""


def area_keys(business: DataFrame, area: str) -> DataFrame:
    """Trimmed business ids of rows whose address contains ``area``."""
    rows = filter_contains(business.select("business_id", "full_address"), "full_address", area)
    return rows.select(trim_control("business_id").alias("_key"))


def area_reviews(business: DataFrame, review: DataFrame, area: str = "Stanford",
                 max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """User and rating of every review of a business whose address contains
    ``area``, comparing ids trimmed of blanks and control characters.

    A left semi join against the (measured, then broadcast) key set: reviews
    are probed where they are read, never shuffled, and never multiplied.
    """
    probe = review.select("user_id", "stars", trim_control("business_id").alias("_key"))
    return broadcast_semi_join(probe, area_keys(business, area), "_key",
                               max_broadcast_rows).select("user_id", "stars")


AREA_REVIEWS_SQL = f"""
SELECT user_id, stars FROM review
WHERE {trim_control_sql('business_id')} IN
      (SELECT {trim_control_sql('business_id')} FROM business WHERE contains(full_address, 'Stanford'))
"""


def area_reviews_distinct(business: DataFrame, review: DataFrame,
                          pattern: str = STANFORD_PATTERN,
                          max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """De-duplicated (user, stars) of reviews of businesses whose address
    matches ``pattern``, in business id order.

    Matching business rows join reviews on the exact id (every pair kept), the
    five-column combinations are de-duplicated, then sorted by business id
    before the id is dropped.  Order within one business is free, so user and
    stars break ties: the range sort can then split a business that holds a
    large share of the reviews over several tasks.
    """
    matching = filter_regex(business.select("business_id", "full_address", "categories_raw"),
                            "full_address", pattern)
    pairs = review.select("business_id", "user_id", "stars").join(
        broadcast_if_small(matching, max_broadcast_rows), "business_id", "inner")
    combos = distinct_rows(pairs.select("business_id", "full_address", "categories_raw",
                                        "user_id", "stars"))
    return combos.orderBy("business_id", "user_id", "stars").select("user_id", "stars")


AREA_REVIEWS_DISTINCT_SQL = r"""
SELECT user_id, stars
FROM (SELECT DISTINCT business_id, full_address, categories_raw, user_id, stars
      FROM business JOIN review USING (business_id)
      WHERE regexp_matches(full_address, 'Stanford,+\s+CA'))
ORDER BY business_id
"""


def distinct_mean_winners(review: DataFrame, k: int = 10) -> DataFrame:
    """Top k business ids by the mean of their distinct star values."""
    means = group_mean_distinct(review.select("business_id", "stars"), "business_id", "stars")
    rated = drop_undefined(means, "distinct_mean").select(
        "business_id", F.col("distinct_mean").alias("avg_stars"))
    return top_k(rated, "avg_stars", "business_id", k)


def top_distinct_rated_details(business: DataFrame, review: DataFrame, k: int = 10) -> DataFrame:
    """Top k by mean of distinct star values, with address and categories, in
    business id order.  A winner without a business row uses up its slot; one
    with several differing rows gives one row per distinct detail pair."""
    winners = distinct_mean_winners(review, k)
    joined = enrich_top_k(winners, business.select("business_id", "full_address", "categories_raw"),
                          "business_id")
    return distinct_rows(joined.select("business_id", "full_address", "categories_raw", "avg_stars")) \
        .orderBy("business_id")


TOP_DISTINCT_RATED_DETAILS_SQL = """
SELECT DISTINCT business_id, full_address, categories_raw, avg_stars
FROM (SELECT business_id, avg(DISTINCT stars) AS avg_stars FROM review
      GROUP BY business_id HAVING count(stars) > 0
      ORDER BY avg_stars DESC, business_id LIMIT 10) t
JOIN business USING (business_id)
ORDER BY business_id
"""


def area_top_rated(business: DataFrame, review: DataFrame, area: str = "Palo Alto",
                   k: int = 10) -> DataFrame:
    """The k highest-rated businesses among those with an address containing
    ``area``: ratings are aggregated first, so only one row per business meets
    the (measured, then broadcast) area key set."""
    ids = filter_contains(business.select("business_id", "full_address"), "full_address", area) \
        .select("business_id").distinct()
    means = rated_means(review)
    qualifying = means.join(broadcast_if_small(ids), "business_id", "left_semi")
    return top_k(qualifying, "avg_stars", "business_id", k)


AREA_TOP_RATED_SQL = """
SELECT business_id, avg(stars) AS avg_stars, count(stars) AS rated_reviews FROM review
WHERE business_id IN (SELECT business_id FROM business WHERE contains(full_address, 'Palo Alto'))
GROUP BY business_id HAVING count(stars) > 0
ORDER BY avg_stars DESC, business_id LIMIT 10
"""


# --- approximate summaries ---------------------------------------------------------------

def approx_distinct_reviewers_per_business(review: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct user ids per business id from a mergeable HLL
    sketch (one pass, partial aggregation, so a hot business costs one
    sketch per task).  With ``lg_k=14`` the relative error is about 1%, and
    small counts are exact because the sketch keeps exact coupons until it
    fills."""
    sketch = F.hll_sketch_agg(F.col("user_id"), lg_k)
    return review.groupBy("business_id").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("reviewers_estimate"))


def approx_review_count_quantiles(review: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact number of businesses and largest review count, and approximate
    50th/90th/99th percentiles of review rows per business (rank error at most
    ``1 / accuracy`` of the businesses; each value occurs in the data)."""
    counts = review.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return counts.agg(F.count(F.lit(1)).alias("businesses"), F.max("n").alias("max_reviews"),
                      q.alias("q")).select(
        "businesses", "max_reviews", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))
