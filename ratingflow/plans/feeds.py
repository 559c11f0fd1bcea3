"""Intake of dropped review and business files.

Feed rows are raw lines of files that landed in the intake folder.  Lines are
validated, never trusted: the valid ones become typed rows that keep their
file name, line number and arrival time, the rest go to a quarantine with the
reason.  Merges into the main tables pick the latest line per id and publish
a complete new table version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.text import file_date_from_path, trim_control
from ratingflow.operators import broadcast_if_small, one_row_per_key
from ratingflow.operators.joins import share_join
from ratingflow.session import stored
from ratingflow.sources import versions
from ratingflow.sources.feeds import classify_business_lines, classify_review_lines
from ratingflow.plans.sql_parts import (
    BUSINESS_FEED_CLASSIFIED_SQL,
    ONE_BUSINESS_SQL,
    REVIEW_FEED_CLASSIFIED_SQL,
    trim_control_sql,
)

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars"]
BUSINESS_COLUMNS = ["business_id", "full_address", "categories_raw"]
PROVENANCE = ["file_name", "line_no", "received_at"]
ARRIVAL = ["received_at", "file_name", "line_no"]  # in the order in which lines win


def load_review_feed(feed: DataFrame) -> DataFrame:
    """Typed reviews of every valid feed line, with where each came from."""
    c = classify_review_lines(feed)
    return c.filter(F.col("reason").isNull()).select(*REVIEW_COLUMNS, *PROVENANCE)


LOAD_REVIEW_FEED_SQL = f"""
SELECT review_id, user_id, business_id, stars, file_name, line_no, received_at
FROM ({REVIEW_FEED_CLASSIFIED_SQL}) WHERE reason IS NULL
"""


def review_feed_rejects(feed: DataFrame) -> DataFrame:
    """Every invalid feed line, unchanged, with the first failed check."""
    c = classify_review_lines(feed)
    return c.filter(F.col("reason").isNotNull()).select(*PROVENANCE, "line", "reason")


REVIEW_FEED_REJECTS_SQL = f"""
SELECT file_name, line_no, received_at, line, reason
FROM ({REVIEW_FEED_CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""


def load_business_feed(feed: DataFrame) -> DataFrame:
    c = classify_business_lines(feed)
    return c.filter(F.col("reason").isNull()).select(*BUSINESS_COLUMNS, *PROVENANCE)


LOAD_BUSINESS_FEED_SQL = f"""
SELECT business_id, full_address, categories_raw, file_name, line_no, received_at
FROM ({BUSINESS_FEED_CLASSIFIED_SQL}) WHERE reason IS NULL
"""


def business_feed_rejects(feed: DataFrame) -> DataFrame:
    c = classify_business_lines(feed)
    return c.filter(F.col("reason").isNotNull()).select(*PROVENANCE, "line", "reason")


BUSINESS_FEED_REJECTS_SQL = f"""
SELECT file_name, line_no, received_at, line, reason
FROM ({BUSINESS_FEED_CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""


def redelivered_feed_files(feed: DataFrame, suffix: str = ".retry") -> DataFrame:
    """Every re-delivered file (name ending in ``suffix``) against its original:
    arrival of both, hours between them, line counts, and whether the copy's
    lines equal the original's line for line.  Only re-delivered files and
    their originals are compared (a semi join on the original names), and
    lines are matched on (original name, line number)."""
    retry = feed.filter(F.col("file_name").endswith(suffix)).select(
        F.expr(f"substring(file_name, 1, length(file_name) - {len(suffix)})").alias("original"),
        "line_no", F.col("received_at").alias("t_retry"), F.col("line").alias("l_retry"))
    names = retry.select("original").distinct()
    orig = feed.join(names, feed["file_name"] == names["original"], "left_semi").select(
        F.col("file_name").alias("original"), "line_no", F.col("received_at").alias("t_orig"),
        F.col("line").alias("l_orig"))
    both = retry.join(orig, ["original", "line_no"], "full_outer")
    per_file = both.groupBy("original").agg(
        F.min("t_orig").alias("original_received_at"), F.min("t_retry").alias("retry_received_at"),
        F.count("l_orig").alias("original_lines"), F.count("l_retry").alias("retry_lines"),
        F.count(F.when(~F.col("l_orig").eqNullSafe(F.col("l_retry")), 1)).alias("differing"))
    hours = (F.unix_micros("retry_received_at") - F.unix_micros("original_received_at")) / F.lit(3_600_000_000)
    return per_file.select(
        F.col("original").alias("file_name"), "original_received_at", "retry_received_at",
        hours.alias("hours_later"), "original_lines", "retry_lines",
        ((F.col("differing") == 0) & (F.col("original_lines") > 0)).alias("identical"))


REDELIVERED_FEED_FILES_SQL = """
WITH r AS (SELECT substr(file_name, 1, length(file_name) - 6) AS original, line_no,
                  received_at AS t_retry, line AS l_retry
           FROM review_feed WHERE ends_with(file_name, '.retry')),
o AS (SELECT file_name AS original, line_no, received_at AS t_orig, line AS l_orig
      FROM review_feed WHERE file_name IN (SELECT original FROM r)),
b AS (SELECT * FROM r FULL OUTER JOIN o USING (original, line_no))
SELECT original AS file_name, min(t_orig) AS original_received_at, min(t_retry) AS retry_received_at,
       (epoch_us(min(t_retry)) - epoch_us(min(t_orig))) / 3600000000 AS hours_later,
       count(l_orig) AS original_lines, count(l_retry) AS retry_lines,
       count(*) FILTER (WHERE l_orig IS DISTINCT FROM l_retry) = 0 AND count(l_orig) > 0 AS identical
FROM b GROUP BY original
"""


def read_review_files_strict(feed: DataFrame, files: Sequence[str] | None = None) -> DataFrame:
    """Typed rows of the chosen files if every line is a valid review line.

    Any invalid line of a chosen file (headers and blank lines included) fails
    the job with an error naming its file and line; the check is part of the
    row filter that also picks the files, so no optimizer reordering can run
    it on other files, and a write of the result aborts before its commit and
    leaves no output.
    """
    c = classify_review_lines(feed)
    chosen = F.lit(True) if files is None else F.col("file_name").isin(list(files))
    message = F.concat(F.lit("malformed review line ("), F.col("reason"), F.lit(") in "),
                       F.col("file_name"), F.lit(" line "), F.col("line_no").cast("string"))
    guard = F.when(chosen & F.col("reason").isNotNull(), F.raise_error(message)).otherwise(chosen)
    return c.filter(guard).select(*REVIEW_COLUMNS)


def refused_review_files(feed: DataFrame) -> DataFrame:
    """Every file that holds an invalid line, with the first such line, its
    number and the reason."""
    bad = classify_review_lines(feed).filter(F.col("reason").isNotNull())
    first = F.min(F.struct("line_no", "line", "reason")).alias("_first")
    return bad.groupBy("file_name").agg(first).select("file_name", "_first.*")


def accept_whole_review_files(feed: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """Typed rows of the files in which every line is a valid review line; a
    file with any invalid line gives no rows.  ``refused`` is the stored
    result of ``refused_review_files`` where the caller keeps it."""
    refused = stored(refused_review_files(feed), "refused-files") if refused is None else refused
    return classify_review_lines(feed).join(broadcast_if_small(refused.select("file_name")), "file_name", "left_anti") \
        .select("file_name", "line_no", *REVIEW_COLUMNS)


ACCEPT_WHOLE_REVIEW_FILES_SQL = f"""
WITH c AS ({REVIEW_FEED_CLASSIFIED_SQL})
SELECT file_name, line_no, review_id, user_id, business_id, stars FROM c
WHERE file_name NOT IN (SELECT file_name FROM c WHERE reason IS NOT NULL)
"""


def never_arrived(rows: DataFrame) -> DataFrame:
    """Stored rows with empty arrival columns, which compare lowest."""
    return rows.withColumns({"received_at": F.lit(None).cast("timestamp"), "file_name": F.lit(None).cast("string"),
                             "line_no": F.lit(None).cast("int")})


def keep_latest(rows: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """One row per key: the greatest received_at, file_name, line_no, then
    fields.  Merging rows that were merged before changes nothing."""
    kept = [*ARRIVAL, *fields]
    return rows.groupBy(key).agg(F.max(F.struct(*kept)).alias("_b")).select(key, *[F.col("_b")[c].alias(c) for c in kept])


def _merge(base: DataFrame, valid: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    columns = [key, *fields, *ARRIVAL]
    both = never_arrived(base.select(key, *fields)).select(columns).unionByName(valid.select(columns))
    return keep_latest(both, key, fields).select(key, *fields, F.col("received_at").alias("updated_at"))


def upsert_business(business: DataFrame, feed: DataFrame) -> DataFrame:
    """Business table after merging valid feed lines, latest line per id
    winning; untouched ids keep one stored row and a null ``updated_at``."""
    return _merge(business, load_business_feed(feed), "business_id", BUSINESS_COLUMNS[1:])


UPSERT_BUSINESS_SQL = f"""
WITH upd AS (
  SELECT business_id, full_address, categories_raw, received_at AS updated_at
  FROM ({LOAD_BUSINESS_FEED_SQL})
  QUALIFY row_number() OVER (PARTITION BY business_id
                             ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1)
SELECT business_id, full_address, categories_raw, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM ({ONE_BUSINESS_SQL}) b WHERE business_id NOT IN (SELECT business_id FROM upd)
UNION ALL SELECT * FROM upd
"""


def upsert_reviews(review: DataFrame, feed: DataFrame) -> DataFrame:
    """Review table after merging valid feed lines by review id, the latest
    line winning (re-ratings included); other ids keep their greatest stored
    (user, business, stars) row."""
    return _merge(review, load_review_feed(feed), "review_id", REVIEW_COLUMNS[1:])


UPSERT_REVIEWS_SQL = f"""
WITH upd AS (
  SELECT review_id, user_id, business_id, stars, received_at AS updated_at
  FROM ({LOAD_REVIEW_FEED_SQL})
  QUALIFY row_number() OVER (PARTITION BY review_id
                             ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1)
SELECT review_id, user_id, business_id, stars, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM review
WHERE review_id NOT IN (SELECT review_id FROM upd)
QUALIFY row_number() OVER (PARTITION BY review_id
                           ORDER BY user_id DESC, business_id DESC, stars DESC NULLS LAST) = 1
UNION ALL SELECT * FROM upd
"""


def business_change_history(business: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each business's address and categories with the time it
    was in force.

    The stored row comes first, without a start; each arrival time with valid
    lines gives a further state (greatest file name, then line number).
    Neighbouring states with equal details are one version, and a return to
    earlier details is a new one.  A business has at most one state per arrival
    time, so repeated lines are gone before its versions are numbered.
    """
    details = BUSINESS_COLUMNS[1:]
    first = one_row_per_key(business, "business_id", details).select(
        "business_id", F.lit(None).cast("timestamp").alias("valid_from"), *details)
    later = load_business_feed(feed).groupBy("business_id", F.col("received_at").alias("valid_from")).agg(
        F.max(F.struct("file_name", "line_no", *details)).alias("_b")).select(
        "business_id", "valid_from", *[F.col("_b")[c].alias(c) for c in details])
    in_time = Window.partitionBy("business_id").orderBy(F.col("valid_from").asc_nulls_first())
    same = F.struct(*details).eqNullSafe(F.lag(F.struct(*details)).over(in_time))
    starts = first.unionByName(later).withColumn("_same", same).filter(~F.col("_same"))
    return starts.select("business_id", F.row_number().over(in_time).alias("version"), *details, "valid_from",
                         F.lead("valid_from").over(in_time).alias("valid_to"))


BUSINESS_CHANGE_HISTORY_SQL = f"""
WITH states AS (
  SELECT business_id, full_address, categories_raw, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM ({ONE_BUSINESS_SQL})
  UNION ALL
  SELECT business_id, full_address, categories_raw, received_at FROM ({LOAD_BUSINESS_FEED_SQL})
  QUALIFY row_number() OVER (PARTITION BY business_id, received_at ORDER BY file_name DESC, line_no DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR full_address IS DISTINCT FROM lag(full_address) OVER w
            OR categories_raw IS DISTINCT FROM lag(categories_raw) OVER w AS starts
  FROM states WINDOW w AS (PARTITION BY business_id ORDER BY valid_from NULLS FIRST))
SELECT business_id, CAST(row_number() OVER v AS INTEGER) AS version, full_address, categories_raw, valid_from,
       lead(valid_from) OVER v AS valid_to
FROM marked WHERE starts WINDOW v AS (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)
"""


def relink_orphan_reviews(business: DataFrame, feed: DataFrame, review: DataFrame) -> DataFrame:
    """Reviews whose business id matches no stored business, with the known id
    that was probably meant.

    Known ids are those of stored businesses and of valid business feed lines.
    They are compared exactly (``feed``), without blanks and control
    characters at the ends (``blanks``), and then also without the case of A
    to Z (``case``); the first comparison that finds any id decides.  Several
    ids are ``ambiguous``, none is ``unknown``.  Only the distinct unmatched
    ids are compared; reviews are then looked up by id.
    """
    known = business.select("business_id").union(load_business_feed(feed).select("business_id")).distinct()
    orphans = review.groupBy("business_id").agg(F.count(F.lit(1)).alias("rows")).join(
        business.select("business_id").distinct(), "business_id", "left_anti")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    forms = {"feed": F.col("business_id"), "blanks": trim_control("business_id"),
             "case": F.translate(trim_control("business_id"), letters, letters.lower())}
    for name, form in forms.items():
        ids = known.groupBy(form.alias(f"_{name}_form")).agg(
            F.struct(F.count(F.lit(1)).alias("ids"), F.min("business_id").alias("id")).alias(name))
        orphans = orphans.withColumn(f"_{name}_form", form).join(ids, f"_{name}_form", "left")
    found = F.coalesce(*[F.when(F.col(n).isNotNull(), F.struct(F.lit(n).alias("match"), F.col(n)["ids"].alias("ids"),
                                                              F.col(n)["id"].alias("id"))) for n in forms])
    links = stored(orphans.withColumn("_found", found).select(
        "business_id", "rows", F.when(F.col("_found.ids") == 1, F.col("_found.id")).alias("linked_business_id"),
        F.when(F.col("_found").isNull(), "unknown").when(F.col("_found.ids") > 1, "ambiguous")
        .otherwise(F.col("_found.match")).alias("match")), "orphan-links")
    return share_join(review.select(*REVIEW_COLUMNS), links, "business_id", "rows", review.count(), "inner")


RELINK_ORPHAN_REVIEWS_SQL = f"""
WITH known AS (SELECT business_id AS id FROM business UNION SELECT business_id FROM ({LOAD_BUSINESS_FEED_SQL})),
forms AS (SELECT id, 1 AS way, id AS form FROM known UNION ALL SELECT id, 2, {trim_control_sql('id')} FROM known
          UNION ALL SELECT id, 3, lower({trim_control_sql('id')}) FROM known),
r AS (SELECT * FROM review WHERE business_id NOT IN (SELECT business_id FROM business)),
asked AS (SELECT business_id, 1 AS way, business_id AS form FROM (SELECT DISTINCT business_id FROM r)
          UNION ALL SELECT DISTINCT business_id, 2, {trim_control_sql('business_id')} FROM r
          UNION ALL SELECT DISTINCT business_id, 3, lower({trim_control_sql('business_id')}) FROM r),
hits AS (SELECT business_id, way, count(*) AS ids, min(id) AS id FROM asked JOIN forms USING (way, form)
         GROUP BY business_id, way QUALIFY way = min(way) OVER (PARTITION BY business_id))
SELECT r.review_id, r.user_id, r.business_id, r.stars, CASE WHEN ids = 1 THEN id END AS linked_business_id,
       CASE WHEN ids IS NULL THEN 'unknown' WHEN ids > 1 THEN 'ambiguous'
            ELSE ['feed', 'blanks', 'case'][way] END AS match
FROM r LEFT JOIN hits USING (business_id)
"""


def publish_upsert(merged: DataFrame, table_dir: str) -> str:
    """Publish a merged table as one new complete version."""
    return versions.publish(merged, table_dir)


def feed_file_summary(feed: DataFrame, folder: str = "incoming/reviews/") -> DataFrame:
    """One row per dropped file: date, arrival, delay, line counts, re-delivery."""
    c = classify_review_lines(feed)
    per_file = c.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"))
    file_date = file_date_from_path(F.col("file_name"), folder)
    # instants and calendar days as epoch numbers: independent of the session time zone
    micros = F.unix_micros("received_at") - F.unix_date(file_date).cast("bigint") * F.lit(86_400_000_000)
    return per_file.select(
        "file_name", file_date.alias("file_date"), "received_at",
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("delay_days"),
        "lines", "valid_lines", F.col("file_name").endswith(".retry").alias("is_retry"))


FEED_FILE_SUMMARY_SQL = f"""
SELECT file_name, CAST(regexp_extract(file_name, 'incoming/reviews/([^/]+)', 1) AS DATE) AS file_date,
       min(received_at) AS received_at,
       CAST(floor((epoch_us(min(received_at))
                   - epoch_us(CAST(CAST(regexp_extract(file_name, 'incoming/reviews/([^/]+)', 1) AS DATE)
                                   AS TIMESTAMP))) / 86400000000) AS INTEGER) AS delay_days,
       count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       ends_with(file_name, '.retry') AS is_retry
FROM ({REVIEW_FEED_CLASSIFIED_SQL}) GROUP BY file_name
"""

RESTARTABLE_REVIEW_INGEST_SQL = f"""
SELECT review_id, user_id, business_id, stars, file_name, line_no
FROM ({REVIEW_FEED_CLASSIFIED_SQL}) WHERE reason IS NULL
"""


# --- restartable ingestion ------------------------------------------------------

def ingest_review_files(feed: DataFrame, table_dir: str, batch_days: int = 1,
                        stop_after: int | None = None) -> DataFrame:
    """Ingest dropped review files in arrival order, restartably.

    Files are grouped into batches by arrival time (``batch_days`` per batch)
    and batches are taken in order of arrival.  Each attempt at a batch writes
    into folders of its own: valid lines to ``data/batch=<n>/<attempt>``,
    invalid lines to ``quarantine/batch=<n>/<attempt>``; only then is the
    batch's file list recorded in ``ledger/batch=<n>-<attempt>``.  A ledger
    entry counts once its write has committed, and it names the attempt whose
    output is the table.  A run takes only files that no committed entry names,
    so a file that arrives late in a window already taken is ingested by the
    next run; what an interrupted attempt wrote is
    never read.  So every valid line is stored exactly once however often the
    job stops.  ``stop_after`` ends the run after that many batches.
    Returns the ingested table.
    """
    spark = feed.sparkSession
    seconds = batch_days * 86_400
    batch = F.floor(F.unix_seconds("received_at") / F.lit(seconds)).cast("bigint")
    classified = classify_review_lines(feed)
    entries = committed_attempts(spark, table_dir)
    if entries:
        finished = spark.read.parquet(*[f"{table_dir}/ledger/batch={n}-{a}" for n, a in entries]) \
            .select("file_name").distinct()
        classified = classified.join(broadcast_if_small(finished), "file_name", "left_anti")
    pending = sorted(r[0] for r in classified.select(batch.alias("batch")).distinct().collect())
    ran = 0
    for n in pending:
        if stop_after is not None and ran >= stop_after:
            break
        attempt = uuid.uuid4().hex[:16]
        # a range on the arrival time, which the scan can use to skip data
        part = classified.filter((F.col("received_at") >= F.timestamp_seconds(F.lit(n * seconds)))
                                 & (F.col("received_at") < F.timestamp_seconds(F.lit((n + 1) * seconds))))
        part.filter(F.col("reason").isNull()).select(*REVIEW_COLUMNS, "file_name", "line_no") \
            .write.mode("errorifexists").parquet(f"{table_dir}/data/batch={n}/{attempt}")
        part.filter(F.col("reason").isNotNull()).select(*PROVENANCE, "line", "reason") \
            .write.mode("errorifexists").parquet(f"{table_dir}/quarantine/batch={n}/{attempt}")
        part.groupBy("file_name").agg(F.min("received_at").alias("received_at"),
                                      F.count(F.lit(1)).alias("lines")) \
            .write.mode("errorifexists").parquet(f"{table_dir}/ledger/batch={n}-{attempt}")
        ran += 1
    return read_ingested(spark, table_dir)


def committed_attempts(spark, table_dir: str) -> list[tuple[int, str]]:
    """Batch number and attempt id of every committed ledger entry.  Their files
    are disjoint, as an attempt takes only files that no entry names."""
    out = []
    for name in versions.list_children(spark, f"{table_dir}/ledger"):
        if name.startswith("batch=") and versions.is_complete(spark, f"{table_dir}/ledger/{name}"):
            n, attempt = name[len("batch="):].split("-", 1)
            out.append((int(n), attempt))
    return sorted(out)


def read_ingested(spark, table_dir: str) -> DataFrame:
    """The ingested review table: every committed attempt."""
    paths = [f"{table_dir}/data/batch={n}/{a}" for n, a in committed_attempts(spark, table_dir)]
    if not paths:
        return spark.createDataFrame([], "review_id string, user_id string, business_id string, "
                                         "stars double, file_name string, line_no int")
    return spark.read.parquet(*paths).select(*REVIEW_COLUMNS, "file_name", "line_no")
