"""Streaming queries over the dropped-file feed and the edge list.

Sources are Parquet folders read with ``readStream`` (a single Parquet file is
read through its folder with a file-name filter).  Every query keeps its
progress in a checkpoint folder, so a restart resumes where the last committed
micro-batch ended.  Outputs are written so that a replayed micro-batch adds
nothing: the built-in file sink for appends, and for updates a batch log in
which each attempt writes a new folder and readers take one committed attempt
per batch (``sources.versions``).

Each ``start_*`` function starts a query and returns the ``StreamingQuery``
(by default with the available-now trigger: process what has arrived, then
stop, as a scheduled run does; pass ``available_now=False`` to keep it
running); each ``read_*`` function reads the final table from the outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow import schemas
from ratingflow.functions.text import file_date_from_path, trim_control
from ratingflow.operators import broadcast_if_small, top_k
from ratingflow.plans.feeds import ARRIVAL, UPSERT_REVIEWS_SQL, keep_latest, never_arrived
from ratingflow.plans.reviews import area_keys
from ratingflow.plans.sql_parts import REVIEW_FEED_CLASSIFIED_SQL, trim_control_sql
from ratingflow.sources import versions
from ratingflow.sources.feeds import classify_review_lines

REVIEW_FIELDS = ["review_id", "user_id", "business_id", "stars"]
FEED_SCHEMA = schemas.FEED
EDGE_SCHEMA = schemas.EDGES


# --- sources --------------------------------------------------------------------------

def read_parquet_stream(spark: SparkSession, source: str, schema,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a folder of Parquet files, or over one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    if path.endswith(".parquet") and os.path.isfile(path.replace("file:", "", 1)):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def valid_feed_reviews(feed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines of a feed (batch or stream)."""
    c = classify_review_lines(feed)
    return c.filter(F.col("reason").isNull()).select(*REVIEW_FIELDS, "file_name", "line_no", "received_at")


def _writer(df: DataFrame, checkpoint: str, mode: str, available_now: bool):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def _latest_per_key(log: DataFrame, key, fields) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct("batch_id", *fields)).alias("_b")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col("_b")[f].alias(f) for f in fields])


# --- running count and mean per business -------------------------------------------------

def start_feed_business_ratings(feed_stream: DataFrame, out_dir: str, checkpoint: str,
                                available_now: bool = True):
    """Per-business line count and star sum kept in the state store; every
    micro-batch appends the updated businesses to a batch log."""
    agg = valid_feed_reviews(feed_stream).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("stars").alias("star_sum"))
    return _writer(agg, checkpoint, "update", available_now).foreachBatch(
        lambda df, batch_id: versions.write_batch(df, out_dir, batch_id)).start()


def read_feed_business_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    log = versions.read_batches(spark, out_dir, "business_id string, lines bigint, star_sum double")
    latest = _latest_per_key(log, "business_id", ["lines", "star_sum"])
    return latest.select("business_id", "lines", (F.col("star_sum") / F.col("lines")).alias("avg_stars"))


# --- area filter -----------------------------------------------------------------------------

def start_area_review_feed(feed_stream: DataFrame, business: DataFrame, out_dir: str,
                           checkpoint: str, area: str = "Stanford", available_now: bool = True):
    """Valid fed reviews of businesses whose address contains ``area``
    (trimmed ids), appended with the exactly-once file sink.  The business
    side is a fixed table, semi-joined as a (measured) broadcast."""
    rows = valid_feed_reviews(feed_stream).withColumn("_key", trim_control("business_id"))
    keys = broadcast_if_small(area_keys(business, area).distinct())
    picked = rows.join(keys, "_key", "left_semi").select("file_name", "line_no", "user_id", "stars")
    return _writer(picked, checkpoint, "append", available_now).format("parquet").start(out_dir)


def read_area_review_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("file_name", "line_no", "user_id", "stars")


# --- first sighting per review id ----------------------------------------------------------

def start_review_dedup(feed_stream: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True):
    """Each review id is emitted once: the earliest of its lines in the first
    micro-batch that contains it.  The state store keeps, per seen id, the time
    of the micro-batch that first held it; ids first seen in an earlier
    micro-batch are dropped.  That time is part of the checkpoint, so a
    replayed micro-batch emits the same rows."""
    first = F.min(F.struct("received_at", "file_name", "line_no", "user_id", "business_id", "stars")).alias("_first")
    seen = valid_feed_reviews(feed_stream).withColumn("_batch_time", F.current_timestamp()) \
        .groupBy("review_id").agg(F.min("_batch_time").alias("_since"), first)
    new = seen.filter(F.col("_since") == F.current_timestamp()).select(
        "review_id", "_first.user_id", "_first.business_id", "_first.stars", "_first.received_at")
    return _writer(new, checkpoint, "update", available_now).foreachBatch(
        lambda df, batch_id: versions.write_batch(df, out_dir, batch_id)).start()


def read_review_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "review_id string, user_id string, business_id string, stars double, received_at timestamp"
    return versions.read_batches(spark, out_dir, schema).drop("batch_id")


# --- daily volume with late lines counted apart ---------------------------------------------

def start_daily_feed_volume(feed_stream: DataFrame, out_dir: str, checkpoint: str,
                            lateness_days: int = 3, available_now: bool = True):
    """Valid lines per file date.  A line is on time when it arrives before
    the end of its file date plus ``lateness_days``.  On-time lines are counted
    in daily event-time windows under a watermark of ``lateness_days``, so a
    day's window state is dropped once its lateness has passed; late lines
    are counted apart, never reopening a window.  Returns both queries."""
    rows = valid_feed_reviews(feed_stream).withColumn("file_date", file_date_from_path("file_name"))
    # epoch microseconds of file_date + lateness + 1 day, 00:00 UTC, whatever the session zone
    deadline = (F.unix_date("file_date").cast("bigint") + lateness_days + 1) * F.lit(86_400_000_000)
    tagged = rows.withColumn("on_time", F.unix_micros("received_at") < deadline) \
                 .withColumn("file_ts", F.timestamp_seconds(F.unix_date("file_date").cast("bigint") * 86_400))
    on_time = tagged.filter("on_time").withWatermark("file_ts", f"{lateness_days} days") \
        .groupBy(F.window("file_ts", "1 day")).agg(F.count(F.lit(1)).alias("lines")) \
        .select(F.date_from_unix_date(F.floor(F.unix_seconds("window.start") / 86_400).cast("int"))
                .alias("file_date"), "lines")
    late = tagged.filter(~F.col("on_time")).groupBy("file_date").agg(F.count(F.lit(1)).alias("lines"))
    q1 = _writer(on_time, f"{checkpoint}/on_time", "update", available_now).foreachBatch(
        lambda df, b: versions.write_batch(df, f"{out_dir}/on_time", b)).start()
    q2 = _writer(late, f"{checkpoint}/late", "update", available_now).foreachBatch(
        lambda df, b: versions.write_batch(df, f"{out_dir}/late", b)).start()
    return q1, q2


def read_daily_feed_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "file_date date, lines bigint"
    on_time = _latest_per_key(versions.read_batches(spark, f"{out_dir}/on_time", schema),
                              "file_date", ["lines"]).withColumnRenamed("lines", "on_time_lines")
    late = _latest_per_key(versions.read_batches(spark, f"{out_dir}/late", schema),
                           "file_date", ["lines"]).withColumnRenamed("lines", "late_lines")
    both = on_time.join(late, "file_date", "full")
    return both.select("file_date", F.coalesce("on_time_lines", F.lit(0)).alias("on_time_lines"),
                       F.coalesce("late_lines", F.lit(0)).alias("late_lines"))


# --- weighted in-degree ---------------------------------------------------------------------

def start_in_weight(edge_stream: DataFrame, out_dir: str, checkpoint: str,
                    available_now: bool = True):
    sums = edge_stream.groupBy("dst").agg(F.sum(F.col("weight").cast("bigint")).alias("in_weight"))
    return _writer(sums, checkpoint, "update", available_now).foreachBatch(
        lambda df, b: versions.write_batch(df, out_dir, b)).start()


def read_in_weight(spark: SparkSession, out_dir: str) -> DataFrame:
    log = versions.read_batches(spark, out_dir, "dst string, in_weight bigint")
    return _latest_per_key(log, "dst", ["in_weight"]).withColumnRenamed("dst", "node")


# --- running top-k ------------------------------------------------------------------------------

def start_top_rated(feed_stream: DataFrame, out_dir: str, checkpoint: str, k: int = 10,
                    available_now: bool = True):
    """Per-business sums and counts in the state store; after every
    micro-batch the top k is recomputed from the complete state and published
    as a new version of the result table."""
    agg = valid_feed_reviews(feed_stream).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))

    def publish(df, batch_id):
        means = df.select("business_id", (F.col("s") / F.col("n")).alias("avg_stars"))
        versions.publish(top_k(means, "avg_stars", "business_id", k), out_dir)

    return _writer(agg, checkpoint, "complete", available_now).foreachBatch(publish).start()


def read_top_rated(spark: SparkSession, out_dir: str) -> DataFrame:
    return versions.read_current(spark, out_dir).select("business_id", "avg_stars")


# --- merge into the review table -----------------------------------------------------------------

def start_review_upsert(feed_stream: DataFrame, review: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Every micro-batch quarantines its invalid lines and merges the valid ones
    into the review table, which it publishes as a new version.

    The first micro-batch starts from ``review``.  Published rows keep the
    arrival time, file and line they come from, so merging the same lines again
    changes nothing, and no log of earlier batches is needed.  Each version is
    a complete table: choose a trigger that gathers enough lines to be worth
    one."""
    table = f"{out_dir}/table"

    def merge_batch(df, batch_id):
        spark = df.sparkSession
        number = versions.next_version(spark, table)
        c = classify_review_lines(df).persist()
        try:
            versions.write_batch(c.filter(F.col("reason").isNotNull())
                                 .select("file_name", "line_no", "received_at", "line", "reason"),
                                 f"{out_dir}/quarantine", batch_id)
            stored = versions.read_current(spark, table) if versions.versions(spark, table) else never_arrived(review)
            columns = [*REVIEW_FIELDS, *ARRIVAL]
            both = stored.select(columns).unionByName(c.filter(F.col("reason").isNull()).select(columns))
            versions.publish(keep_latest(both, "review_id", REVIEW_FIELDS[1:]), table, number)
        finally:
            c.unpersist()

    return _writer(feed_stream, checkpoint, "append", available_now).foreachBatch(merge_batch).start()


def read_review_upsert(spark: SparkSession, out_dir: str) -> DataFrame:
    """The review table after the last merged micro-batch."""
    return versions.read_current(spark, f"{out_dir}/table").select(
        *REVIEW_FIELDS, F.col("received_at").alias("updated_at"))


# --- what the final tables hold, as DuckDB SQL over the batch tables ----------------------------

_VALID_FEED_SQL = f"(SELECT * FROM ({REVIEW_FEED_CLASSIFIED_SQL}) WHERE reason IS NULL)"

STREAMING_FEED_BUSINESS_RATINGS_SQL = f"""
SELECT business_id, count(*) AS lines, avg(stars) AS avg_stars FROM {_VALID_FEED_SQL} GROUP BY business_id
"""

STREAMING_AREA_REVIEW_FEED_SQL = f"""
SELECT file_name, line_no, user_id, stars FROM {_VALID_FEED_SQL}
WHERE {trim_control_sql('business_id')} IN
      (SELECT {trim_control_sql('business_id')} FROM business WHERE contains(full_address, 'Stanford'))
"""

STREAMING_REVIEW_DEDUP_SQL = f"""
SELECT review_id, user_id, business_id, stars, received_at FROM {_VALID_FEED_SQL}
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at, file_name, line_no) = 1
"""

STREAMING_DAILY_FEED_VOLUME_SQL = f"""
SELECT file_date,
       count(*) FILTER (WHERE received_at < CAST(file_date + 4 AS TIMESTAMPTZ)) AS on_time_lines,
       count(*) FILTER (WHERE received_at >= CAST(file_date + 4 AS TIMESTAMPTZ)) AS late_lines
FROM (SELECT *, CAST(regexp_extract(file_name, 'incoming/reviews/([^/]+)', 1) AS DATE) AS file_date
      FROM {_VALID_FEED_SQL})
GROUP BY file_date
"""

STREAMING_IN_WEIGHT_SQL = """
SELECT dst AS node, CAST(sum(weight) AS BIGINT) AS in_weight FROM edges GROUP BY dst
"""

STREAMING_TOP_RATED_SQL = f"""
SELECT business_id, avg(stars) AS avg_stars FROM {_VALID_FEED_SQL}
GROUP BY business_id ORDER BY avg_stars DESC, business_id LIMIT 10
"""

STREAMING_REVIEW_UPSERT_SQL = UPSERT_REVIEWS_SQL
