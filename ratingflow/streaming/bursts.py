"""Bursts of reviews: runs of days on which a business is reviewed again and again.

A late file can extend a burst, start one or join two.  The stream therefore
keeps what bursts are made of, the number of reviews of each business and day,
and works the bursts of a business out anew whenever new reviews of it arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.functions.text import file_date_from_path
from ratingflow.operators import broadcast_if_small
from ratingflow.plans.sql_parts import REVIEW_FEED_CLASSIFIED_SQL
from ratingflow.sources import versions
from ratingflow.streaming.feed_streams import valid_feed_reviews

DAYS_SCHEMA = "business_id string, day date, reviews bigint, stars double"
BURST_SCHEMA = "business_id string, first_day date, last_day date, reviews bigint, avg_stars double"


def review_bursts(days: DataFrame, gap_days: int = 7) -> DataFrame:
    """The longest runs of days of each business in which every day is at most
    ``gap_days`` after the one before.

    ``days`` has ``business_id, day, reviews, stars`` (their sum), in one or more
    rows per business and day."""
    total = days.groupBy("business_id", "day").agg(F.sum("reviews").alias("reviews"), F.sum("stars").alias("stars"))
    in_time = Window.partitionBy("business_id").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(in_time)) > gap_days, F.lit(True)).cast("int")
    return total.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(in_time)) \
        .groupBy("business_id", "burst").agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("reviews").alias("reviews"),
            (F.sum("stars") / F.sum("reviews")).alias("avg_stars")).drop("burst")


def start_review_bursts(feed_stream: DataFrame, out_dir: str, checkpoint: str, gap_days: int = 7, available_now: bool = True):
    """Keep the bursts of every business up to date while files arrive.

    A review's day is the date in its file's path.  Lines that are equal in day,
    ids and stars count once: the state store holds, for each, the time of the
    micro-batch that first brought it.  A micro-batch adds its counts to a log of
    days and writes the bursts of the businesses that it touched to a log of
    bursts, in which the last batch of a business replaces its earlier ones.
    Both logs keep one attempt per batch, so a replayed batch changes nothing."""
    lines = valid_feed_reviews(feed_stream).withColumn("day", file_date_from_path("file_name"))
    seen = lines.withColumn("now", F.current_timestamp()).groupBy("business_id", "day", "review_id", "user_id", "stars") \
        .agg(F.min("now").alias("since"))
    new = seen.filter(F.col("since") == F.current_timestamp())

    def update(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        counts = df.groupBy("business_id", "day").agg(F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("stars"))
        added = spark.read.schema(DAYS_SCHEMA).parquet(versions.write_batch(counts, f"{out_dir}/days", batch_id))
        earlier = versions.read_batches(spark, f"{out_dir}/days", DAYS_SCHEMA).filter(F.col("batch_id") < batch_id).drop("batch_id")
        touched = broadcast_if_small(added.select("business_id").distinct())
        days = earlier.join(touched, "business_id", "left_semi").unionByName(added)
        versions.write_batch(review_bursts(days, gap_days), f"{out_dir}/bursts", batch_id)

    writer = new.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_review_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bursts as of the last micro-batch."""
    log = versions.read_batches(spark, f"{out_dir}/bursts", BURST_SCHEMA)
    last = F.max("batch_id").over(Window.partitionBy("business_id"))
    return log.withColumn("last", last).filter("batch_id = last").drop("batch_id", "last")


STREAMING_REVIEW_BURSTS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT business_id, CAST(regexp_extract(file_name, 'incoming/reviews/([^/]+)', 1) AS DATE) AS day, review_id, user_id, stars
  FROM ({REVIEW_FEED_CLASSIFIED_SQL}) WHERE reason IS NULL),
marked AS (SELECT *, coalesce(day - lag(day) OVER w > 7, true) AS starts FROM lines WINDOW w AS (PARTITION BY business_id ORDER BY day)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY business_id ORDER BY day) AS burst FROM marked)
SELECT business_id, min(day) AS first_day, max(day) AS last_day, count(*) AS reviews, avg(stars) AS avg_stars
FROM numbered GROUP BY business_id, burst
"""
