"""Reviews of businesses that are not stored yet, joined with the business lines
that bring them, whichever of the two arrives first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import broadcast_if_small
from ratingflow.plans.feeds import load_business_feed
from ratingflow.plans.sql_parts import BUSINESS_FEED_CLASSIFIED_SQL, REVIEW_FEED_CLASSIFIED_SQL
from ratingflow.streaming.feed_streams import valid_feed_reviews

CLOCK_SCHEMA = "received_at timestamp"
_NO_ID = "\n"  # no line holds one, so a tick never matches


def write_tick(spark: SparkSession, clock_dir: str, at: dt.datetime) -> None:
    """Tell the join that no line of either feed will arrive before ``at``.

    Reviews without a business are emitted when time has moved on far enough.
    Lines move it on by themselves; ticks do so while a feed is silent, and one
    behind the end of both feeds emits what still waits."""
    spark.createDataFrame([(at,)], CLOCK_SCHEMA).write.mode("append").parquet(clock_dir)


def start_new_business_reviews(reviews: DataFrame, businesses: DataFrame, clock: DataFrame, business: DataFrame,
                               out_dir: str, checkpoint: str, days: int = 90, late: str = "1 hour", available_now: bool = True):
    """Join the two feeds as streams on the exact business id.

    ``reviews`` and ``businesses`` are streams of raw feed lines, each in order of
    arrival or at most ``late`` behind it, ``clock`` a stream of ticks and ``business`` the stored table.  A
    review meets the business lines that arrive at most ``days`` days before or
    after it.  Both sides carry a watermark on the arrival time, so a line leaves
    the state once nothing that still comes can match it, and a review that has
    met none is emitted then.  The file sink writes each result exactly once, also
    after a restart."""
    ticks = clock.select("received_at")
    known = broadcast_if_small(business.select("business_id").distinct())
    left = valid_feed_reviews(reviews).join(known, "business_id", "left_anti") \
        .unionByName(ticks, allowMissingColumns=True).withWatermark("received_at", late)
    right = load_business_feed(businesses).unionByName(ticks.withColumn("business_id", F.lit(_NO_ID)), allowMissingColumns=True) \
        .select(F.col("business_id").alias("b_id"), F.col("received_at").alias("b_received_at"), F.col("file_name").alias("b_file_name"),
                F.col("line_no").alias("b_line_no"), "full_address", "categories_raw").withWatermark("b_received_at", late)
    wait = F.expr(f"INTERVAL {days} DAYS")
    met = left.join(right, (F.col("business_id") == F.col("b_id")) & (F.col("b_received_at") >= F.col("received_at") - wait)
                    & (F.col("b_received_at") <= F.col("received_at") + wait), "left_outer")
    # ticks are emitted too: a filter here would run before they count as time
    writer = met.drop("b_id").writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet")
    return (writer.trigger(availableNow=True) if available_now else writer).start(out_dir)


def read_new_business_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per review, with the details of the earliest business line that it met."""
    line = ["review_id", "user_id", "business_id", "stars"]
    details = ["full_address", "categories_raw"]
    met = F.struct("b_received_at", "b_file_name", "b_line_no", *details)
    return spark.read.parquet(out_dir).filter("file_name is not null").groupBy("file_name", "line_no", *line) \
        .agg(F.min(F.when(F.col("b_received_at").isNotNull(), met)).alias("first")) \
        .select("file_name", "line_no", *line, *[F.col("first")[c].alias(c) for c in details])


STREAMING_NEW_BUSINESS_REVIEWS_SQL = f"""
WITH b AS (SELECT * FROM ({BUSINESS_FEED_CLASSIFIED_SQL}) WHERE reason IS NULL),
r AS (SELECT * FROM ({REVIEW_FEED_CLASSIFIED_SQL})
      WHERE reason IS NULL AND business_id NOT IN (SELECT business_id FROM business))
SELECT r.file_name, r.line_no, r.review_id, r.user_id, r.business_id, r.stars, b.full_address, b.categories_raw
FROM r LEFT JOIN b ON r.business_id = b.business_id AND b.received_at BETWEEN r.received_at - INTERVAL 90 DAY
                                                                         AND r.received_at + INTERVAL 90 DAY
QUALIFY row_number() OVER (PARTITION BY r.file_name, r.line_no ORDER BY b.received_at, b.file_name, b.line_no) = 1
"""
