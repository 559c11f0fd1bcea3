"""The business directory: from dropped files to published tables in one run.

A release holds five tables that belong together: ``business`` and ``review``,
merged from the stored tables and all files taken in so far, the ``directory``
made of them, the ``files`` taken in and the ``quarantine`` of their invalid
lines.  They are published as one version, so a reader never sees a directory
without the reviews that it counts, and a run that stops half-way leaves the
last release as it was; its files are taken in by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.text import trim_control
from ratingflow.operators import broadcast_if_small
from ratingflow.plans.feeds import (
    BUSINESS_COLUMNS,
    PROVENANCE,
    REVIEW_COLUMNS,
    UPSERT_BUSINESS_SQL,
    UPSERT_REVIEWS_SQL,
    keep_latest,
    never_arrived,
)
from ratingflow.plans.sql_parts import trim_control_sql
from ratingflow.sources import versions
from ratingflow.sources.feeds import classify_business_lines, classify_review_lines


def business_directory(business: DataFrame, review: DataFrame) -> DataFrame:
    """Every row of ``business`` with the number and mean of its ratings.

    A review belongs to a business if their ids are equal without blanks and
    control characters at the ends.  Reviews are summed up per id first, so a
    business with very many is one row where the tables meet.
    """
    rated = review.groupBy(trim_control("business_id").alias("_id")).agg(
        F.count("stars").alias("rated_reviews"), F.avg("stars").alias("avg_stars"))
    return business.withColumn("_id", trim_control("business_id")).join(rated, "_id", "left").select(
        *BUSINESS_COLUMNS, F.coalesce("rated_reviews", F.lit(0)).alias("rated_reviews"), "avg_stars")


def refresh_directory(business: DataFrame, review: DataFrame, business_feed: DataFrame, review_feed: DataFrame,
                      root: str) -> DataFrame:
    """Take in the dropped files that no earlier run took and publish the next
    release below ``root``; returns its directory.

    The first release starts from the stored tables ``business`` and ``review``,
    later ones from the release before.  Per id the valid line that arrived last
    wins (ties: greatest file name, then line number).  A file counts as taken
    once the release that holds its lines is published, whatever its date, so
    late files are never skipped and files seen before change nothing.  Without
    a new file nothing is published.  If two runs overlap, one fails.
    """
    spark = business.sparkSession
    number, last = versions.next_version(spark, root), versions.read_together(spark, root)

    def new_lines(feed: DataFrame, kind: str) -> DataFrame:
        if last is None:
            return feed
        taken = last("files").filter(F.col("kind") == kind).select("file_name")
        return feed.join(broadcast_if_small(taken), "file_name", "left_anti")

    lines = {"business": new_lines(business_feed, "business"), "review": new_lines(review_feed, "review")}
    if last and all(new.isEmpty() for new in lines.values()):
        return last("directory")
    classified = {"business": classify_business_lines(lines["business"]), "review": classify_review_lines(lines["review"])}

    def build(write: versions.Write) -> None:
        files = [new.groupBy("file_name").agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("lines"))
                 .select(F.lit(kind).alias("kind"), "file_name", "received_at", "lines") for kind, new in lines.items()]
        invalid = [rows.filter(F.col("reason").isNotNull()).select(F.lit(kind).alias("kind"), *PROVENANCE, "line", "reason")
                   for kind, rows in classified.items()]
        write("files", _all([*files, *([last("files")] if last else [])]))
        write("quarantine", _all([*invalid, *([last("quarantine")] if last else [])]))
        merged = {}
        for kind, base, (id, *fields) in (("business", business, BUSINESS_COLUMNS), ("review", review, REVIEW_COLUMNS)):
            columns = [id, *fields, *PROVENANCE]
            stored = last(kind) if last else never_arrived(base.select(id, *fields))
            valid = classified[kind].filter(F.col("reason").isNull())
            merged[kind] = write(kind, keep_latest(_all([stored.select(columns), valid.select(columns)]), id, fields))
        write("directory", business_directory(merged["business"], merged["review"]))

    versions.publish_together(spark, root, build, number)
    return read_directory(spark, root)


def _all(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for df in rest:
        first = first.unionByName(df)
    return first


def read_directory(spark: SparkSession, root: str) -> DataFrame:
    """The directory of the newest release."""
    last = versions.read_together(spark, root)
    if last is None:
        raise FileNotFoundError(f"no release in {root}")
    return last("directory")


REFRESH_BUSINESS_DIRECTORY_SQL = f"""
WITH r AS (SELECT {trim_control_sql('business_id')} AS id, count(stars) AS n, avg(stars) AS mean
           FROM ({UPSERT_REVIEWS_SQL}) GROUP BY 1)
SELECT business_id, full_address, categories_raw, coalesce(n, 0) AS rated_reviews, mean AS avg_stars
FROM ({UPSERT_BUSINESS_SQL}) b LEFT JOIN r ON {trim_control_sql('business_id')} = r.id
"""
