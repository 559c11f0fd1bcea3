"""Parsing of dropped feed lines.

A feed row is one raw line of a file that landed in the intake folder, with the
file's name, the line number and the arrival time.  Each line is classified:
it is read after removing one final carriage return and split at every ``::``
with empty fields at the end discarded; then, in this order, it is

* ``blank``     nothing remains after trimming U+0000 to U+0020,
* ``header``    its first field is the header name,
* ``short``     it has fewer fields than the record,
* ``bad_stars`` (reviews) the trimmed fourth field is not a decimal number,

and otherwise valid.  Valid lines carry typed columns; invalid ones a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.text import feed_body, feed_fields, is_decimal_text, trim_control

REVIEW_REASONS = ("blank", "header", "short", "bad_stars")
BUSINESS_REASONS = ("blank", "header", "short")

FEED_COLUMNS = ["file_name", "line_no", "received_at", "line"]


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def classify_review_lines(feed: DataFrame) -> DataFrame:
    """Feed rows plus ``reason`` (null when valid) and the typed review columns
    ``review_id, user_id, business_id, stars`` (set for valid lines)."""
    stars_text = trim_control(_field(3))
    reason = (F.when(trim_control(feed_body(F.col("line"))) == "", F.lit("blank"))
              .when(_field(0) == "review_id", F.lit("header"))
              .when(F.size("_fields") < 4, F.lit("short"))
              .when(~is_decimal_text(stars_text), F.lit("bad_stars")))
    return (feed.select(*FEED_COLUMNS, feed_fields(F.col("line")).alias("_fields"))
            .select(*FEED_COLUMNS, reason.alias("reason"),
                    _field(0).alias("review_id"), _field(1).alias("user_id"),
                    _field(2).alias("business_id"),
                    F.when(reason.isNull(), stars_text.try_cast("double")).alias("stars")))


def classify_business_lines(feed: DataFrame) -> DataFrame:
    """Feed rows plus ``reason`` and ``business_id, full_address, categories_raw``."""
    reason = (F.when(trim_control(feed_body(F.col("line"))) == "", F.lit("blank"))
              .when(_field(0) == "business_id", F.lit("header"))
              .when(F.size("_fields") < 3, F.lit("short")))
    return (feed.select(*FEED_COLUMNS, feed_fields(F.col("line")).alias("_fields"))
            .select(*FEED_COLUMNS, reason.alias("reason"),
                    _field(0).alias("business_id"), _field(1).alias("full_address"),
                    _field(2).alias("categories_raw")))


def read_feed_files(spark, paths) -> DataFrame:
    """Raw dropped text files as feed rows ``file_name, line_no, received_at,
    line``: one row per line, numbered from 1, the file's modification time
    as its arrival.  Folders are read with all their subfolders, such as one
    per date; finding no file at all is an error.  Each file is read whole by one task (dropped files are
    small), so line numbers are exact; a final carriage return stays on its
    line for the validation to see."""
    found = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    if not found.inputFiles():
        raise FileNotFoundError(f"no dropped files in {paths}")
    files = found.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"), "value")
    body = F.regexp_replace("value", r"\n\z", "")
    lines = files.select("file_name", "received_at",
                         F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "received_at", "line")
