"""Table readers.

Tables arrive either as Parquet (one folder or file per table) or as the
original text files: one record per line, fields separated by ``::`` (tab for
the edge list), no header, no quoting.  Text is read with ``spark.read.text``
and split by position rather than with the CSV reader, which would honour
quotes, turn empty fields into nulls and pad short rows.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow import schemas
from ratingflow.functions.text import drop_trailing_empty, trim_control


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = "::") -> DataFrame:
    """Scan text lines into the positional columns of ``schema``.

    Fields are split at every ``sep``; empty fields at the end of a line are
    discarded and fields beyond the schema are ignored.  A line with too few
    fields, or a numeric field that does not parse (after trimming blanks and
    control characters), fails the job.  The check is a filter, so it holds
    even for columns a later projection prunes.
    """
    parts = drop_trailing_empty(F.split(F.col("value"), re.escape(sep), -1))
    raw = spark.read.text(path).select(F.col("value"), parts.alias("_fields"))
    checks = [F.size("_fields") >= len(schema.fields)]
    typed = []
    for i, field in enumerate(schema.fields):
        value = F.get(F.col("_fields"), i)
        if not isinstance(field.dataType, T.StringType):
            value = trim_control(value).try_cast(field.dataType)
            checks.append(value.isNotNull())
        typed.append(value.alias(field.name))
    valid = reduce(lambda a, b: a & b, checks)
    guard = F.when(valid, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed record in " + path + ": "), F.col("value"))))
    return raw.filter(guard).select(*typed)


def read_business(spark: SparkSession, path: str) -> DataFrame:
    return read_input(spark, path, "business")


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    return read_input(spark, path, "review")


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``src dst weight`` lines; labels are kept untrimmed."""
    return read_input(spark, path, "edges")


_TEXT_SEPARATORS = {"edges": "\t"}


def read_input(spark: SparkSession, path: str, kind: str, fmt: str | None = None) -> DataFrame:
    """Read one input of the given kind (business, review, reviewer, edges).

    ``fmt`` is ``"parquet"`` or ``"text"``; by default a path ending in
    ``.parquet`` is Parquet and anything else is delimited text.
    """
    schema = schemas.BY_NAME[kind]
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "text")
    if fmt == "parquet":
        return spark.read.parquet(path).select(*[f.name for f in schema.fields])
    return read_delimited(spark, path, schema, _TEXT_SEPARATORS.get(kind, "::"))
