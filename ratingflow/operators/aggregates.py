"""Aggregations and de-duplication.

All of these aggregate with a partial (map-side) step before the shuffle, so a
key that holds a large share of the rows costs one partial row per task rather
than a skewed reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_mean(df: DataFrame, key, value: str, prefix: str = "") -> DataFrame:
    """Per key: all rows, rows with a value, the sum and the mean of the values."""
    v = F.col(value)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(prefix + "rows"),
        F.count(v).alias(prefix + "rated"),
        F.sum(v).alias(prefix + "sum"),
        F.avg(v).alias(prefix + "mean"),
    )


def group_mean_distinct(df: DataFrame, key, value: str) -> DataFrame:
    """Per key: number and mean of the distinct non-null values (5, 5, 2 -> 3.5).
    Spark plans this as an aggregate on (key, value) first, which also spreads
    a hot key over several tasks."""
    return df.groupBy(key).agg(
        F.count_distinct(F.col(value)).alias("distinct_values"),
        F.expr(f"avg(DISTINCT `{value}`)").alias("distinct_mean"),
    )


def group_sum(df: DataFrame, key, value: str, alias: str = "total") -> DataFrame:
    """64-bit integer sum per key."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(alias))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication; nulls compare equal."""
    return df.distinct()


def one_row_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Collapse repeated keys to one row: the row with the greatest ``order``
    columns (compared left to right, binary order, null below any value).  All
    kept fields come from that one row."""
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in order])
