"""Projections, row filters and row generation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *cols, **renamed) -> DataFrame:
    """Pick and reorder columns, optionally under new names (``new=old``).
    Duplicate rows are kept."""
    return df.select(*cols, *[F.col(old).alias(new) for new, old in renamed.items()])


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (case-sensitive); nulls never match.
    On Parquet the predicate is pushed into the scan as ``StringContains``."""
    return df.filter(F.col(col).contains(text))


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows where the Java regular expression ``pattern`` matches somewhere in
    ``col`` (a search, not a whole-string match); nulls never match."""
    return df.filter(F.col(col).rlike(pattern))


def drop_undefined(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose measure is null or NaN (a HAVING on a mean)."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~F.isnan(c))


def explode_list(df: DataFrame, col, alias: str, position: str | None = None) -> DataFrame:
    """One output row per array element; null or empty arrays give no row.
    With ``position`` the 1-based index of the element is added."""
    arr = F.col(col) if isinstance(col, str) else col
    keep = [c for c in df.columns if not (isinstance(col, str) and c == col)]
    if position:
        return df.select(*keep, F.posexplode(arr).alias("_pos", alias)) \
                 .withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos") \
                 .select(*keep, position, alias)
    return df.select(*keep, F.explode(arr).alias(alias))
