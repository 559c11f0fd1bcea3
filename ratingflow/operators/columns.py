"""Column steps applied to tables: list parsing, trimming, concatenation, casts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.text import category_items, trim_control


def parse_list_column(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Add ``alias``: the ``List(a, b)`` text of ``col`` as an array of
    trimmed names (see ``functions.category_items``)."""
    return df.withColumn(alias, category_items(col))


def trim_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Strip characters U+0000 to U+0020 from both ends of the given columns."""
    return df.withColumns({c: trim_control(c) for c in cols})


def concat_columns(df: DataFrame, cols: Sequence[str], sep: str, alias: str) -> DataFrame:
    """Add ``alias``: the columns joined by ``sep``, a null written as empty text."""
    return df.withColumn(alias, F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in cols]))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns (trimmed first) to the given types.  With ANSI mode
    on, text that does not parse fails the job instead of becoming null."""
    return df.withColumns({c: trim_control(c).cast(t) for c, t in types.items()})
