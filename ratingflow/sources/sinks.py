"""Text sinks.

Each writes plain text lines with ``DataFrame.write.text`` into a new folder
and fails if the folder exists.  Fields are concatenated with null written as
empty text (``concat_ws`` would silently skip them, ``write.csv`` would quote
and trim them).  A sorted DataFrame is written in order: Spark range-partitions
it, so part files read in name order give the sorted lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def _write(df: DataFrame, line: Column, path: str, mode: str) -> None:
    df.select(line.alias("value")).write.mode(mode).text(path)


def key_value_text(key, values: Sequence, value_sep: str = " ") -> Column:
    """``key<TAB>v1<sep>v2...``: the key/value line format of the original jobs."""
    joined = F.concat_ws(value_sep, *[_text(v) for v in values])
    return F.concat(_text(key), F.lit("\t"), joined)


def tuple_text(cols: Sequence, parens: bool = True, sep: str = ",") -> Column:
    """``(a,b,c)`` (or bare ``a,b``) with nulls as empty text."""
    body = F.concat_ws(sep, *[_text(c) for c in cols])
    return F.concat(F.lit("("), body, F.lit(")")) if parens else body


def write_key_value(df: DataFrame, path: str, key, values: Sequence,
                    value_sep: str = " ", mode: str = "errorifexists") -> None:
    _write(df, key_value_text(key, values, value_sep), path, mode)


def write_lines(df: DataFrame, path: str, col, mode: str = "errorifexists") -> None:
    """One bare value per line."""
    _write(df, _text(col), path, mode)


def write_tuples(df: DataFrame, path: str, cols: Sequence, parens: bool = True,
                 sep: str = ",", mode: str = "errorifexists") -> None:
    _write(df, tuple_text(cols, parens, sep), path, mode)
