"""Text expressions: trimming, list parsing and field extraction.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style trim() strips from both ends
# (blank, tab, carriage return, line feed and the other control characters).
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# A decimal number: optional sign, digits with optional point and fraction
# (or a point and fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# State code at the end of an address: a comma, whitespace, two capitals, a
# blank, then no further comma up to the end ("..., CA 94305").
STATE_PATTERN = r",\s+([A-Z]{2}) [^,]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c) -> Column:
    """Strip characters U+0000 to U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def category_items(raw) -> Column:
    """Parse ``List(a, b, c)`` text into an array of trimmed category names.

    The wrapper is cut by position: the first five characters and the last one
    are dropped, whatever they are.  The rest is split at every comma (so a name
    that contains a comma becomes two items).  Empty items at the very end of
    the split are dropped, except that an empty remainder (``List()``) gives one
    empty name.  Items are trimmed of U+0000 to U+0020.  Null text gives null,
    which explodes to nothing.
    """
    raw = _col(raw)
    rest = raw.substr(F.lit(6), F.length(raw) - 6)
    no_trailing = F.regexp_replace(rest, r",+\z", "")
    items = (F.when(rest == "", F.array(F.lit("")))
             .when(no_trailing == "", F.array().cast("array<string>"))
             .otherwise(F.split(no_trailing, ",", -1)))
    return F.transform(items, trim_control)


def detail_text(address, categories) -> Column:
    """Address and categories joined by one blank, nulls written as empty text."""
    return F.concat(F.coalesce(_col(address), F.lit("")), F.lit(" "),
                    F.coalesce(_col(categories), F.lit("")))


def double_text(c) -> Column:
    """A double as the shortest decimal that reads back as the same value
    (``5.0``, ``4.25``, ``3.3333333333333335``)."""
    return _col(c).cast("string")


def is_decimal_text(c) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def state_code(address) -> Column:
    """Two-letter state from the end of an address, null when absent."""
    code = F.regexp_extract(_col(address), STATE_PATTERN, 1)
    return F.when(code != "", code)


def url_user(url) -> Column:
    """The user id named by ``userid=`` in a profile link, up to ``&`` or the end."""
    url = _col(url)
    at = F.instr(url, "userid=")
    after = F.substr(url, at + F.lit(len("userid=")), F.length(url))
    return F.when(at > 0, F.substring_index(after, "&", 1))


def file_date_from_path(path, folder: str = "incoming/reviews/") -> Column:
    """The date in the path segment right after ``folder``."""
    segment = F.regexp_extract(_col(path), re.escape(folder) + r"([^/]+)", 1)
    return F.to_date(segment)


def drop_trailing_empty(parts) -> Column:
    """Drop empty strings at the end of an array, as Java's split does."""
    last = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.slice(parts, 1, F.coalesce(last, F.lit(0)))


def feed_body(line) -> Column:
    """A raw line with one final carriage return removed."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def feed_fields(line) -> Column:
    """Split a raw feed line at every ``::`` after removing one final carriage
    return.  Empty fields at the end are dropped; an empty line gives one empty
    field."""
    body = feed_body(line)
    return F.when(body == "", F.array(F.lit(""))).otherwise(
        drop_trailing_empty(F.split(body, "::", -1)))
