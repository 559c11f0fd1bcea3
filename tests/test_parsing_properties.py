"""Parsing expressions against plain-Python versions of the same rules on
random text (control characters, separators, carriage returns, non-Latin and
non-BMP letters)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingflow.functions.text import (
    CONTROL_CHARS,
    DECIMAL_PATTERN,
    category_items,
    feed_fields,
    is_decimal_text,
    trim_control,
)

ALPHABET = ["a", "B", " ", "\t", "\r", "\n", "\x00", "\x1f", ",", ":", "(", ")", "L", "é", "\U0001d11e", "4", ".", "e", "-"]
TEXTS = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=14), min_size=100, max_size=300)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def split_dropping_trailing_empties(text, sep):
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_category_items(raw):
    rest = raw[5:len(raw) - 1]
    return [item.strip(CONTROL_CHARS) for item in split_dropping_trailing_empties(rest, ",")]


def python_feed_fields(line):
    body = line[:-1] if line.endswith("\r") else line
    return split_dropping_trailing_empties(body, "::")


def evaluate(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


@SETTINGS
@given(texts=TEXTS)
def test_category_items(spark, texts):
    assert evaluate(spark, texts, category_items) == [python_category_items(t) for t in texts]


@SETTINGS
@given(texts=TEXTS)
def test_feed_fields(spark, texts):
    assert evaluate(spark, texts, feed_fields) == [python_feed_fields(t) for t in texts]


@SETTINGS
@given(texts=TEXTS)
def test_trim_and_decimal(spark, texts):
    assert evaluate(spark, texts, trim_control) == [t.strip(CONTROL_CHARS) for t in texts]
    pattern = re.compile(DECIMAL_PATTERN.replace(r"\z", r"\Z"))
    got = evaluate(spark, texts, is_decimal_text)
    assert got == [pattern.search(t) is not None for t in texts]
