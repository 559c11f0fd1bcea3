"""Readers and writers: Parquet tables, delimited text, dropped feed files."""

from ratingflow.sources.feeds import (
    BUSINESS_REASONS,
    REVIEW_REASONS,
    classify_business_lines,
    classify_review_lines,
)
from ratingflow.sources.sinks import write_key_value, write_lines, write_tuples, tuple_text
from ratingflow.sources.tables import (
    load_table,
    read_business,
    read_delimited,
    read_edges,
    read_input,
    read_reviews,
)

__all__ = [
    "BUSINESS_REASONS",
    "REVIEW_REASONS",
    "classify_business_lines",
    "classify_review_lines",
    "load_table",
    "read_business",
    "read_delimited",
    "read_edges",
    "read_input",
    "read_reviews",
    "tuple_text",
    "write_key_value",
    "write_lines",
    "write_tuples",
]
