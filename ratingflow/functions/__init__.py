"""Column expressions shared by the queries."""

from ratingflow.functions.text import (
    CONTROL_CHARS,
    category_items,
    detail_text,
    double_text,
    feed_fields,
    file_date_from_path,
    is_decimal_text,
    state_code,
    trim_control,
    url_user,
)

__all__ = [
    "CONTROL_CHARS",
    "category_items",
    "detail_text",
    "double_text",
    "feed_fields",
    "file_date_from_path",
    "is_decimal_text",
    "state_code",
    "trim_control",
    "url_user",
]
