"""Data-quality reports on the business, review and reviewer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _variants(df: DataFrame, key: str, fields: list[str], rows: str, variants: str) -> DataFrame:
    """Per key: all rows and distinct field combinations (nulls equal)."""
    per_variant = df.groupBy(key, *fields).agg(F.count(F.lit(1)).alias("_n"))
    return per_variant.groupBy(key).agg(F.sum("_n").alias(rows), F.count(F.lit(1)).alias(variants))


def conflicting_business_rows(business: DataFrame) -> DataFrame:
    """Business ids with at least two distinct (address, categories) pairs."""
    v = _variants(business, "business_id", ["full_address", "categories_raw"], "rows", "variants")
    return v.filter(F.col("variants") >= 2)


CONFLICTING_BUSINESS_ROWS_SQL = """
SELECT business_id, sum(n) AS rows, count(*) AS variants
FROM (SELECT business_id, full_address, categories_raw, count(*) AS n FROM business GROUP BY ALL)
GROUP BY business_id HAVING count(*) >= 2
"""


def repeated_review_ids(review: DataFrame) -> DataFrame:
    """Review ids on two or more rows, with rows and distinct versions."""
    v = _variants(review, "review_id", ["user_id", "business_id", "stars"], "rows", "versions")
    return v.filter(F.col("rows") >= 2)


REPEATED_REVIEW_IDS_SQL = """
SELECT review_id, sum(n) AS rows, count(*) AS versions
FROM (SELECT review_id, user_id, business_id, stars, count(*) AS n FROM review GROUP BY ALL)
GROUP BY review_id HAVING sum(n) >= 2
"""


def malformed_category_lists(business: DataFrame) -> DataFrame:
    """Business rows whose category text is not of the form ``List(...)``."""
    c = F.col("categories_raw")
    return business.filter(c.isNull() | ~c.startswith("List(") | ~c.endswith(")")) \
                   .select("business_id", "categories_raw")


MALFORMED_CATEGORY_LISTS_SQL = """
SELECT business_id, categories_raw FROM business
WHERE categories_raw IS NULL OR NOT starts_with(categories_raw, 'List(')
   OR NOT ends_with(categories_raw, ')')
"""


def reviews_without_reviewer(review: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Review rows whose user id matches no reviewer row exactly."""
    return review.select("review_id", "user_id", "business_id", "stars").join(
        reviewer.select("user_id"), "user_id", "left_anti").select(
        "review_id", "user_id", "business_id", "stars")


REVIEWS_WITHOUT_REVIEWER_SQL = """
SELECT review_id, user_id, business_id, stars FROM review
WHERE user_id NOT IN (SELECT user_id FROM reviewer)
"""
