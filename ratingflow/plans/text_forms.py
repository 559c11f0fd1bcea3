"""Text forms of query results, one ``line`` per output row, in output order.

These are the line formats the original jobs wrote: ``id<TAB>mean`` for the
mean ranking, ``(id,address ,categories,mean)`` for the distinct-mean details
and ``(node,sum)`` for weighted in-degree.  Doubles print as the shortest
decimal that reads back as the same value, with at least one fractional digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.text import double_text
from ratingflow.plans.graph import weighted_in_degree
from ratingflow.plans.reviews import top_distinct_rated_details, top_rated
from ratingflow.sources.sinks import key_value_text, tuple_text


def top_rated_kv_lines(review: DataFrame, k: int = 10) -> DataFrame:
    """``business_id<TAB>mean`` per ``top_rated`` winner, best first."""
    top = top_rated(review, k)
    return top.select(key_value_text("business_id", [double_text("avg_stars")]).alias("line"))


TOP_RATED_KV_LINES_SQL = """
SELECT business_id || chr(9) || CAST(avg(stars) AS VARCHAR) AS line FROM review
GROUP BY business_id HAVING count(stars) > 0
ORDER BY avg(stars) DESC, business_id LIMIT 10
"""


def top_distinct_rated_tuple_lines(business: DataFrame, review: DataFrame, k: int = 10) -> DataFrame:
    """``(id,address ,categories,mean)`` per distinct-mean detail row, in id order."""
    rows = top_distinct_rated_details(business, review, k)
    address = F.concat(F.coalesce("full_address", F.lit("")), F.lit(" "))
    return rows.select(tuple_text(["business_id", address, "categories_raw",
                                   double_text("avg_stars")]).alias("line"))


TOP_DISTINCT_RATED_TUPLE_LINES_SQL = """
SELECT '(' || business_id || ',' || coalesce(full_address, '') || ' ,' || coalesce(categories_raw, '')
       || ',' || CAST(avg_stars AS VARCHAR) || ')' AS line
FROM (SELECT DISTINCT business_id, full_address, categories_raw, avg_stars
      FROM (SELECT business_id, avg(DISTINCT stars) AS avg_stars FROM review
            GROUP BY business_id HAVING count(stars) > 0
            ORDER BY avg_stars DESC, business_id LIMIT 10) t
      JOIN business USING (business_id))
ORDER BY business_id
"""


def in_weight_tuple_lines(edges: DataFrame) -> DataFrame:
    """``(node,in_weight)`` per destination label, in label order."""
    return weighted_in_degree(edges).select(tuple_text(["node", "in_weight"]).alias("line"))


IN_WEIGHT_TUPLE_LINES_SQL = """
SELECT '(' || dst || ',' || CAST(CAST(sum(weight) AS BIGINT) AS VARCHAR) || ')' AS line
FROM edges GROUP BY dst ORDER BY dst
"""
