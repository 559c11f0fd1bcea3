"""How each category is rated month by month, as things stood at the time.

A review counts under the categories that its business had when the review
arrived, not under those of today, so a finished month never changes when a
business is relabelled later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.text import category_items
from ratingflow.operators import one_row_per_key
from ratingflow.plans.feeds import LOAD_BUSINESS_FEED_SQL, LOAD_REVIEW_FEED_SQL, keep_latest, load_business_feed, load_review_feed
from ratingflow.plans.sql_parts import ONE_BUSINESS_SQL, category_items_sql


def monthly_category_report(business: DataFrame, business_feed: DataFrame, review_feed: DataFrame) -> DataFrame:
    """``month`` (its first day, UTC), ``category``, ``reviews`` and ``avg_stars``.

    Only the latest valid line of a review counts.  Its business has the
    categories of the latest valid business line that had arrived by then, else
    those of the stored row; a business known to neither has none.  Empty and
    repeated names do not count.  Reviews are summed per business and arrival
    before they meet the business lines, so a business with very many reviews
    takes one row per arrival.
    """
    reviews = keep_latest(load_review_feed(review_feed), "review_id", ["business_id", "stars"]) \
        .groupBy("business_id", F.col("received_at").alias("at")).agg(F.count("stars").alias("n"), F.sum("stars").alias("total"))
    stored_rows = one_row_per_key(business, "business_id", ["full_address", "categories_raw"]) \
        .select("business_id", F.lit(None).cast("timestamp").alias("at"), F.struct("categories_raw").alias("known"))
    lines = load_business_feed(business_feed).groupBy("business_id", F.col("received_at").alias("at")) \
        .agg(F.max(F.struct("file_name", "line_no", "categories_raw")).alias("last")) \
        .select("business_id", "at", F.struct("last.categories_raw").alias("known"))
    by_then = Window.partitionBy("business_id").orderBy(F.col("at").asc_nulls_first()) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = stored_rows.unionByName(lines).unionByName(reviews, allowMissingColumns=True)
    day = F.date_from_unix_date(F.expr("cast(floor(unix_seconds(at) / 86400) as int)"))
    rated = events.withColumn("known", F.last("known", ignorenulls=True).over(by_then)).filter("n is not null") \
        .groupBy(F.trunc(day, "month").alias("month"), "known.categories_raw").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    names = F.array_distinct(F.filter(category_items("categories_raw"), lambda name: name != ""))
    return rated.select("month", F.explode(names).alias("category"), "n", "total").groupBy("month", "category") \
        .agg(F.sum("n").alias("reviews"), (F.sum("total") / F.sum("n")).alias("avg_stars"))


MONTHLY_CATEGORY_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({LOAD_REVIEW_FEED_SQL})
           QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1),
l AS (SELECT r.review_id, r.business_id, r.received_at, r.stars, b.business_id IS NOT NULL AS fed, b.categories_raw
      FROM r LEFT JOIN ({LOAD_BUSINESS_FEED_SQL}) b ON b.business_id = r.business_id AND b.received_at <= r.received_at
      QUALIFY row_number() OVER (PARTITION BY r.review_id
                                 ORDER BY b.received_at DESC NULLS LAST, b.file_name DESC, b.line_no DESC) = 1),
c AS (SELECT l.received_at, l.stars, CASE WHEN fed THEN l.categories_raw ELSE o.categories_raw END AS raw
      FROM l LEFT JOIN ({ONE_BUSINESS_SQL}) o USING (business_id)),
n AS (SELECT received_at, stars, unnest(list_distinct({category_items_sql('raw')})) AS category FROM c)
SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, category, count(*) AS reviews, avg(stars) AS avg_stars
FROM n WHERE category <> '' GROUP BY ALL
"""
