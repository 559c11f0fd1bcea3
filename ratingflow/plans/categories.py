"""Category and state roll-ups.

Ratings are always reduced to one row per business before they meet the
category lists, so a business holding a large share of the reviews costs one
row in every join and shuffle that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.text import category_items, state_code
from ratingflow.operators import filter_contains, hot_key_join, top_k_per_group
from ratingflow.operators.joins import DEFAULT_HOT_ROWS
from ratingflow.plans.reviews import business_one_per_id, rated_means
from ratingflow.plans.sql_parts import (
    BUSINESS_CATEGORY_SQL,
    ONE_BUSINESS_SQL,
    category_items_sql,
)


def business_categories(business: DataFrame) -> DataFrame:
    """Distinct ``(business_id, category)`` of the one-row-per-id businesses."""
    one = business_one_per_id(business)
    return one.select("business_id", F.explode(category_items("categories_raw")).alias("category")) \
              .distinct()


def business_rating_sums(review: DataFrame) -> DataFrame:
    """Per business id: rated review rows and their star sum."""
    return review.groupBy("business_id").agg(F.count("stars").alias("rated"),
                                             F.sum("stars").alias("star_sum"))


def _mean(total, count):
    return F.when(count > 0, total / count)


def category_rating_stats(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per category: businesses carrying it, their rated reviews and mean rating."""
    joined = business_categories(business).join(business_rating_sums(review), "business_id", "left")
    rated = F.coalesce(F.sum("rated"), F.lit(0))
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        rated.alias("rated_reviews"),
        _mean(F.sum("star_sum"), rated).alias("avg_stars"))


CATEGORY_RATING_STATS_SQL = f"""
SELECT bc.category, count(DISTINCT bc.business_id) AS businesses,
       count(r.stars) AS rated_reviews, avg(r.stars) AS avg_stars
FROM ({BUSINESS_CATEGORY_SQL}) bc LEFT JOIN review r USING (business_id)
GROUP BY bc.category
"""


def top_rated_per_category(business: DataFrame, review: DataFrame, k: int = 3) -> DataFrame:
    """The k best-rated businesses of every category, with their position."""
    per_category = business_categories(business).join(rated_means(review), "business_id", "inner")
    ranked = top_k_per_group(per_category, "category", "avg_stars", "business_id", k)
    return ranked.select("category", "position", "business_id", "avg_stars")


TOP_RATED_PER_CATEGORY_SQL = f"""
SELECT category, CAST(position AS INTEGER) AS position, business_id, avg_stars FROM (
  SELECT bc.category, m.business_id, m.avg_stars,
         row_number() OVER (PARTITION BY bc.category ORDER BY m.avg_stars DESC, m.business_id) AS position
  FROM ({BUSINESS_CATEGORY_SQL}) bc
  JOIN (SELECT business_id, avg(stars) AS avg_stars FROM review
        GROUP BY business_id HAVING count(stars) > 0) m USING (business_id))
WHERE position <= 3
"""


def category_cooccurrence(business: DataFrame) -> DataFrame:
    """Businesses per unordered pair of different categories found together.

    Each business's own list (a single text field, a few dozen names at most)
    is turned into its pairs with array functions inside the row; the pairs
    are then counted with a partial aggregate.  No self-join shuffles rows."""
    one = business_one_per_id(business)
    names = F.array_sort(F.array_distinct(F.filter(category_items("categories_raw"), lambda c: c != "")))
    pairs = F.flatten(F.transform(
        names, lambda a, i: F.transform(F.slice(names, i + 2, F.size(names)),
                                        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))
    exploded = one.select(F.explode(pairs).alias("p")).select("p.category_a", "p.category_b")
    return exploded.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("businesses"))


CATEGORY_COOCCURRENCE_SQL = f"""
SELECT a.category AS category_a, b.category AS category_b, count(*) AS businesses
FROM ({BUSINESS_CATEGORY_SQL}) a JOIN ({BUSINESS_CATEGORY_SQL}) b
  ON a.business_id = b.business_id AND a.category < b.category
WHERE a.category <> '' AND b.category <> ''
GROUP BY 1, 2
"""


def area_category_counts(business: DataFrame, area: str = "Palo Alto") -> DataFrame:
    """For businesses whose address contains ``area``: distinct business ids per category."""
    rows = filter_contains(business.select("business_id", "full_address", "categories_raw"),
                           "full_address", area)
    items = rows.select("business_id", F.explode(category_items("categories_raw")).alias("category"))
    return items.groupBy("category").agg(F.count_distinct("business_id").alias("businesses"))


AREA_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(DISTINCT business_id) AS businesses
FROM (SELECT business_id, unnest({category_items_sql('categories_raw')}) AS category
      FROM business WHERE contains(full_address, 'Palo Alto'))
GROUP BY category
"""


def user_category_affinity(business: DataFrame, review: DataFrame,
                           hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per (user, category): rated reviews to businesses of that category and
    their mean stars.  Reviews are first reduced to (user, business) sums."""
    per_pair = review.filter(F.col("stars").isNotNull()).groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    joined = hot_key_join(per_pair, business_categories(business), "business_id", "inner", hot_rows)
    return joined.groupBy("user_id", "category").agg(
        F.sum("n").alias("reviews"), (F.sum("s") / F.sum("n")).alias("avg_stars"))


USER_CATEGORY_AFFINITY_SQL = f"""
SELECT r.user_id, bc.category, count(*) AS reviews, avg(r.stars) AS avg_stars
FROM review r JOIN ({BUSINESS_CATEGORY_SQL}) bc USING (business_id)
WHERE r.stars IS NOT NULL
GROUP BY r.user_id, bc.category
"""


def approx_star_quantiles_per_category(business: DataFrame, review: DataFrame) -> DataFrame:
    """Median and 90th percentile of review stars per category.

    Reviews are reduced to a histogram per (business, star value), joined to
    the categories and summed into a histogram per (category, star value);
    the quantiles are read off its cumulative counts.  The result is the exact
    quantile (the value holding rank ceil(p * n)), at the cost of a shuffle of
    histogram rows rather than review rows.
    """
    hist = review.filter(F.col("stars").isNotNull()).groupBy("business_id", "stars").agg(
        F.count(F.lit(1)).alias("n"))
    per_cat = hist.join(business_categories(business), "business_id", "inner") \
        .groupBy("category", "stars").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("category").orderBy("stars").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_cat.withColumn("cum", F.sum("n").over(w)) \
                 .withColumn("total", F.sum("n").over(Window.partitionBy("category")))

    def at(p: str):
        # exact decimal arithmetic for the target rank ceil(p * n)
        target = F.greatest(F.expr(f"ceil(total * {p})"), F.lit(1))
        return F.min(F.when(F.col("cum") >= target, F.col("stars")))

    return cum.groupBy("category").agg(F.max("total").alias("rated_reviews"),
                                       at("0.5").alias("p50"), at("0.9").alias("p90"))


APPROX_STAR_QUANTILES_PER_CATEGORY_SQL = f"""
SELECT category, max(n) AS rated_reviews,
       max(stars) FILTER (WHERE rk = greatest(ceil(n * 0.5), 1)) AS p50,
       max(stars) FILTER (WHERE rk = greatest(ceil(n * 0.9), 1)) AS p90
FROM (SELECT bc.category, r.stars,
             row_number() OVER (PARTITION BY bc.category ORDER BY r.stars) AS rk,
             count(*) OVER (PARTITION BY bc.category) AS n
      FROM review r JOIN ({BUSINESS_CATEGORY_SQL}) bc USING (business_id)
      WHERE r.stars IS NOT NULL)
GROUP BY category
"""


def state_rating_stats(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per state code at the end of the address: businesses, rated reviews, mean."""
    one = business_one_per_id(business).select("business_id", state_code("full_address").alias("state"))
    joined = one.join(business_rating_sums(review), "business_id", "left")
    rated = F.coalesce(F.sum("rated"), F.lit(0))
    return joined.groupBy("state").agg(F.count(F.lit(1)).alias("businesses"), rated.alias("rated_reviews"),
                                       _mean(F.sum("star_sum"), rated).alias("avg_stars"))


STATE_RATING_STATS_SQL = f"""
SELECT s.state, count(DISTINCT s.business_id) AS businesses, count(r.stars) AS rated_reviews,
       avg(r.stars) AS avg_stars
FROM (SELECT business_id,
             nullif(regexp_extract(full_address, ',\\s+([A-Z]{{2}}) [^,]*$', 1), '') AS state
      FROM ({ONE_BUSINESS_SQL})) s
LEFT JOIN review r USING (business_id)
GROUP BY s.state
"""
