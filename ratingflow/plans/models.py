"""Rating models fitted on the review table.

``rating_baseline_predictions`` is the damped-mean baseline (global mean plus
shrunk business and user offsets), computed exactly with aggregates and
joins.  The classifier and the clustering use Spark ML estimators on features
built with built-in expressions; they train on the executors, never on the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.text import category_items, state_code
from ratingflow.operators import global_positions, hot_key_join
from ratingflow.operators.joins import DEFAULT_HOT_ROWS, share_join
from ratingflow.plans.reviews import business_one_per_id, rated_means
from ratingflow.session import stored


def rating_baseline_predictions(review: DataFrame, business_damping: float = 25.0,
                                user_damping: float = 10.0, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Predicted stars per reviewed (user, business) pair:
    ``mu + b_u + b_i`` clipped to 1..5, where ``b_i = sum(stars - mu) / (25 + n_i)``
    over the business's rated rows and ``b_u = sum(stars - mu - b_i) / (10 + n_u)``
    over the user's rated rows."""
    rated = review.filter(F.col("stars").isNotNull()).select("user_id", "business_id", "stars")
    mu = rated.agg(F.avg("stars")).first()[0]
    if mu is None:
        return rated.select("user_id", "business_id", F.col("stars").alias("prediction")).limit(0)
    pairs = rated.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"),
                                                         F.sum("stars").alias("s"))
    b_i = pairs.groupBy("business_id").agg(
        ((F.sum("s") - F.lit(mu) * F.sum("n")) / (F.lit(business_damping) + F.sum("n"))).alias("b_i"))
    with_bi = hot_key_join(pairs, b_i, "business_id", "inner", hot_rows)
    b_u = with_bi.groupBy("user_id").agg(
        (F.sum(F.col("s") - (F.lit(mu) + F.col("b_i")) * F.col("n"))
         / (F.lit(user_damping) + F.sum("n"))).alias("b_u"))
    pred = F.lit(mu) + F.col("b_u") + F.col("b_i")
    return hot_key_join(with_bi, b_u, "user_id", "inner", hot_rows).select(
        "user_id", "business_id", F.least(F.greatest(pred, F.lit(1.0)), F.lit(5.0)).alias("prediction"))


RATING_BASELINE_PREDICTIONS_SQL = """
WITH r AS (SELECT user_id, business_id, stars FROM review WHERE stars IS NOT NULL),
mu AS (SELECT avg(stars) AS mu FROM r),
bi AS (SELECT business_id, sum(stars - mu) / (25 + count(*)) AS b_i FROM r, mu GROUP BY business_id),
bu AS (SELECT user_id, sum(stars - mu - b_i) / (10 + count(*)) AS b_u
       FROM r JOIN bi USING (business_id), mu GROUP BY user_id)
SELECT DISTINCT user_id, business_id, least(greatest(mu + b_u + b_i, 1.0), 5.0) AS prediction
FROM r JOIN bi USING (business_id) JOIN bu USING (user_id), mu
"""


def business_features(business: DataFrame) -> DataFrame:
    """One row per business id with ``categories`` (distinct non-empty names)
    and ``state`` (address state code, ``??`` when unknown)."""
    one = business_one_per_id(business)
    cats = F.array_distinct(F.filter(category_items("categories_raw"), lambda c: c != ""))
    return one.select("business_id", F.coalesce(cats, F.array().cast("array<string>")).alias("categories"),
                      F.coalesce(state_code("full_address"), F.lit("??")).alias("state"))


def _holdout(col: str, percent: int) -> F.Column:
    """Deterministic split: a row is held out when its id hashes below ``percent``."""
    return F.pmod(F.xxhash64(col), F.lit(100)) < percent


def _name_vectors(names: str, output: str, data: DataFrame) -> CountVectorizer:
    """Binary vectors with one place for every distinct name in the array
    column ``names`` of ``data``, so no two names share a feature."""
    distinct = data.select(F.explode(names)).distinct().count()
    return CountVectorizer(inputCol=names, outputCol=output, vocabSize=max(distinct, 1), binary=True)


def high_rating_classifier(business: DataFrame, review: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Predict whether a business's mean rating is at least 4 from its
    categories and state, with logistic regression trained on the rated
    businesses outside a hashed hold-out set.

    Returns every rated business with a business row: ``business_id, label,
    prediction, probability, held_out``; accuracy on the held-out rows
    measures the model.
    """
    data = business_features(business).join(rated_means(review), "business_id", "inner") \
        .withColumn("label", (F.col("avg_stars") >= 4.0).cast("double")) \
        .withColumn("held_out", _holdout("business_id", holdout_percent)) \
        .withColumn("names", F.array_append("categories", F.concat(F.lit("state="), "state")))
    train = data.filter(~F.col("held_out"))
    model = Pipeline(stages=[_name_vectors("names", "features", train),
                             LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    scored = model.transform(data)
    return scored.select("business_id", F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"),
                         F.element_at(vector_to_array(F.col("probability")), 2).alias("probability"),
                         "held_out")


def business_category_clusters(business: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Group businesses into ``k`` clusters by their category sets: k-means on
    L2-normalised binary category vectors (cosine-like distance).  Businesses
    without categories form their own cluster ``-1``."""
    feats = business_features(business)
    has = feats.filter(F.size("categories") > 0)
    pipeline = Pipeline(stages=[
        _name_vectors("categories", "raw", has),
        Normalizer(inputCol="raw", outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(has)
    clustered = model.transform(has).select("business_id", F.col("cluster").cast("int"), "categories")
    empty = feats.filter(F.size("categories") == 0).select(
        "business_id", F.lit(-1).alias("cluster"), "categories")
    return clustered.unionByName(empty)


def user_business_recommendations(review: DataFrame, k: int = 10, business_damping: float = 25.0,
                                  user_damping: float = 10.0, block: int = 100_000) -> DataFrame:
    """For each user, the k businesses they have not reviewed with the highest
    stars predicted by the rating baseline (``rating_baseline_predictions``).

    The baseline adds a user offset to a business offset, so all users share
    one order of businesses: by offset, ties by id.  Every rated business gets
    its place in that order once, and a user gets the first k places they have
    not reviewed.  The u-th free place is u plus the number of reviewed places
    that have fewer than u free ones before them, so a user needs k counts at
    most, and no user is ever paired with all businesses.  Reviewed places
    are numbered within blocks of ``block`` places, which spreads a user with
    very many reviews over several tasks.

    Businesses without a rating are not recommended; users whose reviews carry
    no stars have offset zero.
    Columns: ``user_id, position, business_id, predicted_stars``.
    """
    pairs = stored(review.groupBy("user_id", "business_id").agg(
        F.count("stars").alias("n"), F.coalesce(F.sum("stars"), F.lit(0.0)).alias("s")), "user-business")
    total, n, s = pairs.agg(F.count(F.lit(1)), F.sum("n"), F.sum("s")).first()
    mu = s / n if n else 0.0
    offsets = pairs.groupBy("business_id").agg(
        ((F.sum("s") - F.lit(mu) * F.sum("n")) / (F.lit(business_damping) + F.sum("n"))).alias("b_i"),
        F.sum("n").alias("ratings"), F.count(F.lit(1)).alias("reviewers")).filter("ratings > 0").drop("ratings")
    places = stored(global_positions(offsets, [F.col("b_i").desc(), F.col("business_id").asc()], "place"), "places")
    placed = stored(share_join(pairs, places, "business_id", "reviewers", total), "user-places")
    users = placed.groupBy("user_id").agg(
        (F.coalesce(F.sum(F.col("s") - (F.lit(mu) + F.col("b_i")) * F.col("n")), F.lit(0.0))
         / (F.lit(user_damping) + F.sum("n"))).alias("b_u"))

    seen = placed.filter("place is not null").select("user_id", "place", F.floor(F.col("place") / block).alias("block"))
    earlier = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = seen.groupBy("user_id", "block").agg(F.count(F.lit(1)).alias("rows")) \
        .select("user_id", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("user_id", "block").orderBy("place"))
    free = seen.withColumn("rank", rank).join(before, ["user_id", "block"]) \
        .select("user_id", (F.col("place") - F.col("before") - F.col("rank")).alias("free"))
    skipped = free.filter(F.col("free") < k).groupBy("user_id", "free").agg(F.count(F.lit(1)).alias("rows")) \
        .groupBy("user_id").agg(F.collect_list(F.struct("free", "rows")).alias("skipped"))

    passed = F.aggregate(F.filter("skipped", lambda x: x["free"] < F.col("position")), F.lit(0).cast("bigint"),
                         lambda found, x: found + x["rows"])
    wanted = stored(users.join(skipped, "user_id", "left")
                    .select("user_id", "b_u", "skipped", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("position"))
                    .select("user_id", "b_u", "position",
                            (F.col("position") + F.coalesce(passed, F.lit(0))).alias("place")), "wanted-places")
    asked = places.drop("reviewers").join(wanted.groupBy("place").agg(F.count(F.lit(1)).alias("asked")), "place")
    found = share_join(wanted, asked, "place", "asked", wanted.count(), "inner")
    stars = F.lit(mu) + F.col("b_u") + F.col("b_i")
    return found.select("user_id", "position", "business_id",
                        F.least(F.greatest(stars, F.lit(1.0)), F.lit(5.0)).alias("predicted_stars"))


def tune_rating_baseline(review: DataFrame, business_dampings: Sequence[int] = (1, 2, 5, 10, 25),
                         user_dampings: Sequence[int] = (10, 25, 50, 100), folds: int = 5) -> DataFrame:
    """Cross-validated error of the rating baseline for every pair of dampings.

    A review's fold comes from a hash of its id.  For each fold the baseline is
    fitted on the other folds and predicts the fold's own stars; ids without
    fitted rows have offset zero.  ``best`` marks the least error (ties: the
    greater dampings).  Ratings are first summed per user, business and fold;
    all dampings and folds then share the same two look-ups.
    Columns: ``business_damping, user_damping, rmse, best``.
    """
    fold = F.conv(F.substring(F.md5("review_id"), 1, 8), 16, 10).cast("bigint") % folds
    rated = review.filter("stars is not null").select("user_id", "business_id", "stars", fold.alias("fold"))

    def per_fold(value, name):
        return [F.sum(F.when(F.col("fold") == f, value).otherwise(0)).alias(f"{name}{f}") for f in range(folds)]

    star = F.col("stars")
    pairs = stored(rated.groupBy("user_id", "business_id").agg(
        *per_fold(F.lit(1), "n"), *per_fold(star, "s"), *per_fold(star * star, "q")), "pair-folds")
    sums = pairs.agg(F.count(F.lit(1)), *[F.sum(f"{c}{f}") for c in "ns" for f in range(folds)]).first()
    total, counts, stars = sums[0], sums[1:folds + 1], sums[folds + 1:]
    grid = [(b, u) for b in business_dampings for u in user_dampings]
    if not total:
        return review.sparkSession.createDataFrame(
            [], "business_damping int, user_damping int, rmse double, best boolean")
    fitted = [sum(counts) - n for n in counts]
    mu = [(sum(stars) - s) / n if n else 0.0 for s, n in zip(stars, fitted)]

    def others(name, f):
        """The sum over all folds but ``f``."""
        return reduce(add, [F.col(f"{name}{g}") for g in range(folds) if g != f])

    cases = [(f, b) for f in range(folds) for b in business_dampings]
    business = pairs.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[(F.sum(others("s", f) - F.lit(mu[f]) * others("n", f)) / (F.lit(b) + F.sum(others("n", f)))).alias(f"b{f}_{b}")
          for f, b in cases])
    with_business = stored(share_join(pairs, stored(business, "business-offsets"), "business_id", "rows", total),
                           "pair-offsets")
    user = with_business.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(others("n", f)).alias(f"un{f}") for f in range(folds)],
        *[F.sum(others("s", f) - (F.lit(mu[f]) + F.col(f"b{f}_{b}")) * others("n", f)).alias(f"u{f}_{b}")
          for f, b in cases])
    both = share_join(with_business, stored(user, "user-offsets"), "user_id", "rows", total)

    def squares(b, u):
        """Sum of squared errors of one damping pair over the folds of a row."""
        out = F.lit(0.0)
        for f in range(folds):
            guess = F.lit(mu[f]) + F.col(f"b{f}_{b}") + F.col(f"u{f}_{b}") / (F.lit(u) + F.col(f"un{f}"))
            guess = F.least(F.greatest(guess, F.lit(1.0)), F.lit(5.0))
            out = out + F.col(f"q{f}") - 2 * guess * F.col(f"s{f}") + guess * guess * F.col(f"n{f}")
        return out

    errors = both.agg(*[F.sum(squares(b, u)) for b, u in grid]).first()
    rows = [(b, u, (max(e, 0.0) / sum(counts)) ** 0.5) for (b, u), e in zip(grid, errors)]
    best = min(rows, key=lambda r: (r[2], -r[0], -r[1]))
    return review.sparkSession.createDataFrame(
        [(*r, r == best) for r in rows], "business_damping int, user_damping int, rmse double, best boolean")


TUNE_RATING_BASELINE_SQL = """
WITH r AS (SELECT user_id, business_id, stars, CAST('0x' || substr(md5(review_id), 1, 8) AS BIGINT) % 5 AS fold
           FROM review WHERE stars IS NOT NULL),
t AS (SELECT f.fold AS held, r.* FROM r JOIN (SELECT unnest(range(5)) AS fold) f ON r.fold <> f.fold),
mu AS (SELECT held, avg(stars) AS mu FROM t GROUP BY held),
bi AS (SELECT held, d, business_id, sum(stars - mu) / (d + count(*)) AS b
       FROM t JOIN mu USING (held), (SELECT unnest([1, 2, 5, 10, 25]) AS d)
       GROUP BY held, d, business_id),
bu AS (SELECT held, d, e, user_id, sum(stars - mu - b) / (e + count(*)) AS a
       FROM t JOIN mu USING (held) JOIN bi USING (held, business_id), (SELECT unnest([10, 25, 50, 100]) AS e)
       GROUP BY held, d, e, user_id),
g AS (SELECT d, e FROM (SELECT unnest([1, 2, 5, 10, 25]) AS d), (SELECT unnest([10, 25, 50, 100]) AS e)),
p AS (SELECT g.d, g.e, sqrt(avg((r.stars - least(greatest(mu + coalesce(a, 0) + coalesce(b, 0), 1), 5)) ** 2)) AS rmse
      FROM r JOIN mu ON mu.held = r.fold CROSS JOIN g
      LEFT JOIN bi ON bi.held = r.fold AND bi.d = g.d AND bi.business_id = r.business_id
      LEFT JOIN bu ON bu.held = r.fold AND bu.d = g.d AND bu.e = g.e AND bu.user_id = r.user_id
      GROUP BY g.d, g.e)
SELECT d AS business_damping, e AS user_damping, rmse,
       row_number() OVER (ORDER BY rmse, d DESC, e DESC) = 1 AS best
FROM p
"""
