"""Physical plan shapes that matter at scale."""

import os

import pytest

from ratingflow.plans import categories, graph, reviews
from ratingflow.sources import load_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    return {n: load_table(spark, d, n) for n in ["business", "review", "edges"]}


def test_top_k_is_take_ordered(t):
    p = plan(reviews.top_rated(t["review"]))
    assert "TakeOrderedAndProject" in p


def test_area_filter_reaches_scan(t):
    p = plan(reviews.categories_in_area(t["business"]))
    assert "StringContains(full_address,Palo Alto)" in p


def test_area_reviews_probes_reviews_without_shuffling_them(t):
    p = plan(reviews.area_reviews(t["business"], t["review"]))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double>" in p


def test_no_python_in_core_queries(t):
    for df in [reviews.top_rated_details(t["business"], t["review"]),
               categories.category_rating_stats(t["business"], t["review"]),
               graph.node_degree_summary(t["edges"])]:
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_ratings_are_aggregated_before_category_join(t):
    p = plan(categories.category_rating_stats(t["business"], t["review"]))
    assert "partial_count" in p or "partial_sum" in p


def test_per_category_top_k_limits_before_shuffle(t):
    p = plan(categories.top_rated_per_category(t["business"], t["review"]))
    assert "WindowGroupLimit" in p


def test_graph_round_join_moves_no_edges(spark, t):
    from pyspark.sql import functions as F

    from ratingflow.session import bucketed_table

    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        und = bucketed_table(graph.undirected_pairs(t["edges"]), "a", name="plan-edges")
        labels = bucketed_table(graph.nodes_of(t["edges"]).select("node", F.col("node").alias("label")),
                                "node", name="plan-labels")
        joined = und.join(labels, und["a"] == labels["node"])
        p = plan(joined)
        assert "SortMergeJoin" in p and "Exchange" not in p and "Bucketed: true" in p
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_business_join_is_split_and_exact(spark, data_root):
    from pyspark.sql import functions as F

    from tests.compare import assert_same_rows, duck

    d = os.path.join(data_root, "sf0.1")
    business, review = load_table(spark, d, "business"), load_table(spark, d, "review")
    hot_id, hot_rows = review.groupBy("business_id").count().orderBy(F.desc("count")).first()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        plain = reviews.reviews_with_business_details(business, review)
        split = reviews.reviews_with_business_details(business, review, hot_rows=1000)
        def tasks_holding_hot_business(df):
            rows = df.withColumn("task", F.spark_partition_id()).filter(F.col("business_id") == hot_id)
            return rows.select("task").distinct().count()

        assert tasks_holding_hot_business(plain) == 1
        assert tasks_holding_hot_business(split) > 1
        assert_same_rows(split, duck(d), reviews.REVIEWS_WITH_BUSINESS_DETAILS_SQL)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
