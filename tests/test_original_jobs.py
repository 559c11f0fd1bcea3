"""The seven original jobs on small tables whose answers are known by hand."""

import pytest

from ratingflow.plans import graph, reviews
from tests.fixtures import (
    BUSINESS_ROWS,
    BUSINESS_SCHEMA,
    EDGE_ROWS,
    EDGE_SCHEMA,
    REVIEW_ROWS,
    REVIEW_SCHEMA,
)


@pytest.fixture(scope="module")
def business(spark):
    return spark.createDataFrame(BUSINESS_ROWS, BUSINESS_SCHEMA)


@pytest.fixture(scope="module")
def review(spark):
    return spark.createDataFrame(REVIEW_ROWS, REVIEW_SCHEMA)


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_categories_in_area(business):
    got = [r[0] for r in rows(reviews.categories_in_area(business))]
    assert got == ["", "American (New)", "Beer", "Restaurants", "Wine & Spirits"]


def test_top_rated(review):
    got = rows(reviews.top_rated(review))
    assert got == [("b9", 5.0), ("b1", 4.0), ("b2", 4.0), ("b3", 3.0), ("b6", 3.0), ("b5", 1.0)]
    assert rows(reviews.top_rated(review, k=2)) == [("b9", 5.0), ("b1", 4.0)]


def test_top_rated_details_keeps_unmatched_winner(business, review):
    got = rows(reviews.top_rated_details(business, review))
    assert [r[0] for r in got] == ["b9", "b1", "b2", "b3", "b6", "b5"]
    assert got[0] == ("b9", "", "")
    assert got[3] == ("b3", "3 Serra MallStanford, CA 94305", "List(Cafes)")
    assert [r[0] for r in rows(reviews.top_rated_details(business, review, k=2))] == ["b9", "b1"]


def test_area_reviews_keeps_repeats(business, review):
    got = sorted(rows(reviews.area_reviews(business, review)))
    assert got == [("u1", 4.0), ("u2", 3.0), ("u2", 3.0), ("u2", 3.0)]


def test_area_reviews_distinct(business, review):
    assert sorted(rows(reviews.area_reviews_distinct(business, review))) == [("u2", 3.0), ("u2", 3.0)]


def test_top_distinct_rated_details(business, review):
    got = [(r[0], r[3]) for r in rows(reviews.top_distinct_rated_details(business, review))]
    assert got == [("b1", 3.5), ("b2", 4.0), ("b3", 3.0), ("b5", 1.0), ("b6", 3.0)]
    got2 = [(r[0], r[3]) for r in rows(reviews.top_distinct_rated_details(business, review, k=2))]
    assert got2 == [("b2", 4.0)]


def test_weighted_in_degree_reproduces_saved_graph_result(edges):
    got = rows(graph.weighted_in_degree(edges))
    assert got == [("A ", 10), ("D ", 1), ("E ", 51), ("F ", 80), ("G ", 3)]


def test_further_cases(spark, business, review):
    extra_review = spark.createDataFrame(
        [("r10", "u4", "b3 ", 5.0), ("r11", "u4", "b3\t", 5.0)], REVIEW_SCHEMA)
    more = review.unionByName(extra_review)
    # trimmed ids match in area_reviews, not in area_reviews_distinct
    assert len(rows(reviews.area_reviews(business, more))) == 6
    assert len(rows(reviews.area_reviews_distinct(business, more))) == 2
    # a padded id is a group of its own in the ranking
    ids = [r[0] for r in rows(reviews.top_rated(more, k=20))]
    assert "b3 " in ids and "b3\t" in ids
    # a further b3 row with other categories: top_rated_details and
    # area_reviews keep their counts, the pattern query and the distinct
    # details gain a row
    other = spark.createDataFrame([("b3", "3 Serra MallStanford, CA 94305", "List(Tea)")], BUSINESS_SCHEMA)
    b2 = business.unionByName(other)
    assert len(rows(reviews.top_rated_details(b2, review))) == 6
    assert len(rows(reviews.area_reviews(b2, review))) == 4
    assert len(rows(reviews.area_reviews_distinct(b2, review))) == 3
    assert len(rows(reviews.top_distinct_rated_details(b2, review))) == 6


def test_weights_sum_in_64_bits(spark):
    e = spark.createDataFrame([("x", "y", 2147483647), ("z", "y", 1), ("y", "y", -5)], EDGE_SCHEMA)
    assert rows(graph.weighted_in_degree(e)) == [("y", 2147483643)]


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], REVIEW_SCHEMA)
    out = reviews.top_rated(empty)
    assert out.columns == ["business_id", "avg_stars"] and out.count() == 0


def test_repeating_a_business_row_changes_nothing(spark, business, review):
    doubled = business.unionByName(business)
    assert rows(reviews.top_rated_details(doubled, review)) == rows(reviews.top_rated_details(business, review))
    assert rows(reviews.categories_in_area(doubled)) == rows(reviews.categories_in_area(business))


def test_result_does_not_depend_on_partitioning(business, review):
    a = rows(reviews.top_rated_details(business.repartition(5), review.repartition(7)))
    b = rows(reviews.top_rated_details(business.coalesce(1), review.coalesce(1)))
    assert a == b


def test_categories_edge_cases(spark):
    from ratingflow.functions.text import category_items

    df = spark.createDataFrame(
        [("List(a, b,,)",), ("List()",), ("List(,)",), (None,), ("Bikes, Boards",), ("List(x (y), \tz )",), ("Li",)],
        "c string")
    got = [r[0] for r in df.select(category_items("c")).collect()]
    assert got == [["a", "b"], [""], [], None, ["", "Board"], ["x (y)", "z"], [""]]


def test_column_steps(spark):
    from ratingflow.operators import cast_columns, concat_columns, parse_list_column, trim_columns

    df = spark.createDataFrame([(" b1\t", "List(a, b)", " 4 ", None)], "k string, c string, n string, x string")
    out = parse_list_column(trim_columns(df, "k"), "c", "items")
    out = concat_columns(cast_columns(out, {"n": "double"}), ["k", "x", "c"], " ,", "line")
    row = out.collect()[0]
    assert (row.k, row.items, row.n, row.line) == ("b1", ["a", "b"], 4.0, "b1 , ,List(a, b)")


def test_url_user_and_state_code(spark):
    from ratingflow.functions.text import state_code, url_user

    # made-up profile links and addresses
    df = spark.createDataFrame(
        [("https://x/u?userid=abc&y=userid=def", "1 A StTown, CA 94000"),
         ("https://x/u?id=abc", "2 B St, Town, NY 10001"),
         (None, "3 C StTown,  TX 75001 Suite, 9"),
         ("https://x/u?userid=", None)], "url string, address string")
    got = [(r[0], r[1]) for r in df.select(url_user("url"), state_code("address")).collect()]
    assert got == [("abc", "CA"), (None, "NY"), (None, None), ("", None)]


def test_details_winners_equal_ranking(spark, data_root):
    import os

    from ratingflow.sources import load_table

    d = os.path.join(data_root, "sf0.01")
    business, review = load_table(spark, d, "business"), load_table(spark, d, "review")
    for k in (1, 10, 50):
        ranked = [r.business_id for r in reviews.top_rated(review, k).collect()]
        detailed = [r.business_id for r in reviews.top_rated_details(business, review, k).collect()]
        assert ranked == detailed and len(ranked) == k
