"""Text readers and writers: exact round trips and malformed input."""

import glob
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from ratingflow import schemas
from ratingflow.plans import graph, reviews, text_forms
from ratingflow.sources import read_business, read_delimited, read_edges, read_reviews, write_lines
from tests.fixtures import BUSINESS_ROWS, EDGE_ROWS, REVIEW_ROWS


def write_text(folder, name, lines, end=""):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + end)
    return path


def read_text_output(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_business_and_review_text_round_trip(spark, out_dir):
    b = write_text(out_dir, "business.csv", ["::".join(r) for r in BUSINESS_ROWS])
    r = write_text(out_dir, "review.csv", [f"{a}::{u}::{x}::{s}" for a, u, x, s in REVIEW_ROWS], end="\n")
    got_b = [tuple(x) for x in read_business(spark, b).collect()]
    got_r = [tuple(x) for x in read_reviews(spark, r).collect()]
    assert got_b == BUSINESS_ROWS
    assert got_r == REVIEW_ROWS


def test_quotes_extra_fields_and_empty_middle_are_data(spark, out_dir):
    # made-up business lines with a quote, a tag-like text and an extra field
    path = write_text(out_dir, "b.csv", ['x1::"12 Elm" aa:St::List(A)::extra', "x2::::List(B)"])
    got = [tuple(r) for r in read_business(spark, path).collect()]
    assert got == [("x1", '"12 Elm" aa:St', "List(A)"), ("x2", "", "List(B)")]


@pytest.mark.parametrize("bad", ["", "r1::u1::b1", "r1::u1::b1::x", "r1::u1::b1::"])
def test_malformed_review_line_fails(spark, out_dir, bad):
    path = write_text(out_dir, "r.csv", [bad, "r0::u0::b0::4.0"])
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_reviews(spark, path).select("user_id").collect()


def test_edge_weight_must_be_integer(spark, out_dir):
    path = write_text(out_dir, "e.txt", ["A \tB \t1.0"])
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_edges(spark, path).collect()


def test_graph_job_text_in_text_out(spark, out_dir):
    src = write_text(out_dir, "input.txt", ["\t".join([s, d, str(w)]) for s, d, w in EDGE_ROWS])
    dest = os.path.join(out_dir, "out")
    text_forms.in_weight_tuple_lines(read_edges(spark, src)).write.text(dest)
    assert read_text_output(dest) == ["(A ,10)", "(D ,1)", "(E ,51)", "(F ,80)", "(G ,3)"]


def test_sorted_output_spans_part_files_in_order(spark, out_dir):
    rows = [(f"b{i:03d}", "1 Main StPalo Alto, CA 94301", f"List(c{i:03d}, d{i % 7})") for i in range(300)]
    business = spark.createDataFrame(rows, schemas.BUSINESS).repartition(6)
    dest = os.path.join(out_dir, "cats")
    write_lines(reviews.categories_in_area(business).repartition(1).orderBy("category"), dest, "category")
    lines = read_text_output(dest)
    assert lines == sorted(lines) and len(lines) == 307


def test_writer_refuses_existing_folder(spark, out_dir):
    df = spark.createDataFrame([("a",)], "category string")
    dest = os.path.join(out_dir, "once")
    write_lines(df, dest, "category")
    with pytest.raises(Exception):
        write_lines(df, dest, "category")


def test_delimited_reader_with_generic_schema(spark, out_dir):
    path = write_text(out_dir, "u.csv", ["u1::Ana B.::https://x/user_details?userid=u1"])
    got = read_delimited(spark, path, schemas.REVIEWER).collect()
    assert tuple(got[0]) == ("u1", "Ana B.", "https://x/user_details?userid=u1")


def test_top_rated_kv_lines_format(spark):
    review = spark.createDataFrame([("r1", "u", "a", 4.0), ("r2", "u", "a", 5.0), ("r3", "u", "b", 1.0),
                                    ("r4", "u", "c", 1.0), ("r5", "u", "c", 2.0), ("r6", "u", "c", 2.0)],
                                   schemas.REVIEW)
    got = [r[0] for r in text_forms.top_rated_kv_lines(review).collect()]
    assert got == ["a\t4.5", "c\t1.6666666666666667", "b\t1.0"]


def test_distinct_tuple_lines_format(spark):
    business = spark.createDataFrame([("b1", "1 Alder StMarston, CA 94501", "List(Bars)"), ("b2", None, None)],
                                     schemas.BUSINESS)
    review = spark.createDataFrame([("r1", "u", "b1", 4.0), ("r2", "u", "b1", 5.0), ("r3", "u", "b2", 3.0)],
                                   schemas.REVIEW)
    got = [r[0] for r in text_forms.top_distinct_rated_tuple_lines(business, review).collect()]
    assert got == ["(b1,1 Alder StMarston, CA 94501 ,List(Bars),4.5)", "(b2, ,,3.0)"]


def test_weighted_in_degree_sum_equals_total_weight(spark, data_root):
    e = spark.read.parquet(os.path.join(data_root, "sf0.01", "edges.parquet"))
    total = e.selectExpr("sum(cast(weight as bigint))").first()[0]
    assert graph.weighted_in_degree(e).selectExpr("sum(in_weight)").first()[0] == total
