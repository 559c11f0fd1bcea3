"""Entry points: text in, query, text out into a new folder."""

import glob
import os

from ratingflow import cli
from tests.fixtures import BUSINESS_ROWS, EDGE_ROWS, REVIEW_ROWS


def text_file(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    return path


def output(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_original_jobs_end_to_end(spark, out_dir):
    b = text_file(out_dir, "business.csv", ["::".join(r) for r in BUSINESS_ROWS])
    r = text_file(out_dir, "review.csv", [f"{a}::{u}::{x}::{s}" for a, u, x, s in REVIEW_ROWS])
    e = text_file(out_dir, "input.txt", ["\t".join(map(str, row)) for row in EDGE_ROWS])
    def o(name):
        return os.path.join(out_dir, name)

    cli.run_categories_in_area(spark, b, o("q1"))
    assert output(o("q1")) == ["", "American (New)", "Beer", "Restaurants", "Wine & Spirits"]
    cli.run_top_rated(spark, r, o("q2"), k=2)
    assert output(o("q2")) == ["b9\t5.0", "b1\t4.0"]
    cli.run_top_rated_details(spark, b, r, o("q3"), k=2)
    assert output(o("q3")) == ["b9\t ", "b1\t1 University AvePalo Alto, CA 94301 List(American (New), Restaurants)"]
    cli.run_area_reviews(spark, b, r, o("q4"))
    assert sorted(output(o("q4"))) == ["u1\t4.0", "u2\t3.0", "u2\t3.0", "u2\t3.0"]
    cli.run_area_reviews_distinct(spark, b, r, o("q5"))
    assert output(o("q5")) == ["u2,3.0", "u2,3.0"]
    cli.run_top_distinct_rated_details(spark, b, r, o("q6"), k=2)
    assert output(o("q6")) == ["(b2,2 Stanford Shopping CenterPalo Alto, CA 94304 ,List(Beer, Wine & Spirits, Restaurants),4.0)"]
    cli.run_weighted_in_degree(spark, e, o("q7"))
    assert output(o("q7")) == ["(A ,10)", "(D ,1)", "(E ,51)", "(F ,80)", "(G ,3)"]


def test_feed_files_from_intake_folder(spark, out_dir):
    # made-up dropped files, one with carriage returns and a header
    intake = os.path.join(out_dir, "incoming")
    os.makedirs(intake)
    with open(os.path.join(intake, "rv-1.txt"), "w", newline="") as fh:
        fh.write("review_id::user_id::business_id::stars\r\nr1::u1::b1::4\r\nr2::u2::b1::x\r\n")
    with open(os.path.join(intake, "rv-2.txt"), "w", newline="") as fh:
        fh.write("r3::u1::b2::5.0\n\nr4::u1::b2::2")
    cli.run_load_review_feed(spark, intake, os.path.join(out_dir, "staging"), os.path.join(out_dir, "quarantine"))
    staged = sorted((r.review_id, r.stars, r.line_no) for r in spark.read.parquet(os.path.join(out_dir, "staging")).collect())
    assert staged == [("r1", 4.0, 2), ("r3", 5.0, 1), ("r4", 2.0, 3)]
    reasons = sorted(r.reason for r in spark.read.parquet(os.path.join(out_dir, "quarantine")).collect())
    assert reasons == ["bad_stars", "blank", "header"]


def test_parse_command():
    fn, kwargs = cli.parse_command(["top-rated", "--review", "r.csv", "--out", "o", "--k", "3"])
    assert fn is cli.run_top_rated and kwargs == {"review": "r.csv", "out": "o", "k": 3}
    fn, kwargs = cli.parse_command(["review-ingest", "--feed", "f", "--table", "t", "--batch-days", "7"])
    assert fn is cli.run_review_ingest and kwargs == {"feed": "f", "table": "t", "batch_days": 7}


def test_feed_commands(spark, data_root, out_dir):
    from ratingflow.plans.feeds import load_review_feed, read_ingested, review_feed_rejects
    from ratingflow.sources import versions

    tables = os.path.join(data_root, "sf0.001")
    feed = os.path.join(tables, "review_feed.parquet")
    review = os.path.join(tables, "review.parquet")
    table = os.path.join(out_dir, "review_table")
    bad = os.path.join(out_dir, "review_bad")
    cli.run_upsert_reviews(spark, review, feed, table, bad)
    cli.run_upsert_reviews(spark, review, feed, table, bad)
    first, second = (spark.read.parquet(versions.version_path(spark, table, n)) for n in versions.versions(spark, table))
    rejected = versions.read_current(spark, bad)
    assert rejected.count() == review_feed_rejects(spark.read.parquet(feed)).count() > 0
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    ingest = os.path.join(out_dir, "ingest")
    cli.run_review_ingest(spark, feed, ingest, batch_days=30)
    cli.run_review_ingest(spark, feed, ingest, batch_days=30)
    ingested = read_ingested(spark, ingest)
    assert ingested.count() == load_review_feed(spark.read.parquet(feed)).count()
    cli.run_upsert_business(spark, os.path.join(tables, "business.parquet"),
                            os.path.join(tables, "business_feed.parquet"), os.path.join(out_dir, "business_table"),
                            os.path.join(out_dir, "business_bad"))
    assert versions.versions(spark, os.path.join(out_dir, "business_table")) == [1]
    cli.run_load_business_feed(spark, os.path.join(tables, "business_feed.parquet"),
                               os.path.join(out_dir, "bstage"), os.path.join(out_dir, "bbad"))
    assert spark.read.parquet(os.path.join(out_dir, "bstage")).count() > 0


def test_accept_command_keeps_whole_files(spark, out_dir):
    # made-up dropped files: one clean, one with a line that has no stars
    folder = os.path.join(out_dir, "incoming", "2024-01-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "rv-1.txt"), "w") as fh:
        fh.write("r1::u1::b1::4\nr2::u2::b1::5.0\n")
    with open(os.path.join(folder, "rv-2.txt"), "w") as fh:
        fh.write("r3::u1::b2::5.0\nr4::u1::b2\n")
    out, refused = os.path.join(out_dir, "accepted"), os.path.join(out_dir, "refused")
    cli.run_accept_review_files(spark, os.path.join(out_dir, "incoming"), out, refused)
    assert sorted(r.review_id for r in spark.read.parquet(out).collect()) == ["r1", "r2"]
    [row] = spark.read.parquet(refused).collect()
    assert row.file_name.endswith("rv-2.txt") and (row.line_no, row.line, row.reason) == (2, "r4::u1::b2", "short")


def test_strict_read_command(spark, out_dir):
    # made-up dropped files: one clean, one with a header line
    good = os.path.join(out_dir, "good")
    bad = os.path.join(out_dir, "bad")
    os.makedirs(good)
    os.makedirs(bad)
    with open(os.path.join(good, "rv-1.txt"), "w") as fh:
        fh.write("r1::u1::b1::4\nr2::u2::b1::5.0\n")
    with open(os.path.join(bad, "rv-2.txt"), "w") as fh:
        fh.write("review_id::user_id::business_id::stars\nr3::u1::b2::5.0\n")
    cli.run_read_review_files_strict(spark, good, os.path.join(out_dir, "good_out"))
    assert spark.read.parquet(os.path.join(out_dir, "good_out")).count() == 2
    dest = os.path.join(out_dir, "bad_out")
    try:
        cli.run_read_review_files_strict(spark, bad, dest)
        raised = False
    except Exception as exc:
        raised = "rv-2.txt line 1" in str(exc)
    assert raised
    assert not os.path.exists(os.path.join(dest, "_SUCCESS"))
