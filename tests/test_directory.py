"""Releases of the business directory: late files, stops half-way, overlapping runs."""

import datetime as dt
import os

import pytest

from ratingflow import schemas
from ratingflow.plans import directory
from ratingflow.plans.directory import REFRESH_BUSINESS_DIRECTORY_SQL, read_directory, refresh_directory
from ratingflow.sources import load_table, versions
from tests.compare import assert_same_rows, duck

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def _feed(spark, *files):
    """Made-up dropped files: (name, hours after the first, lines)."""
    rows = [(name, i + 1, T0 + dt.timedelta(hours=hours), line) for name, hours, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.FEED)


@pytest.fixture()
def stored(spark):
    return (spark.createDataFrame([("b1", "Old St", "List(a)"), ("b2 ", "Elm St", None)], schemas.BUSINESS),
            spark.createDataFrame([("r1", "u1", "b1", 5.0), ("r2", "u1", "b2", None), ("r3", "u2", "b2\t", 2.0)], schemas.REVIEW))


def _rows(df):
    return {r.business_id: tuple(r)[1:] for r in df.collect()}


BUSINESS_FILE = ("incoming/business/2025-03-01/bz-1.txt", 1, ["b1::New St::List(b)", "b3::Oak St::List()", "short"])
REVIEW_FILE = ("incoming/reviews/2025-03-01/rv-1.txt", 1, ["r1::u1::b1::1\r", "r4::u3::b1::4", "review_id::u::b::4"])


def test_late_files_are_taken_in_and_known_ones_change_nothing(spark, stored, out_dir):
    first = refresh_directory(*stored, _feed(spark, BUSINESS_FILE), _feed(spark, REVIEW_FILE), out_dir)
    want = {"b1": ("New St", "List(b)", 2, 2.5), "b2 ": ("Elm St", None, 1, 2.0), "b3": ("Oak St", "List()", 0, None)}
    assert _rows(first) == want
    again = refresh_directory(*stored, _feed(spark, BUSINESS_FILE), _feed(spark, REVIEW_FILE), out_dir)
    assert _rows(again) == want and versions.versions(spark, out_dir) == [1]

    late = ("incoming/reviews/2025-02-01/rv-0.txt", 0, ["r1::u1::b1::3", "r9::u1::b3::3", "x"])  # r1 arrived before the other line
    both = refresh_directory(*stored, _feed(spark, BUSINESS_FILE), _feed(spark, REVIEW_FILE, late), out_dir)
    assert _rows(both) == want | {"b3": ("Oak St", "List()", 1, 3.0)}
    release = versions.read_together(spark, out_dir)
    assert {r.file_name for r in release("files").collect()} == {BUSINESS_FILE[0], REVIEW_FILE[0], late[0]}
    assert sorted((r.kind, r.line_no, r.reason) for r in release("quarantine").collect()) == [
        ("business", 3, "short"), ("review", 3, "header"), ("review", 3, "short")]


def test_a_stop_between_two_tables_leaves_the_last_release(spark, stored, out_dir, monkeypatch):
    refresh_directory(*stored, _feed(spark, BUSINESS_FILE), _feed(spark), out_dir)
    before = _rows(read_directory(spark, out_dir))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(directory, "business_directory", stop)  # both merged tables are written by then
        with pytest.raises(KeyboardInterrupt):
            refresh_directory(*stored, _feed(spark, BUSINESS_FILE), _feed(spark, REVIEW_FILE), out_dir)
    assert _rows(read_directory(spark, out_dir)) == before
    after = refresh_directory(*stored, _feed(spark, BUSINESS_FILE), _feed(spark, REVIEW_FILE), out_dir)
    assert _rows(after)["b1"] == ("New St", "List(b)", 2, 2.5)


def test_of_two_overlapping_runs_one_fails(spark, stored, out_dir):
    def overtaken(write):
        write("directory", stored[0])
        versions.publish_together(spark, out_dir, lambda w: w("directory", stored[0].limit(1)), 1)

    with pytest.raises(Exception, match="exist"):
        versions.publish_together(spark, out_dir, overtaken, 1)
    assert read_directory(spark, out_dir).count() == 1
    with pytest.raises(FileNotFoundError):
        read_directory(spark, out_dir + "/none")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_directory_of_whole_feeds(spark, data_root, out_dir, tables):
    folder = os.path.join(data_root, tables)
    frames = [load_table(spark, folder, name) for name in ("business", "review", "business_feed", "review_feed")]
    assert_same_rows(refresh_directory(*frames, out_dir), duck(folder), REFRESH_BUSINESS_DIRECTORY_SQL)
