"""Feed line validation, strict reads, upserts and restartable ingestion."""

import datetime as dt
import os

import pytest

from ratingflow import schemas
from ratingflow.plans import feeds
from ratingflow.sources import versions
from ratingflow.sources.feeds import read_feed_files

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)

# Made-up raw lines as they may arrive in dropped files, one per case.
LINES = [
    ("r1::u1::b1::4\r", None, 4.0),
    ("r2::u1::b1:: 4 ", None, 4.0),
    ("r3::u1::b1::4,0", "bad_stars", None),
    ("review_id::user_id::business_id::stars", "header", None),
    ("   \t", "blank", None),
    ("", "blank", None),
    ("r4::u1::b1", "short", None),
    ("r5::u1::b1::4.0::extra", None, 4.0),
    ("r6::u1::b1::0.0", None, 0.0),
    ("r7::u1::b1::x", "bad_stars", None),
    ("r8::u1::b1::\r\r", "bad_stars", None),
    ("r9::u1::b1::::", "short", None),
    ("\x00\x01", "blank", None),
    ("r10::u1::b1::-1e1", None, -10.0),
    ("r11::u1::b1::.5", None, 0.5),
]


def feed_of(spark, lines, name="incoming/reviews/2025-03-01/rv-1-1.txt", at=T0):
    rows = [(name, i + 1, at, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.FEED)


def test_classification(spark):
    feed = feed_of(spark, [x[0] for x in LINES])
    valid = {r.line_no: r.stars for r in feeds.load_review_feed(feed).collect()}
    rejects = {r.line_no: r.reason for r in feeds.review_feed_rejects(feed).collect()}
    for i, (_, reason, stars) in enumerate(LINES, start=1):
        if reason is None:
            assert valid[i] == stars and i not in rejects
        else:
            assert rejects[i] == reason and i not in valid
    assert len(valid) + len(rejects) == len(LINES)


def test_strict_read_fails_on_any_bad_line(spark):
    good = feed_of(spark, ["r1::u1::b1::4.0", "r2::u2::b1::5"], name="a.txt")
    bad = feed_of(spark, ["r3::u1::b1::4.0", "review_id::user_id::business_id::stars"], name="b.txt")
    both = good.unionByName(bad)
    assert [tuple(r) for r in feeds.read_review_files_strict(both, ["a.txt"]).collect()] == [
        ("r1", "u1", "b1", 4.0), ("r2", "u2", "b1", 5.0)]
    with pytest.raises(Exception, match="b.txt line 2"):
        feeds.read_review_files_strict(both).collect()


def test_strict_write_leaves_no_output(spark, out_dir):
    bad = feed_of(spark, ["r3::u1::b1::4.0", "r4::u1::b1::four"], name="b.txt")
    dest = os.path.join(out_dir, "strict")
    with pytest.raises(Exception):
        feeds.read_review_files_strict(bad).write.parquet(dest)
    assert not os.path.exists(os.path.join(dest, "_SUCCESS"))
    assert not [f for f in os.listdir(dest) if f.startswith("part-")] if os.path.exists(dest) else True


def test_upsert_reviews_latest_line_wins_and_is_idempotent(spark):
    review = spark.createDataFrame([("r1", "u1", "b1", 2.0), ("r1", "u1", "b1", None), ("r2", "u2", "b2", 3.0)],
                                   schemas.REVIEW)
    f1 = feed_of(spark, ["r1::u1::b1::5.0"], name="f1", at=T0)
    f2 = feed_of(spark, ["r1::u1::b1::1.0", "r3::u3::b3::4"], name="f2", at=T0 + dt.timedelta(days=1))
    merged = feeds.upsert_reviews(review, f1.unionByName(f2))
    got = {r.review_id: (r.stars, r.updated_at) for r in merged.collect()}
    assert got == {"r1": (1.0, T0 + dt.timedelta(days=1)), "r2": (3.0, None), "r3": (4.0, T0 + dt.timedelta(days=1))}
    again = feeds.upsert_reviews(merged.select(*feeds.REVIEW_COLUMNS), f1.unionByName(f2))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_business_publishes_versions(spark, out_dir):
    business = spark.createDataFrame([("b1", "Old", "List(A)"), ("b2", None, "List(B)")], schemas.BUSINESS)
    feed = feed_of(spark, ["b1::New::List(C)", "business_id::full_address::categories_raw", "b9::Far"],
                   name="incoming/business/2025-03-01/bz-1-1.txt")
    merged = feeds.upsert_business(business, feed)
    table = os.path.join(out_dir, "business_table")
    feeds.publish_upsert(merged, table)
    feeds.publish_upsert(merged, table)
    assert versions.versions(spark, table) == [1, 2]
    got = sorted((r.business_id, r.full_address, r.categories_raw) for r in versions.read_current(spark, table).collect())
    assert got == [("b1", "New", "List(C)"), ("b2", None, "List(B)")]


def test_restartable_ingest_equals_one_run(spark, data_root, out_dir):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "review_feed.parquet"))
    whole = sorted(map(tuple, feeds.ingest_review_files(feed, os.path.join(out_dir, "one"), batch_days=20).collect()))
    table = os.path.join(out_dir, "restarted")
    first = feeds.ingest_review_files(feed, table, batch_days=20, stop_after=2)
    assert 0 < first.count() < len(whole)
    # an attempt that stopped before its ledger entry: its rows must never show
    stray = spark.createDataFrame([("zz", "zz", "zz", 1.0, "zz", 1)],
                                  "review_id string, user_id string, business_id string, stars double, "
                                  "file_name string, line_no int")
    pending = sorted(int(n.split("=")[1].split("-")[0]) for n in versions.list_children(spark, f"{table}/ledger"))
    stray.write.parquet(f"{table}/data/batch={pending[-1] + 1000}/deadbeef")
    feeds.ingest_review_files(feed, table, batch_days=20, stop_after=1)
    final = sorted(map(tuple, feeds.ingest_review_files(feed, table, batch_days=20).collect()))
    assert final == whole
    assert len(set((r[4], r[5]) for r in final)) == len(final)


def test_feed_file_summary(spark):
    feed = feed_of(spark, ["r1::u1::b1::4", "", "r2::u1::b1::x"],
                   name="incoming/reviews/2025-02-26/rv-2-2.txt.retry", at=T0)
    row = feeds.feed_file_summary(feed).collect()[0]
    assert (row.file_date, row.delay_days, row.lines, row.valid_lines, row.is_retry) == (
        dt.date(2025, 2, 26), 3, 3, 1, True)


def test_day_arithmetic_ignores_session_time_zone(spark, data_root, out_dir):
    from ratingflow.streaming import feed_streams as S
    from tests.compare import assert_same_rows, duck

    d = os.path.join(data_root, "sf0.01")
    feed = spark.read.parquet(os.path.join(d, "review_feed.parquet"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(feeds.feed_file_summary(feed), duck(d), feeds.FEED_FILE_SUMMARY_SQL)
        stream = S.read_parquet_stream(spark, os.path.join(d, "review_feed.parquet"), S.FEED_SCHEMA)
        for q in S.start_daily_feed_volume(stream, f"{out_dir}/daily", f"{out_dir}/ckpt"):
            q.awaitTermination()
        assert_same_rows(S.read_daily_feed_volume(spark, f"{out_dir}/daily"), duck(d),
                         S.STREAMING_DAILY_FEED_VOLUME_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_file_arriving_late_in_a_finished_window_is_ingested(spark, out_dir):
    # made-up raw lines
    rows = [("a.txt", 1, T0, "r1::u1::b1::4"), ("b.txt", 1, T0 + dt.timedelta(hours=6), "r2::u1::b1::5")]
    schema = "file_name string, line_no int, received_at timestamp, line string"
    table = os.path.join(out_dir, "late")
    assert feeds.ingest_review_files(spark.createDataFrame(rows[:1], schema), table).count() == 1
    for _ in range(2):
        got = feeds.ingest_review_files(spark.createDataFrame(rows, schema), table).collect()
        assert sorted(r.review_id for r in got) == ["r1", "r2"]


def test_dated_folders_are_read_and_no_file_is_an_error(spark, out_dir):
    for day in ("2025-03-01", "2025-03-02"):
        os.makedirs(os.path.join(out_dir, "reviews", day))
        with open(os.path.join(out_dir, "reviews", day, "rv-1.txt"), "w") as file:
            file.write("r1::u1::b1::4\nr2::u1::b1::5\n")
    assert read_feed_files(spark, os.path.join(out_dir, "reviews")).count() == 4
    os.makedirs(os.path.join(out_dir, "empty"))
    with pytest.raises(FileNotFoundError):
        read_feed_files(spark, os.path.join(out_dir, "empty"))


def test_two_writers_of_one_version_cannot_both_publish(spark, out_dir):
    first, second = spark.range(3), spark.range(5)
    table = f"{out_dir}/table"
    number = versions.next_version(spark, table)
    versions.publish(first, table, number)
    with pytest.raises(Exception, match="exists"):
        versions.publish(second, table, number)
    assert versions.versions(spark, table) == [1] and versions.read_current(spark, table).count() == 3


def test_project_picks_and_renames(spark):
    from ratingflow.operators import project

    rows = spark.createDataFrame([(1, "x", 2.0), (1, "x", 2.0)], "a int, b string, c double")
    got = project(rows, "c", name="b")
    assert got.columns == ["c", "name"] and [tuple(r) for r in got.collect()] == [(2.0, "x"), (2.0, "x")]
