"""Streams that wait for one another, bursts that merge, and logs of many batches."""

import datetime as dt
import os

import pytest

from ratingflow.sources import load_table, versions
from ratingflow.streaming import bursts, feed_streams as S, new_businesses as N
from tests.compare import assert_same_rows, duck
from tests.test_streaming import land


def _drop(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reviews_meet_new_businesses_over_restarts(spark, data_root, out_dir, tables):
    folder, clock = os.path.join(data_root, tables), f"{out_dir}/clock"
    files = {kind: land(os.path.join(folder, f"{kind}.parquet"), f"{out_dir}/staging/{kind}", 4) for kind in ("review_feed", "business_feed")}

    def run():
        streams = [S.read_parquet_stream(spark, f"{out_dir}/{kind}", S.FEED_SCHEMA, max_files_per_trigger=1) for kind in files]
        ticks = S.read_parquet_stream(spark, clock, N.CLOCK_SCHEMA)
        N.start_new_business_reviews(*streams, ticks, load_table(spark, folder, "business"), f"{out_dir}/out",
                                     f"{out_dir}/ckpt").awaitTermination()

    N.write_tick(spark, clock, dt.datetime(1970, 1, 2))
    _drop(files["review_feed"][:3], f"{out_dir}/review_feed")  # reviews run ahead of the businesses
    _drop(files["business_feed"][:1], f"{out_dir}/business_feed")
    run()
    _drop(files["review_feed"][3:], f"{out_dir}/review_feed")
    _drop(files["business_feed"][1:], f"{out_dir}/business_feed")
    run()
    waiting = N.read_new_business_reviews(spark, f"{out_dir}/out").count()
    N.write_tick(spark, clock, dt.datetime(2027, 1, 1))
    run()
    found = N.read_new_business_reviews(spark, f"{out_dir}/out")
    assert_same_rows(found, duck(folder), N.STREAMING_NEW_BUSINESS_REVIEWS_SQL)
    assert waiting <= found.count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_bursts_do_not_depend_on_the_order_of_arrival(spark, data_root, out_dir, monkeypatch, tables):
    monkeypatch.setattr(versions, "MERGE", 2)
    folder = os.path.join(data_root, tables)
    files = land(os.path.join(folder, "review_feed.parquet"), f"{out_dir}/staging", 5)
    for part in (files[3:], files[:3]):  # the later half first
        _drop(part, f"{out_dir}/landing")
        stream = S.read_parquet_stream(spark, f"{out_dir}/landing", S.FEED_SCHEMA, max_files_per_trigger=1)
        bursts.start_review_bursts(stream, f"{out_dir}/out", f"{out_dir}/ckpt").awaitTermination()
    assert_same_rows(bursts.read_review_bursts(spark, f"{out_dir}/out"), duck(folder), bursts.STREAMING_REVIEW_BURSTS_SQL)


def test_a_late_day_joins_two_bursts(spark):
    day = dt.date(2025, 3, 1)
    days = [("b", day, 1, 5.0), ("b", day + dt.timedelta(14), 2, 4.0), ("b", day + dt.timedelta(22), 1, 1.0), ("c", day, 1, 3.0)]
    found = lambda rows: sorted(tuple(r)[1:] for r in bursts.review_bursts(spark.createDataFrame(rows, bursts.DAYS_SCHEMA)).collect())
    assert len(found(days)) == 4
    assert (day, day + dt.timedelta(14), 4, 2.75) in found(days + [("b", day + dt.timedelta(7), 1, 2.0)])


def test_many_batches_lie_in_few_folders(spark, out_dir, monkeypatch):
    monkeypatch.setattr(versions, "MERGE", 3)
    want = []
    for batch in [*range(20), 19]:  # the last one is replayed
        versions.write_batch(spark.createDataFrame([(batch * 10,)], "x int").coalesce(1), out_dir, batch)
        want = sorted({*want, (batch * 10, batch)})
        assert sorted((r.x, r.batch_id) for r in versions.read_batches(spark, out_dir, "x int").collect()) == want
        assert len(versions.committed_batches(spark, out_dir)) <= 2 * 3 + 1
    assert versions.read_batches(spark, f"{out_dir}/none", "x int").count() == 0
