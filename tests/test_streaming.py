"""Streaming queries: several micro-batches, a stop and restart, and the same
final tables as the batch SQL."""

import os

import pyarrow.parquet as pq
import pytest

from ratingflow.streaming import feed_streams as S
from tests.compare import assert_same_rows, duck


def land(feed_path, landing, parts):
    """Lay the feed out as ``parts`` files in arrival order, like drops into a folder."""
    table = pq.read_table(feed_path).sort_by([("received_at", "ascending"), ("file_name", "ascending")])
    os.makedirs(landing, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
    return names


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def run(spark, start, landing, out, ckpt, **kw):
    stream = S.read_parquet_stream(spark, landing, S.FEED_SCHEMA, max_files_per_trigger=1)
    queries = start(stream, out, ckpt, **kw)
    for q in queries if isinstance(queries, tuple) else (queries,):
        q.awaitTermination()


CASES = [
    ("ratings", S.start_feed_business_ratings, lambda sp, o, t: S.read_feed_business_ratings(sp, o),
     S.STREAMING_FEED_BUSINESS_RATINGS_SQL, False),
    ("dedup", S.start_review_dedup, lambda sp, o, t: S.read_review_dedup(sp, o), S.STREAMING_REVIEW_DEDUP_SQL, False),
    ("daily", S.start_daily_feed_volume, lambda sp, o, t: S.read_daily_feed_volume(sp, o),
     S.STREAMING_DAILY_FEED_VOLUME_SQL, False),
    ("top", S.start_top_rated, lambda sp, o, t: S.read_top_rated(sp, o), S.STREAMING_TOP_RATED_SQL, True),
]


@pytest.mark.parametrize("name,start,read,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_stream_with_restart_matches_batch(spark, tables, out_dir, name, start, read, sql, ordered):
    landing = os.path.join(out_dir, "landing")
    files = land(os.path.join(tables, "review_feed.parquet"), os.path.join(out_dir, "staging"), 6)
    os.makedirs(landing)
    out, ckpt = os.path.join(out_dir, "out"), os.path.join(out_dir, "ckpt")
    for f in files[:3]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    run(spark, start, landing, out, ckpt)
    for f in files[3:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    run(spark, start, landing, out, ckpt)
    run(spark, start, landing, out, ckpt)
    assert_same_rows(read(spark, out, tables), duck(tables), sql, ordered)


def test_area_feed_and_in_weight(spark, tables, out_dir):
    from ratingflow.sources import load_table

    landing = os.path.join(out_dir, "landing")
    land(os.path.join(tables, "review_feed.parquet"), landing, 4)
    stream = S.read_parquet_stream(spark, landing, S.FEED_SCHEMA, max_files_per_trigger=1)
    S.start_area_review_feed(stream, load_table(spark, tables, "business"), f"{out_dir}/area",
                             f"{out_dir}/area_ckpt").awaitTermination()
    assert_same_rows(S.read_area_review_feed(spark, f"{out_dir}/area"), duck(tables),
                     S.STREAMING_AREA_REVIEW_FEED_SQL)
    edges = S.read_parquet_stream(spark, os.path.join(tables, "edges.parquet"), S.EDGE_SCHEMA)
    S.start_in_weight(edges, f"{out_dir}/inw", f"{out_dir}/inw_ckpt").awaitTermination()
    assert_same_rows(S.read_in_weight(spark, f"{out_dir}/inw"), duck(tables), S.STREAMING_IN_WEIGHT_SQL)


def test_upsert_publishes_each_batch_and_replays_change_nothing(spark, tables, out_dir):
    from ratingflow.sources import load_table, versions

    review = load_table(spark, tables, "review")
    land(os.path.join(tables, "review_feed.parquet"), os.path.join(out_dir, "landing"), 3)
    for checkpoint in ("first", "replay"):  # a new checkpoint reads all batches again
        stream = S.read_parquet_stream(spark, f"{out_dir}/landing", S.FEED_SCHEMA, max_files_per_trigger=1)
        S.start_review_upsert(stream, review, f"{out_dir}/up", f"{out_dir}/{checkpoint}").awaitTermination()
        assert_same_rows(S.read_review_upsert(spark, f"{out_dir}/up"), duck(tables), S.STREAMING_REVIEW_UPSERT_SQL)
    assert versions.versions(spark, f"{out_dir}/up/table") == [1, 2, 3, 4, 5, 6]
    assert versions.read_batches(spark, f"{out_dir}/up/quarantine", "line string, reason string").count() > 0

