import random

import pytest
from pyspark.sql import functions as F

from ratingflow.operators import connected_components, share_join


def _by_hand(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            root[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize("kind", ["path", "star", "random", "odd"])
def test_components_match_union_find(spark, kind):
    rng = random.Random(3)
    pairs = {
        "path": [(i + 1, i) for i in range(60)],
        "star": [(500, i) for i in range(200)] + [(1000, 1001)],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
        "odd": [(1, 1), (2, None), (None, None), (3, 4), (3, 4), (4, 3), (4, 4)],
    }[kind]
    got = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint"))
    assert {r.node: r.component for r in got.collect()} == _by_hand(pairs)
    assert got.count() == len(_by_hand(pairs))


def test_components_of_no_pairs(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_share_join_gives_each_row_its_key_once(spark):
    rows = [(None if i % 7 == 0 else i % 5 if i % 2 else 99, i) for i in range(3000)]
    big = spark.createDataFrame(rows, "k int, v int")
    side = big.filter("k is not null and k <> 3").groupBy("k").agg(F.count("*").alias("n"), F.min("v").alias("low"))
    want = {k: min(v for kk, v in rows if kk == k) for k in {k for k, _ in rows} if k not in (None, 3)}
    for shares in (3, 1000):
        got = share_join(big, side, "k", "n", len(rows), shares=shares).collect()
        assert sorted((r.v, r.low) for r in got) == sorted(((v, want.get(k)) for k, v in rows), key=lambda x: x[0])
        inner = share_join(big, side, "k", "n", len(rows), "inner", shares)
        assert inner.count() == sum(k in want for k, _ in rows)
