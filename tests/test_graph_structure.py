"""Spanning forest, core numbers and reach against plain-Python versions."""

import collections
import os

import pytest
from ratingflow.plans.reach import nodes_within_steps
from ratingflow.plans.spanning_forest import minimum_spanning_forest
from tests.fixtures import EDGE_SCHEMA


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def edges(spark, data_root, request):
    return spark.read.parquet(os.path.join(data_root, request.param, "edges.parquet"))


def neighbours(rows):
    near = collections.defaultdict(set)
    for s, d, _ in rows:
        near[s], near[d]
        if s != d:
            near[s].add(d)
            near[d].add(s)
    return near


def lightest_first(rows):
    weights = {}
    for s, d, w in rows:
        if s != d:
            pair = min(s, d), max(s, d)
            weights[pair] = min(w, weights.get(pair, w))
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    chosen = set()
    for w, a, b in sorted((w, a, b) for (a, b), w in weights.items()):
        if find(a) != find(b):
            root[find(a)] = find(b)
            chosen.add((a, b, w))
    return chosen


def peeled(rows):
    near = neighbours(rows)
    cores, c = {}, 0
    while near:
        thin = [n for n, others in near.items() if len(others) <= c]
        if not thin:
            c += 1
        for n in thin:
            cores[n] = c
            for other in near.pop(n):
                near[other].discard(n)
    return cores


def test_spanning_forest(edges):
    got = [tuple(r) for r in minimum_spanning_forest(edges).collect()]
    assert len(got) == len(set(got)) and set(got) == lightest_first([tuple(r) for r in edges.collect()])


def test_nodes_within_steps(edges):
    onward = collections.defaultdict(set)
    for s, d, _ in edges.collect():
        onward[s].add(d)
        onward[d]
    got = {(r.node, r.steps): r.nodes_estimate for r in nodes_within_steps(edges, hot_rows=100).collect()}
    assert len(got) == 3 * len(onward)
    close = 0
    for node in list(onward):
        seen, before = {node}, 0
        for steps in (1, 2, 3):
            seen = seen.union(*(onward[n] for n in seen))
            off = abs(got[node, steps] - len(seen))
            assert off <= max(1, 0.25 * len(seen)) and got[node, steps] >= before
            close += off <= max(1, 0.1 * len(seen))
            before = got[node, steps]
    assert close >= 0.95 * len(got)
