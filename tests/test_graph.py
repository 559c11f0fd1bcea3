"""Iterative graph algorithms against plain-Python versions on the same edges."""

import collections
import os
import random

import numpy as np
import pytest

from ratingflow.plans import graph
from tests.fixtures import EDGE_SCHEMA


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def edges(spark, data_root, request):
    return spark.read.parquet(os.path.join(data_root, request.param, "edges.parquet"))


@pytest.fixture(scope="module")
def edge_rows(edges):
    return [tuple(r) for r in edges.collect()]


def test_weakly_connected_components(edges, edge_rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edge_rows:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.node: (r.component, r.size)
           for r in graph.weakly_connected_components(edges).collect()}
    assert got == want


def test_wcc_chain_and_isolated_pairs(spark):
    rows = [(f"n{i:02d}", f"n{i + 1:02d}", 1) for i in range(12)] + [("z", "y", 3), ("q", "q", 1)]
    got = {r.node: (r.component, r.size)
           for r in graph.weakly_connected_components(spark.createDataFrame(rows, EDGE_SCHEMA)).collect()}
    assert got["n12"] == ("n00", 13) and got["z"] == ("y", 2) and got["q"] == ("q", 1)


@pytest.mark.parametrize("hot_rows", [1_000_000, 40])
def test_hop_distance(edges, edge_rows, hot_rows):
    adj = collections.defaultdict(set)
    for s, d, _ in edge_rows:
        adj[s].add(d)
    start = "H0000000 "
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r.node: r.hops for r in graph.hop_distance_from_node(edges, start, hot_rows).collect()}
    assert got == dist
    assert graph.hop_distance_from_node(edges, "no such node").count() == 0


def test_pagerank_matches_power_iteration(edges, edge_rows):
    nodes = sorted({s for s, _, _ in edge_rows} | {d for _, d, _ in edge_rows})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = collections.defaultdict(float)
    for s, d, x in edge_rows:
        if x > 0:
            w[(idx[s], idx[d])] += x
    out = np.zeros(n)
    for (u, _), x in w.items():
        out[u] += x
    src = np.array([u for u, _ in w]); dst = np.array([v for _, v in w]); val = np.array(list(w.values()))
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        c = np.zeros(n)
        np.add.at(c, dst, rank[src] * val / out[src])
        new = 0.15 / n + 0.85 * (c + rank[out == 0].sum() / n)
        done = np.abs(new - rank).max() < 1e-17
        rank = new
        if done:
            break
    got = {r.node: r.rank for r in graph.weighted_pagerank(edges).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - rank[idx[k]]) / rank[idx[k]] for k in nodes) < 1e-6


def test_hubs_kept_apart_give_the_same_ranks_and_no_tables(spark):
    rows = [("hub", f"n{i}", i + 1) for i in range(6)] + [(f"n{i}", "hub", 1) for i in range(0, 6, 2)] + [("n1", "n2", 3)]
    edges = spark.createDataFrame(rows, EDGE_SCHEMA)
    apart, together = ({r.node: r.rank for r in graph.weighted_pagerank(edges, hot_rows=n).collect()} for n in (3, 100))
    assert apart.keys() == together.keys() and all(abs(apart[n] - together[n]) < 1e-7 for n in together)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("ratingflow_")]


def test_triangles_small(spark):
    rows = [("a", "b", 1), ("b", "c", -2), ("c", "a", 0), ("a", "c", 5), ("c", "d", 1),
            ("d", "a", 1), ("a", "a", 9), ("e", "a", 1)]
    got = {r.node: r.triangles for r in graph.node_triangle_counts(spark.createDataFrame(rows, EDGE_SCHEMA)).collect()}
    assert got == {"a": 2, "b": 1, "c": 2, "d": 1}


@pytest.mark.parametrize("hot_rows", [4, 1_000_000])
def test_triangles_equal_brute_force_and_only_numbers_meet_in_lists(spark, monkeypatch, hot_rows):
    rng = random.Random(3)
    rows = [(rng.choice(["hub", f"n{rng.randrange(25)}"]), f"n{rng.randrange(25)}", 1) for _ in range(140)]
    rows += rows[:9] + [(b, a, 2) for a, b, _ in rows[:9]] + [(None, "n1", 1), ("n2", None, 1), ("", "n1", 1), ("", "n2", 1), ("n1", "n2", 1)]
    near = collections.defaultdict(set)
    for a, b, _ in rows:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    want = {a: sum(c in near[b] for b in near[a] for c in near[a]) // 2 for a in near}
    kept, cut = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: kept.append(df) or cut(df))
    got = graph.node_triangle_counts(spark.createDataFrame(rows, EDGE_SCHEMA), hot_rows).collect()
    assert {r.node: r.triangles for r in got} == {a: n for a, n in want.items() if n} and len(got) == len({r.node for r in got})
    assert [kind for _, kind in kept[0].dtypes] == ["bigint", "bigint"]


def propagate(edge_rows):
    """Settled labels and the number of rounds."""
    nbrs = collections.defaultdict(set)
    nodes = set()
    for s, d, _ in edge_rows:
        nodes |= {s, d}
        if s != d:
            nbrs[s].add(d)
            nbrs[d].add(s)
    label = {n: n for n in nodes}
    history = [label]
    while True:
        new = {}
        for v in nodes:
            if not nbrs[v]:
                new[v] = label[v]
                continue
            counts = collections.Counter(label[u] for u in nbrs[v])
            best = max(counts.values())
            new[v] = min(lab for lab, c in counts.items() if c == best)
        history.append(new)
        label = new
        if new in history[-3:-1]:
            return label, len(history) - 1


@pytest.mark.parametrize("hot_rows", [1_000_000, 40])
def test_label_propagation_matches_python(edges, edge_rows, hot_rows):
    got = {r.node: r.community
           for r in graph.label_propagation_communities(edges, hot_rows=hot_rows).collect()}
    assert got == propagate(edge_rows)[0]


def test_label_propagation_goes_on_until_labels_settle(spark):
    rows = [(f"n{i:02d}", f"n{i + 1:02d}", 1) for i in range(14)] + [("n00", "n02", 1), ("q", "q", 1)]
    want, rounds = propagate(rows)
    assert rounds > 5
    got = {r.node: r.community
           for r in graph.label_propagation_communities(spark.createDataFrame(rows, EDGE_SCHEMA)).collect()}
    assert got == want


def test_unfinished_ranks_are_an_error(spark):
    rows = [("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("a", "c", 1)]
    with pytest.raises(RuntimeError, match="still change"):
        graph.weighted_pagerank(spark.createDataFrame(rows, EDGE_SCHEMA), max_rounds=2)


def bellman_ford(rows, start):
    nodes = {s for s, _, _ in rows} | {d for _, d, _ in rows}
    inf = float("inf")
    dist = {n: inf for n in nodes}
    if start not in nodes:
        return {}
    dist[start] = 0
    for _ in range(len(nodes)):
        changed = False
        for s, d, w in rows:
            if dist[s] != inf and dist[s] + w < dist[d]:
                dist[d] = dist[s] + w
                changed = True
        if not changed:
            break
    bad = {d for s, d, w in rows if dist[s] != inf and dist[s] + w < dist[d]}
    adj = collections.defaultdict(set)
    for s, d, _ in rows:
        adj[s].add(d)
    stack, seen = list(bad), set(bad)
    while stack:
        for v in adj[stack.pop()]:
            if v not in seen:
                seen.add(v)
                stack.append(v)
    return {n: (None if n in seen else int(dist[n]), n in seen)
            for n in nodes if dist[n] != inf or n in seen}


@pytest.mark.parametrize("rows,start", [
    ([("s", "a", 4), ("s", "b", 1), ("b", "a", 2), ("a", "c", -3), ("c", "d", 0), ("x", "s", 1)], "s"),
    ([("s", "a", 1), ("a", "b", -2), ("b", "a", 1), ("b", "c", 5), ("s", "d", 2)], "s"),
    ([("s", "a", 1), ("a", "b", 2), ("b", "c", -4), ("c", "a", 1), ("c", "e", 1), ("s", "f", 3)], "s"),
    ([("s", "a", 1), ("a", "a", -1), ("a", "b", 1)], "s"),
])
def test_shortest_paths_small(spark, rows, start):
    got = {r.node: (r.distance, r.unbounded)
           for r in graph.shortest_weighted_paths(spark.createDataFrame(rows, EDGE_SCHEMA), start).collect()}
    assert got == bellman_ford(rows, start)


def test_shortest_paths_on_table(edges, edge_rows):
    got = {r.node: (r.distance, r.unbounded) for r in graph.shortest_weighted_paths(edges).collect()}
    assert got == bellman_ford(edge_rows, "H0000000 ")


def test_empty_graph(spark):
    empty = spark.createDataFrame([], EDGE_SCHEMA)
    for fn in [graph.weighted_pagerank, graph.weakly_connected_components, graph.hop_distance_from_node,
               graph.label_propagation_communities, graph.node_triangle_counts, graph.shortest_weighted_paths]:
        assert fn(empty).count() == 0
