"""Strongly connected components against plain reachability."""

import os
import random

import pytest

from ratingflow import schemas
from ratingflow.plans.strong_components import STRONGLY_CONNECTED_COMPONENTS_SQL, strongly_connected_components
from ratingflow.sources import load_table
from tests.compare import assert_same_rows, duck


def _components(links):
    nodes = {x for link in links for x in link}
    out = {n: [b for a, b in links if a == n] for n in nodes}
    reach = {}
    for n in nodes:
        seen, todo = {n}, [n]
        while todo:
            new = set(out[todo.pop()]) - seen
            seen |= new
            todo += new
        reach[n] = seen
    groups = {n: {m for m in reach[n] if n in reach[m]} for n in nodes}
    return {(n, min(g), len(g)) for n, g in groups.items()}


def _edges(spark, links):
    return spark.createDataFrame([(a, b, w) for w, (a, b) in enumerate(links)], schemas.EDGES)


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_reachability_also_with_all_links_reversed(spark, seed):
    rng = random.Random(seed)
    links = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(55)]
    links += [("h", f"n{i}") for i in range(30)] + [("n3", "h"), ("A ", "A"), ("A", "A"), ("s", "s")]
    want = _components(links)
    for given in (links, [(b, a) for a, b in links]):
        for hot_rows in (20, 10**6):
            assert {tuple(r) for r in strongly_connected_components(_edges(spark, given), hot_rows).collect()} == want


def test_chains_rings_and_no_links(spark):
    ring = [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)]
    links = ring + [("r0", "c0"), ("c0", "c1"), ("c1", "c2"), ("c2", "x"), ("x", "y"), ("y", "x")]
    assert {tuple(r) for r in strongly_connected_components(_edges(spark, links)).collect()} == _components(links)
    assert strongly_connected_components(_edges(spark, links).limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_components_of_the_edge_table(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    found = strongly_connected_components(load_table(spark, folder, "edges"))
    assert_same_rows(found, duck(folder), STRONGLY_CONNECTED_COMPONENTS_SQL)
