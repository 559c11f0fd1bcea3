"""Co-reviewed business pairs against a brute-force count over all pairs."""

import itertools
import random

import pytest

from ratingflow.plans import users
from ratingflow.plans.users import business_coreview_pairs
from tests.fixtures import REVIEW_SCHEMA


def brute(rows, m):
    sets = {}
    for _, u, b, _ in rows:
        sets.setdefault(b, set()).add(u)
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared >= m:
            out[(a, b)] = (shared, shared / len(sets[a] | sets[b]))
    return out


@pytest.mark.parametrize("m,hot_rows", [(1, 1_000_000), (2, 1_000_000), (3, 1_000_000), (5, 1_000_000), (3, 10)])
def test_pairs_match_brute_force(spark, m, hot_rows):
    rnd = random.Random(m)
    # made-up reviews: a hot reviewer on most businesses, repeats and null stars
    rows = [(f"r{i}", f"u{rnd.randint(0, 25)}", f"b{rnd.randint(0, 30)}", rnd.choice([1.0, 5.0, None]))
            for i in range(400)]
    rows += [(f"h{i}", "hot", f"b{i}", 4.0) for i in range(0, 31, 1)]
    rows += rows[:20]
    got = {(r.business_a, r.business_b): (r.shared_users, r.jaccard)
           for r in business_coreview_pairs(spark.createDataFrame(rows, REVIEW_SCHEMA), m, hot_rows).collect()}
    want = brute(rows, m)
    assert got.keys() == want.keys()
    for k, (s, j) in want.items():
        assert got[k][0] == s and abs(got[k][1] - j) < 1e-12


def test_only_reviewer_sets_are_shuffled(spark, monkeypatch):
    # small limits, so that businesses fall into many blocks and their pairs into many steps
    monkeypatch.setattr(users, "_BLOCK_USERS", 60)
    monkeypatch.setattr(users, "_PAIRS_AT_ONCE", 50)
    rnd = random.Random(9)
    rows = [(f"r{i}", f"u{rnd.randint(0, 40)}", f"b{rnd.randint(0, 60)}", 3.0) for i in range(700)]
    pairs = business_coreview_pairs(spark.createDataFrame(rows, REVIEW_SCHEMA))
    assert {(r.business_a, r.business_b): r.shared_users for r in pairs.collect()} == {k: v[0] for k, v in brute(rows, 3).items()}
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("FlatMapGroupsInArrow") == 1
