import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ratingflow.llm.hard_negatives import hard_negatives
from ratingflow.llm.nearest import nearest_vectors, one_bit_index
from ratingflow.llm.prefix_trie import SlotTable, prefix_trie

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string"
NAN, INF = float("nan"), float("inf")
ODD = [(None, [1.0, 2.0, 0.5], 1, "x"), (900, None, 1, "x"), (901, [], 1, "x"), (902, [0.0, 0.0, 0.0], 1, "x"),
       (903, [1.0, None, 0.0], 1, "x"), (904, [NAN, 1.0, 1.0], 1, "x"), (905, [INF, 1.0, 1.0], 1, "x"),
       (906, [3.0, 1.0], 1, "x"), (907, [2.0, 2.0], 2, "x"), (908, [1.0, 1.0, 1.0], None, "x")]


def _vectors(n, seed=0):
    """Made-up whole-number vectors with many equal ones, so that scores tie."""
    rng = np.random.default_rng(seed)
    return [(i, rng.integers(-3, 4, 3).astype(float).tolist(), int(rng.integers(3)), "x") for i in range(n)] + ODD


def _finite(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def _by_score(anchor, rows):
    scored = [(sum(a * b for a, b in zip(anchor, r[1])), r[0]) for r in rows if len(r[1]) == len(anchor)]
    return sorted(scored, key=lambda s: (-s[0], s[1] is None, s[1]))


@pytest.mark.parametrize("n,k", [(300, 20), (8, 20), (0, 3)])
def test_nearest_vectors_equal_brute_force(spark, n, k):
    rows = _vectors(n)
    df = spark.createDataFrame(rows, SCHEMA)
    usable = [r for r in rows if _finite(r[1]) and any(r[1])]
    want = {(q[0], i + 1, id, s) for q in usable if q[0] is not None and q[0] % 7 == 0
            for i, (s, id) in enumerate(_by_score(q[1], [r for r in usable if r[0] != q[0]])[:k])}
    found = nearest_vectors(one_bit_index(df), df.filter("vec_id % 7 = 0"), k)
    assert {tuple(r) for r in found.collect()} == want
    assert nearest_vectors(one_bit_index(df.limit(0)), df, k).count() == 0
    assert nearest_vectors(one_bit_index(df), df.limit(0), k).count() == 0


def test_nearest_vectors_are_found_through_estimates(spark):
    x = np.random.default_rng(4).standard_normal((9000, 48)) + 0.5  # made up; more than one set of codes
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id int, embedding array<double>")
    found = nearest_vectors(one_bit_index(df), df.filter("vec_id % 90 = 0"), 10).toPandas()
    scores = x[::90] @ x.T
    scores[np.arange(100), np.arange(0, 9000, 90)] = -np.inf
    want = {(90 * i, j) for i, row in enumerate(np.argsort(-scores, axis=1)[:, :10].tolist()) for j in row}
    assert len(want & set(zip(found.query_id, found.vec_id))) >= 0.99 * len(want) and len(found) == 1000


@pytest.mark.parametrize("n", [400, 5, 0])
def test_hard_negatives_equal_brute_force(spark, n):
    rows = _vectors(n, 1)
    df = spark.createDataFrame(rows, SCHEMA)
    usable = [r for r in rows if _finite(r[1]) and r[2] is not None]
    want = set()
    for a in usable:
        if a[0] is not None and a[0] % 9 == 0:
            others = _by_score(a[1], [r for r in usable if r[2] != a[2]])
            for top, positive in _by_score(a[1], [r for r in usable if r[2] == a[2] and r[0] != a[0]])[:5]:
                band = [s for s in others if 80 * top <= 100 * s[0] <= 100 * top][:5]
                want |= {(a[0], positive, i + 1, id, top, s) for i, (s, id) in enumerate(band)}
    got = hard_negatives(df, df.filter("vec_id % 9 = 0"), clusters=4).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert hard_negatives(df, df.limit(0)).count() == hard_negatives(df.limit(0), df).count() == 0


def test_every_digest_has_a_slot_of_its_own():
    digests = np.random.default_rng(3).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    digests[:2000, 0] = 7
    table = SlotTable(np.concatenate([digests, digests[:10]]))
    assert sorted(table.find(digests).tolist()) == list(range(5000)) and len(table) == 5000
    assert (table.find(digests + np.uint64(1)) == -1).all() and len(SlotTable(digests[:0])) == 0


def _brute_trie(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = {node: [x for x in members if len(x) == len(node) + 1 and x[:-1] == node] for node in members}
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[x] for x in children[node])
    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


def test_prefix_trie_equals_brute_force(spark):
    rng = random.Random(5)  # made-up chat turns; a third of the conversations say the same
    conversations = {i: [("user", "a" * 9), ("bot", "b"), ("user", "c")] if i % 3 == 0 else
                     [(rng.choice(["user", ""]), rng.choice(["", "é", "long text"])) for _ in range(rng.randrange(9))]
                     for i in range(150)}
    conversations[200] = [("user", str(i % 5)) for i in range(300)]
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, t or None, *rest) for c, t, *rest in rows] + [(None, 1, "user", "lost", "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 3]], "conv_id bigint")
    got = prefix_trie(df, ids).collect()
    want = _brute_trie(conversations)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    spoken = prefix_trie(df).collect()
    assert {tuple(r) for r in spoken} == _brute_trie({c: t for c, t in conversations.items() if t})
    assert prefix_trie(df.limit(0)).count() == 0
    assert [tuple(r)[:6] for r in prefix_trie(df.limit(0), ids.limit(1)).collect()] == [(0, 0, None, 1, 0, 1)]
