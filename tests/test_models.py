"""Rating models: exact baseline on built rows, recommendation and model properties."""

import os
import random
from collections import defaultdict

import pytest

from ratingflow.plans import models
from ratingflow.sources import load_table
from tests.fixtures import REVIEW_SCHEMA


def test_baseline_by_hand(spark):
    rows = [("r1", "u1", "b1", 5.0), ("r2", "u2", "b1", 3.0), ("r3", "u1", "b2", 1.0), ("r4", "u1", "b2", None)]
    got = {(r.user_id, r.business_id): r.prediction
           for r in models.rating_baseline_predictions(spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()}
    mu = 3.0
    b1, b2 = (2 + 0) / 27, (1 - 3) / 26
    u1 = ((5 - mu - b1) + (1 - mu - b2)) / 12
    u2 = (3 - mu - b1) / 11
    want = {("u1", "b1"): mu + u1 + b1, ("u2", "b1"): mu + u2 + b1, ("u1", "b2"): mu + u1 + b2}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert abs(got[key] - min(max(value, 1.0), 5.0)) < 1e-12


def best_unseen(rows, k):
    """Every user against every rated business, the plain way."""
    rated = [(u, b, s) for _, u, b, s in rows if s is not None]
    mu = sum(s for *_, s in rated) / len(rated)
    by_business, by_user = defaultdict(list), defaultdict(list)
    for _, b, s in rated:
        by_business[b].append(s - mu)
    b_i = {b: sum(v) / (25 + len(v)) for b, v in by_business.items()}
    for u, b, s in rated:
        by_user[u].append(s - mu - b_i[b])
    b_u = {u: sum(v) / (10 + len(v)) for u, v in by_user.items()}
    seen = {(u, b) for _, u, b, _ in rows}
    order = sorted(b_i, key=lambda b: (-round(b_i[b], 12), b))
    out = {}
    for u in {u for _, u, _, _ in rows}:
        for i, b in enumerate([b for b in order if (u, b) not in seen][:k], 1):
            out[u, i] = (b, round(min(max(mu + b_u.get(u, 0.0) + b_i[b], 1.0), 5.0), 9))
    return out


@pytest.mark.parametrize("block", [3, 100_000])
def test_recommendations_equal_brute_force(spark, block):
    """Made-up reviews: one user has rated all but two businesses, one gave no
    stars, one business has no stars, and one review is repeated."""
    rng = random.Random(5)
    rows = [(f"r{i}", f"u{rng.randrange(12)}", f"b{rng.randrange(30):02d}", float(rng.randint(1, 5)))
            for i in range(150)]
    rows += [(f"h{i}", "hot", f"b{i:02d}", float(i % 5 + 1)) for i in range(28)]
    rows += [("x1", "silent", "b03", None), ("x2", "u1", "unrated", None), rows[0]]
    got = models.user_business_recommendations(spark.createDataFrame(rows, REVIEW_SCHEMA), k=5, block=block).collect()
    assert {(r.user_id, r.position): (r.business_id, round(r.predicted_stars, 9)) for r in got} == best_unseen(rows, 5)
    assert len(got) == len({(r.user_id, r.position) for r in got})


def test_category_signal_is_found(spark):
    """Made-up businesses: those with the category Good are rated 5, those with
    Bad 2, whatever their other categories."""
    kinds = ["Good", "Bad"]
    business = spark.createDataFrame(
        [(f"b{i}", f"{i} Main St, Palo Alto, CA 94301", f"List({kinds[i % 2]}, Rare{i // 4})") for i in range(400)],
        "business_id string, full_address string, categories_raw string")
    review = spark.createDataFrame([(f"r{i}", "u", f"b{i}", [5.0, 2.0][i % 2]) for i in range(400)], REVIEW_SCHEMA)
    held = models.high_rating_classifier(business, review).filter("held_out").collect()
    assert len(held) > 40 and sum(r.label == r.prediction for r in held) >= 0.95 * len(held)
    groups = defaultdict(set)
    for r in models.business_category_clusters(business, k=2).collect():
        groups[r.cluster].add(r.categories[0])
    assert sorted(map(sorted, groups.values())) == [["Bad"], ["Good"]]


def test_classifier_and_clusters_cover_businesses(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    business, review = load_table(spark, d, "business"), load_table(spark, d, "review")
    scored = models.high_rating_classifier(business, review)
    rows = scored.collect()
    held = [r for r in rows if r.held_out]
    assert held and all(r.prediction in (0, 1) and 0.0 <= r.probability <= 1.0 for r in rows)
    clusters = models.business_category_clusters(business, k=4).collect()
    ids = {r.business_id for r in business.select("business_id").distinct().collect()}
    assert {r.business_id for r in clusters} == ids and len(clusters) == len(ids)
    assert {r.cluster for r in clusters} <= {-1, 0, 1, 2, 3}
