"""Approximate summaries are within their stated error of the exact values."""

import math
import os

import pytest

from ratingflow.plans import reviews
from ratingflow.sources import load_table
from tests.compare import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_reviewer_estimates(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    exact = dict(duck(d).execute(
        "SELECT business_id, count(DISTINCT user_id) FROM review GROUP BY business_id").fetchall())
    got = {r.business_id: r.reviewers_estimate
           for r in reviews.approx_distinct_reviewers_per_business(load_table(spark, d, "review")).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for k, n in exact.items():
        e = got[k]
        if n <= 100:
            assert e == n
        assert math.floor(n * 0.85) <= e <= math.ceil(n * 1.15)
        close += math.floor(n * 0.95) <= e <= math.ceil(n * 1.05)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_count_quantiles(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    ns = sorted(n for (n,) in duck(d).execute("SELECT count(*) FROM review GROUP BY business_id").fetchall())
    row = reviews.approx_review_count_quantiles(load_table(spark, d, "review")).collect()[0]
    total = len(ns)
    assert row.businesses == total and row.max_reviews == ns[-1]
    for p, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        ranks = [i + 1 for i, n in enumerate(ns) if n == value]
        assert ranks, "value must occur"
        target = p * total
        assert min(abs(r - target) for r in ranks) <= 0.01 * total + 1
