"""Periods of steady rating against trying every way to cut the days."""

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from ratingflow import schemas
from ratingflow.plans.feeds import load_review_feed
from ratingflow.plans.rating_changes import business_rating_changes, steady_periods
from ratingflow.sources import load_table


def _best_cut(days, penalty):
    """Every cut of lists of stars; ties to the earliest last start, then the one before."""
    found = []
    for n in range(len(days)):
        for inner in combinations(range(1, len(days)), n):
            cuts = [0, *inner, len(days)]
            parts = [np.concatenate(days[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            found.append((sum(((p - p.mean()) ** 2).sum() + penalty for p in parts), cuts[:-1]))
    least = min(total for total, _ in found)
    return min((cuts for total, cuts in found if total <= least + 1e-6), key=lambda c: c[::-1])


def test_every_cut_of_few_days():
    rng = random.Random(8)  # made-up ratings
    for _ in range(150):
        days = [[rng.choice([1.0, 2.0, 5.0]) for _ in range(rng.randrange(1, 4))] for _ in range(rng.randrange(1, 9))]
        n, s, q = (np.array([f(d) for d in days], float) for f in (len, sum, lambda d: sum(x * x for x in d)))
        penalty = rng.choice([0.5, 2.0, 10.0])
        assert steady_periods(n, s, q, penalty) == _best_cut(days, penalty)


def test_a_drop_in_ratings_is_found(spark):
    lines = [(f"incoming/reviews/2025-03-{d:02d}/rv.txt", i + 1, dt.datetime(2025, 4, 1), f"r{d}-{i}::u::b::{5 if d < 15 else 1}")
             for d in range(1, 29) for i in range(2)]
    lines += [(name.replace(".txt", ".txt.retry"), *rest) for name, *rest in lines[:8]]  # delivered again, counted once
    got = [tuple(r) for r in business_rating_changes(spark.createDataFrame(lines, schemas.FEED)).orderBy("period").collect()]
    assert got == [("b", 1, dt.date(2025, 3, 1), dt.date(2025, 3, 14), 28, 5.0), ("b", 2, dt.date(2025, 3, 15), dt.date(2025, 3, 28), 28, 1.0)]
    assert business_rating_changes(spark.createDataFrame([], schemas.FEED)).count() == 0


def test_periods_of_the_feed_hold_every_review(spark, data_root):
    feed = load_table(spark, os.path.join(data_root, "sf0.01"), "review_feed")
    lines = {(r.file_name.split("/")[2], r.review_id, r.user_id, r.business_id, r.stars) for r in load_review_feed(feed).collect()}
    per_business = defaultdict(int)
    for line in lines:
        per_business[line[3]] += 1
    rows = business_rating_changes(feed).collect()
    got = defaultdict(int)
    for r in rows:
        got[r.business_id] += r.reviews
    assert got == per_business and len({(r.business_id, r.period) for r in rows}) == len(rows)
