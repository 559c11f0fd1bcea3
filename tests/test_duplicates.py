"""Nearly equal addresses against comparing all of them."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ratingflow import schemas
from ratingflow.plans import duplicates
from ratingflow.plans.duplicates import possible_duplicate_businesses
from ratingflow.sources import load_table


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _plain(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "" if c > " ")


def _expected(rows, most=3):
    texts, best = {(id, _plain(address)) for id, address, _ in rows if _plain(address)}, {}
    for i, a in texts:
        for j, b in texts:
            if i < j and abs(len(a) - len(b)) <= most and (n := _edits(a, b)) <= most:
                best[i, j] = min(n, best.get((i, j), most))
    return {(*pair, n) for pair, n in best.items()}


def _changed(rng, text):
    text = list(text)
    for _ in range(rng.randrange(5)):
        at = rng.randrange(len(text) + 1)
        text[at:at + rng.randrange(2)] = rng.choice(["", "x", "É", "7", " "])
    return "".join(text)


@pytest.mark.parametrize("most", [3, 1])
def test_made_up_addresses(spark, most):
    rng = random.Random(6)
    known = ["12 Alder StSte 100Palo Alto, CA 94312", "9 Elm", "a", "aaaaaaaaaaaaaaaaaaaaaaaa", "Rue de l'Été 5, Stanford,,  CA", "1234567890123456"]
    rows = [(f"b{i}", _changed(rng, rng.choice(known)), None) for i in range(160)]
    rows += rows[:9] + [("b1", "9 elm", None), ("n", None, None), ("e", " \t", None)]
    got = possible_duplicate_businesses(spark.createDataFrame(rows, schemas.BUSINESS), most).collect()
    assert {tuple(r) for r in got} == _expected(rows, most) and len(got) == len({tuple(r)[:2] for r in got})


def test_business_table(spark, data_root):
    business = load_table(spark, f"{data_root}/sf0.001", "business")
    rows = [tuple(r) for r in business.select("business_id", "full_address", "categories_raw").collect()]
    assert {tuple(r) for r in possible_duplicate_businesses(business).collect()} == _expected(rows)
    assert possible_duplicate_businesses(business.limit(0)).count() == 0


def test_a_shared_city_brings_no_addresses_together(spark):
    texts = [f"{1000 + 37 * i}{''.join(random.Random(i).choices('abcdefghijk', k=12))}kingsmoor,wa98121" for i in range(200)]
    points = duplicates._meeting_points(spark.createDataFrame([(t,) for t in texts], "address string"), 3)
    picked = [(r.address, r.place) for r in points.filter("picked").collect()]
    assert len(picked) == 4 * len(texts)
    assert sum(place >= 16 for _, place in picked) < len(texts) / 10  # rare pieces, not those of the city


def test_parts_that_no_address_picks_are_left_out(spark):
    texts = [f"{1000 + 37 * i}{''.join(random.Random(i).choices('abcdefghijk', k=12))}kingsmoor,wa98121" for i in range(200)]
    points = duplicates._meeting_points(spark.createDataFrame([(t,) for t in texts], "address string"), 3).cache()
    asked = duplicates._asked_for(points)
    picked = {r.point for r in points.filter("picked").select("point").distinct().collect()}
    assert asked.filter(F.col("point").isin(picked)).count() == points.filter(F.col("point").isin(picked)).count()
    assert asked.count() < 0.7 * points.count()


def test_rarest_pieces_equal_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        weights = [rng.randrange(9) for _ in range(rng.randrange(9, 16))]
        places = sorted(duplicates._rarest_pieces(weights, 3))
        ways = [p for p in combinations(range(len(weights)), 3) if p[1] - p[0] >= 4 and p[2] - p[1] >= 4]
        assert tuple(places) in ways and sum(weights[i] for i in places) == min(sum(weights[i] for i in p) for p in ways)
