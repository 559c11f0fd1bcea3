"""Businesses that may have been entered twice, found by nearly equal addresses.

One edit changes one of several separate pieces of a text at most, so of one
piece more than there are edits, at least one is left in the other text, at
nearly the same place.  Each address picks the pieces of four characters that
are rarest in the whole table, which are house numbers and odd street names, and
meets the addresses that hold one of them anywhere.  Most that meet use quite
different letters and are told apart by one comparison of two numbers.  Texts too
short for that many pieces meet on what is left of both after deleting some
characters.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.text import CONTROL_CHARS
from ratingflow.session import stored

_RUN = 4
_SLOTS = 1 << 18  # runs are counted in this many slots
_ROWS = 50_000  # points handed on at a time


def _runs(text: str) -> list[int]:
    return [zlib.crc32(text[i:i + _RUN].encode()) for i in range(len(text) - _RUN + 1)]


def _slot_counts(addresses: DataFrame) -> np.ndarray:
    """How often the runs of each slot occur in all addresses."""
    def count(batches):
        total = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            runs = [run for text in batch.column(0).to_pylist() for run in _runs(text)]
            total += np.bincount(np.array(runs, np.int64) % _SLOTS, minlength=_SLOTS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    out = np.zeros(_SLOTS, np.int64)
    sums = addresses.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    for row in sums.toLocalIterator():  # _SLOTS rows at most
        out[row.slot] = row.n
    return out


def _letters(text: str) -> int:
    """63 bits for the letters of a text; an edit changes two of them at most."""
    bits, seen = 0, Counter()
    for c in text:
        bits ^= 1 << (ord(c) * 29 + seen[c] * 17) % 63
        seen[c] += 1
    return bits


def _rarest_pieces(weights: list[int], pieces: int) -> list[int]:
    """Where to cut ``pieces`` runs that do not overlap and are rarest in sum."""
    # for every number of pieces and every end of the text: the least sum so far
    sums = [[0] * (len(weights) + _RUN)]
    for _ in range(pieces):
        least, longer = float("inf"), [float("inf")] * _RUN
        for before, weight in zip(sums[-1], weights):
            if before + weight < least:
                least = before + weight
            longer.append(least)
        sums.append(longer)
    places, end = [], len(weights) + _RUN - 1
    for longer in reversed(sums[1:]):
        end = longer.index(longer[end]) - _RUN
        places.append(end)
    return places


def _meeting_points(addresses: DataFrame, edits: int) -> DataFrame:
    """``address, letters, place, point, picked``: of two near addresses, each
    has a picked point that is a point of the other, at places that differ by
    ``edits`` at most."""
    counts = addresses.sparkSession.sparkContext.broadcast(_slot_counts(addresses))
    short = _RUN * (edits + 1) - 1  # characters of the longest text with too few pieces

    def points(text: str):
        if len(text) > short:
            runs = _runs(text)
            picked = set(_rarest_pieces([int(counts.value[run % _SLOTS]) for run in runs], edits + 1))
            yield from ((i, run, i in picked) for i, run in enumerate(runs))
        if len(text) <= short + edits:
            left = {"".join(c for i, c in enumerate(text) if i not in gone)
                    for n in range(min(edits, len(text)) + 1) for gone in combinations(range(len(text)), n)}
            yield from ((0, -1 - zlib.crc32(rest.encode()), True) for rest in left)

    def run(batches):
        types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.bool_()]
        names = ["address", "letters", "place", "point", "picked"]
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                letters = _letters(text)
                rows += [(text, letters, *point) for point in points(text)]
                if len(rows) >= _ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return addresses.mapInArrow(run, "address string, letters bigint, place int, point bigint, picked boolean")


def _asked_for(points: DataFrame) -> DataFrame:
    """The points that some address picked, and few others.  Most points are parts
    of cities and the like, which no address picks."""
    slot = F.pmod("point", F.lit(_SLOTS))
    slots = points.filter("picked").select(slot.alias("slot")).distinct()  # _SLOTS rows at most
    return points.join(F.broadcast(slots), slot == F.col("slot"), "left_semi")


def possible_duplicate_businesses(business: DataFrame, max_edits: int = 3) -> DataFrame:
    """``business_a, business_b, edits``: pairs of ids of which any two addresses
    differ by at most ``max_edits`` characters inserted, deleted or replaced.

    Addresses are compared without blanks and control characters and without the
    case of A to Z; those that are null or empty then match nothing.  Each
    different address is compared once, however many businesses share it.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate("full_address", letters + CONTROL_CHARS, letters.lower())
    owners = stored(business.select("business_id", plain.alias("address")).filter("address <> ''").distinct(), "addresses")
    points = stored(_meeting_points(owners.select("address").distinct(), max_edits), "points")
    x, y = _asked_for(points).alias("x"), points.filter("picked").alias("y")
    # The letters tell most apart, at less cost than a look at the addresses.
    near = x.join(y.hint("merge"), (F.col("x.point") == F.col("y.point"))
                  & (F.bit_count(F.col("x.letters").bitwiseXOR(F.col("y.letters"))) <= 2 * max_edits)
                  & (F.abs(F.col("x.place") - F.col("y.place")) <= max_edits)
                  & (F.col("x.address") < F.col("y.address"))
                  & (F.levenshtein("x.address", "y.address", max_edits) >= 0)) \
        .select(F.col("x.address").alias("a"), F.col("y.address").alias("b")).distinct() \
        .withColumn("edits", F.levenshtein("a", "b", max_edits))
    same = owners.groupBy("address").agg(F.count(F.lit(1)).alias("n")).filter("n > 1") \
        .select(F.col("address").alias("a"), F.col("address").alias("b"), F.lit(0).alias("edits"))
    pairs = stored(near.unionByName(same), "near-addresses")
    a, b = (owners.select(F.col("address").alias(side), F.col("business_id").alias(f"id_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").filter("id_a <> id_b") \
        .groupBy(F.least("id_a", "id_b").alias("business_a"), F.greatest("id_a", "id_b").alias("business_b")) \
        .agg(F.min("edits").alias("edits"))


POSSIBLE_DUPLICATE_BUSINESSES_SQL = """
WITH a AS (SELECT DISTINCT business_id AS id, translate(regexp_replace(full_address, '[\\x00-\\x20]', '', 'g'),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address FROM business),
t AS (SELECT id, address FROM a WHERE address <> ''),
pairs AS (SELECT x.id AS business_a, y.id AS business_b, x.address AS p, y.address AS q FROM t x JOIN t y
          ON x.id < y.id AND abs(length(x.address) - length(y.address)) <= 3)
SELECT business_a, business_b, CAST(min(levenshtein(p, q)) AS INTEGER) AS edits FROM pairs
WHERE levenshtein(p, q) <= 3 GROUP BY ALL
"""
