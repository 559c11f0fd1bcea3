"""Nearest vectors by inner product, through randomly rotated one-bit codes.

A vector's difference from the mean is rotated at random and only the signs
are kept.  From these bits and three numbers per vector the inner product with
any query is estimated, with a known error.  A candidate whose estimate stays
below the best found so far by more than its error is passed over; the others
are compared exactly.

``one_bit_index`` makes the codes once; they can be searched many times.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.batches import map_batches
from ratingflow.llm.blocks import against_blocks, best, by_length, finite, matrix
from ratingflow.session import stored

BITS = 256  # at least; a longer vector gets a bit per component
ERRORS = 3.0  # standard errors by which an estimate may be wrong; one in 700 is off by more to the low side
_CODES = 8192
_QUERIES = 256
_PAIR_BYTES = 16 << 20


def _rotation(length: int, bits: int) -> np.ndarray:
    """A random rotation into the space of the codes: bits x length, columns of length one."""
    bits = max(bits, -(-length // 64) * 64)
    return np.linalg.qr(np.random.default_rng([length, bits]).standard_normal((bits, length)))[0]


def _means(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean of the vectors of each length, from one row of sums per task."""
    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, rows in by_length(batch.column(0)):
                x = matrix(batch.column(0).take(pa.array(rows)))
                sums[length] = sums.get(length, 0) + np.append(x.sum(axis=0), len(x))
        yield pa.RecordBatch.from_pydict({"sums": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))})

    parts = map_batches(vectors.select("vector"), add, "sums array<double>") \
        .select(F.size("sums").alias("n"), F.posexplode("sums").alias("pos", "x")) \
        .groupBy("n", "pos").agg(F.sum("x").alias("x")).groupBy("n").agg(
            F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("sums"))
    out = {}
    for row in parts.toLocalIterator():  # one row per length of vectors
        sums = np.array([s.x for s in row.sums])
        out[row.n - 1] = sums[:-1] / sums[-1]
    return out


class Index(NamedTuple):
    """``rows`` has ``id``, ``vector`` and the code of each vector: ``code`` holds
    the signs, ``scale`` turns their product with a query into an inner product,
    ``offset`` is what the mean adds and ``error`` the standard error for a query
    at distance one from the mean.  ``means`` has the mean for each length."""

    rows: DataFrame
    means: dict[int, np.ndarray]


def one_bit_index(df: DataFrame, id: str = "vec_id", vector: str = "embedding", bits: int = BITS) -> Index:
    """The codes of all rows of ``df`` but those whose vector is null, empty or
    zero or holds null or non-finite numbers."""
    rows = df.select(df[id].alias("id"), df[vector].cast("array<double>").alias("vector")) \
        .filter(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    means = _means(rows)

    def encode(batches):
        for batch in batches:
            for length, places in by_length(batch.column(1)):
                part = batch.take(pa.array(places))
                x, mean, turn = matrix(part.column(1)), means[length], _rotation(length, bits)
                around = x - mean
                norm = np.linalg.norm(around, axis=1)
                turned = around @ turn.T
                overlap = np.abs(turned).sum(axis=1) / np.sqrt(len(turn))  # of code and vector, times its norm
                known = overlap > 0
                overlap = np.where(known, overlap, 1)
                packed = np.packbits(turned > 0, axis=1)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array([row.tobytes() for row in packed], pa.binary()),
                    pa.array(np.where(known, norm ** 2 / overlap / np.sqrt(len(turn)), 0)), pa.array(around @ mean),
                    pa.array(norm * np.sqrt(np.maximum((norm / overlap) ** 2 - 1, 0) / len(turn)) * known)],
                    ["id", "vector", "code", "scale", "offset", "error"])

    coded = map_batches(rows, encode, f"id {df.schema[id].dataType.simpleString()}, vector array<double>, code binary, "
                                      "scale double, offset double, error double")
    return Index(stored(coded, "codes"), means)


class _Codes:
    """The codes of one block whose vectors have the same length, sorted by id."""

    def __init__(self, table: pa.Table, mean: np.ndarray):
        self.ids = table.column("id").combine_chunks()
        self.x = matrix(table.column("vector"))
        self.code = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(len(table), -1)
        self.scale, self.offset, self.error = (table.column(c).to_numpy().astype(np.float32)
                                               for c in ("scale", "offset", "error"))
        self.mean = mean
        self.turn = _rotation(self.x.shape[1], self.code.shape[1] * 8)
        known = self.ids.dictionary_encode("encode")
        self.names, self.name = known.dictionary, known.indices.to_numpy(zero_copy_only=False)

    def nearest(self, q: np.ndarray, own: np.ndarray, k: int, errors: float) -> tuple[np.ndarray, ...]:
        """For each query the ``k`` best places but those of its ``own`` name."""
        around = q - self.mean
        turned = (around @ self.turn.T).astype(np.float32)
        total, level = turned.sum(axis=1)[:, None], (q @ self.mean).astype(np.float32)[:, None]
        reach = errors * np.linalg.norm(around, axis=1).astype(np.float32)[:, None]
        found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        least = np.full((len(q), 1), -np.inf)
        for start in range(0, len(self.x), _CODES):
            part = slice(start, start + _CODES)
            bits = np.unpackbits(self.code[part], axis=1).astype(np.float32)
            guess = (2 * (turned @ bits.T) - total) * self.scale[part] + self.offset[part] + level
            guess[own[:, None] == self.name[part]] = -np.inf
            if not start:  # the best estimates give a first level to beat
                first = np.argpartition(-guess, min(k, guess.shape[1] - 1), axis=1)[:, :k]
                exact = np.einsum("qd,qkd->qk", q, self.x[first])
                exact[own[:, None] == self.name[first]] = -np.inf
                if first.shape[1] == k:
                    least = exact.min(axis=1)[:, None]
            owner, place = np.nonzero(~(guess + reach * self.error[part] < least - 1e-5 * np.abs(least)))
            kept = own[owner] != self.name[part][place]
            owner, place = owner[kept], place[kept] + start
            size = max(1, _PAIR_BYTES // (8 * q.shape[1]))
            score = np.concatenate([np.zeros(0), *(
                np.einsum("ij,ij->i", q[owner[i:i + size]], self.x[place[i:i + size]]) for i in range(0, len(owner), size))])
            found = best(*(np.concatenate(both) for both in zip(found, (owner, score, place))), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=len(q)) == k)
            last = np.searchsorted(found[0], full, side="right") - 1
            least[full, 0] = np.maximum(least[full, 0], found[1][last])
        return found


def nearest_vectors(index: Index, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding",
                    errors: float = ERRORS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of the ``k`` rows of
    ``index`` with the largest inner product with each row of ``queries``.

    Scores are exact, in double precision; ties go to the smaller id.  A row with
    the query's own id is no neighbour of it, and neither are vectors of another
    length.  All are returned if there are fewer than ``k``.  A query whose vector
    is null, empty or zero or holds null or non-finite numbers finds nothing; one
    that is repeated is answered once per row.  Every row of the index is looked
    at; a neighbour is missed only if its estimate is off by more than ``errors``
    standard errors.
    """
    kind = queries.schema[id].dataType.simpleString()
    asked = stored(queries.select(queries[id].alias("query_id"), queries[vector].cast("array<double>").alias("vector"))
                   .filter(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
                   .withColumn("query", F.monotonically_increasing_id()), "queries")

    means = index.means

    def prepare(block: pa.Table):
        block = block.sort_by("id")
        codes = {length: _Codes(block.take(pa.array(rows)), means[length]) for length, rows in by_length(block.column("vector"))}

        def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for length, rows in by_length(batch.column("vector")):
                for start in range(0, len(rows) if length in codes else 0, _QUERIES):
                    part, among = batch.take(pa.array(rows[start:start + _QUERIES])), codes[length]
                    own = pc.index_in(part.column("query_id"), among.names).fill_null(-1).to_numpy(zero_copy_only=False)
                    owner, score, place = among.nearest(matrix(part.column("vector")), own, k, errors)
                    owner = pa.array(owner)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("query").take(owner), part.column("query_id").take(owner),
                         among.ids.take(pa.array(place)), pa.array(score)], ["query", "query_id", "id", "score"])

        return search

    found = against_blocks(index.rows, asked, prepare,
                           f"query bigint, query_id {kind}, id {index.rows.schema['id'].dataType.simpleString()}, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
