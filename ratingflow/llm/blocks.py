"""Every query against every row, in blocks of bounded size.

The rows are dealt into blocks.  Every query is sent to all blocks and passes
by them one batch after the other, so a task holds one block and one batch of
queries, however many of either there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import map_batches

BLOCK_BYTES = 64 << 20  # of vectors in one block, in double precision

Search = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


def finite(vector: Column) -> Column:
    """Whether the vector has components and all of them are numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def against_blocks(rows: DataFrame, queries: DataFrame, prepare: Callable[[pa.Table], Search], schema: str,
                   order: str | None = None) -> DataFrame:
    """What the searches that ``prepare`` makes of the blocks of ``rows`` find
    for the batches of ``queries``.

    Both have a column ``vector``.  Queries reach a block sorted by ``order``.
    """
    n, longest = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n * longest * 8 // BLOCK_BYTES))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)).cast("int")
    both = rows.withColumn("block", own).withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("block", every).withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def run(batches):
        held, search = [], None
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            edge = len(asks) - int(asks.sum())
            if edge:
                held.append(batch.slice(0, edge))
            if held and edge < len(asks):
                search = search or prepare(pa.Table.from_batches(held).combine_chunks())
                yield from search(batch.slice(edge))

    placed = both.repartitionById(blocks, F.col("block")).sortWithinPartitions(*filter(None, ["asks", order]))
    return map_batches(placed, run, schema)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def by_length(vectors: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray]]:
    """Each length that occurs among the vectors, with the places of those that have it."""
    lengths = np.array([len(v) for v in vectors], np.int64)
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


def best(owner: np.ndarray, score: np.ndarray, place: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` entries of each owner with the highest scores, ties to the lower
    place, sorted by owner and rank."""
    order = np.lexsort((place, -score, owner))
    owner, score, place = owner[order], score[order], place[order]
    first = np.searchsorted(owner, owner)
    kept = np.arange(len(owner)) - first < k
    return owner[kept], score[kept], place[kept]
