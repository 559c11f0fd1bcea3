"""Hard negatives: rows of another label that score nearly as high with an
anchor as its positives do.

Anchors are put into clusters by direction.  In every block of candidates a
cluster sorts the candidates once, by the highest score that any of its members
could reach with them, which follows from the angle between candidate and
cluster centre and from the widest angle of a member.  Each member walks down
that shared list and stops as soon as nothing further down can change its
result, so results are those of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.batches import map_batches
from ratingflow.llm.blocks import against_blocks, best, by_length, finite, matrix
from ratingflow.session import stored

CLUSTERS = 64
SAMPLE = 4096  # anchors from which the cluster centres are fitted
_MEMBERS = 256
_STEP = 1024


def _unit(x: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, length, out=np.zeros_like(x), where=length > 0)


def _centres(anchors: DataFrame, clusters: int) -> dict[int, np.ndarray]:
    """For each length of vectors the directions that a bounded sample of anchors gathers around."""
    sample = anchors.orderBy(F.xxhash64("anchor"), "anchor").limit(SAMPLE).select("vector").toArrow().column(0)
    out = {}
    for length, rows in by_length(sample):
        x = _unit(matrix(sample.take(pa.array(rows))))
        centres = x[:clusters]
        for _ in range(10):
            near = np.argmax(x @ centres.T, axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, near, x)
            centres = np.where(np.any(sums, axis=1, keepdims=True), _unit(sums), centres)
        out[length] = centres
    return out


def _clustered(anchors: DataFrame, clusters: int) -> DataFrame:
    """The anchors with ``cluster`` and their ``angle`` to its centre, and the centres."""
    centres = _centres(anchors, clusters)

    def place(batches):
        for batch in batches:
            for length, rows in by_length(batch.column("vector")):
                part = batch.take(pa.array(rows))
                own = centres.get(length, np.zeros((1, length)))  # a length that the sample lacks has one cluster
                near = _unit(matrix(part.column("vector"))) @ own.T
                yield part.append_column("cluster", pa.array(np.argmax(near, axis=1).astype(np.int32))) \
                    .append_column("angle", pa.array(np.arccos(np.clip(near.max(axis=1), -1, 1))))

    kinds = ", ".join(f"{name} {kind}" for name, kind in anchors.dtypes)
    return stored(map_batches(anchors, place, f"{kinds}, cluster int, angle double"), "anchors"), centres


class _Candidates:
    """The candidates of one block whose vectors have the same length, in the order of their ids."""

    def __init__(self, table: pa.Table, centres: np.ndarray):
        self.ids, labels = table.column("id").combine_chunks(), table.column("label").combine_chunks().dictionary_encode()
        self.labels, self.label = labels.dictionary, labels.indices.to_numpy(zero_copy_only=False)
        known = self.ids.dictionary_encode("encode")
        self.names, self.name = known.dictionary, known.indices.to_numpy(zero_copy_only=False)
        self.x = matrix(table.column("vector"))
        self.norm = np.linalg.norm(self.x, axis=1)
        self.centres, self.listed = centres, None

    def shared_list(self, cluster: int, widest: float) -> tuple[np.ndarray, np.ndarray]:
        """Candidates by the most that a member of length one can score, with that bound."""
        if self.listed is None or self.listed[0] != cluster:
            angle = np.arccos(np.clip(_unit(self.x) @ self.centres[cluster], -1, 1))
            bound = self.norm * (np.cos(np.maximum(angle - widest, 0)) + 1e-7)  # more than rounding can add
            order = np.argsort(-bound, kind="stable")
            self.listed = cluster, order, np.append(bound[order], -np.inf)
        return self.listed[1:]

    def walk(self, part: pa.RecordBatch, k: int, same: bool, percent: int) -> tuple[np.ndarray, ...]:
        """The ``k`` best places for each member of one cluster."""
        q, most = matrix(part.column("vector")), part.column("most").to_numpy()
        norm = np.linalg.norm(q, axis=1)
        label, own = (pc.index_in(part.column(c), known).fill_null(-1).to_numpy(zero_copy_only=False)
                      for c, known in (("label", self.labels), ("anchor_id", self.names)))
        order, bound = self.shared_list(part.column("cluster")[0].as_py(), part.column("widest")[0].as_py())
        least = np.where(np.isfinite(most), most * percent / 100, -np.inf)  # scores below it no longer matter
        found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        walking = np.arange(len(q))
        for start in range(0, len(order), _STEP):
            walking = walking[~(norm[walking] * bound[start] < least[walking] - 1e-9 * np.abs(least[walking]))]
            if not len(walking):
                break
            place = order[start:start + _STEP]
            score, top = q[walking] @ self.x[place].T, most[walking, None]
            fits = (self.label[place] == label[walking, None]) == same
            if same:
                fits &= self.name[place] != own[walking, None]
            else:
                fits &= (score <= top) & (100 * score >= percent * top)
            i, j = np.nonzero(fits & (score >= least[walking, None] - 1e-9 * np.abs(least[walking, None])))
            found = best(*(np.concatenate(both) for both in zip(found, (walking[i], score[i, j], place[j]))), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=len(q)) == k)
            last = np.searchsorted(found[0], full, side="right") - 1
            least[full] = np.maximum(least[full], found[1][last])
        return found


def _best_matches(rows: DataFrame, queries: DataFrame, centres: dict[int, np.ndarray], k: int, same: bool,
                  percent: int) -> DataFrame:
    """``query``, ``rank``, ``id`` and ``score`` of the ``k`` best rows for each query."""
    def prepare(block: pa.Table):
        block = block.sort_by("id")
        sets = {length: _Candidates(block.take(pa.array(rows)), centres.get(length, np.zeros((1, length))))
                for length, rows in by_length(block.column("vector"))}

        def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for length, places in by_length(batch.column("vector")):
                cluster = batch.column("cluster").to_numpy()[places]
                for members in np.split(places, np.flatnonzero(np.diff(cluster)) + 1) if length in sets else ():
                    for start in range(0, len(members), _MEMBERS):
                        part = batch.take(pa.array(members[start:start + _MEMBERS]))
                        owner, score, place = sets[length].walk(part, k, same, percent)
                        yield pa.RecordBatch.from_arrays(
                            [part.column("query").take(pa.array(owner)), sets[length].ids.take(pa.array(place)),
                             pa.array(score)], ["query", "id", "score"])

        return search

    found = against_blocks(rows, queries, prepare, f"query bigint, id {rows.schema['id'].dataType.simpleString()}, score double",
                           order="cluster")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(df: DataFrame, anchors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, percent: int = 80, clusters: int = CLUSTERS) -> DataFrame:
    """For each row of ``anchors`` and each of its positives the hardest negatives
    among the rows of ``df``: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product with the anchor, exact for whole numbers as
    long as scores stay below 9e13; higher scores come first, ties go to the
    smaller id.  Positives are the first rows of the anchor's label but those
    with its id.  Negatives are the first rows of another label that score no
    more than the positive and at least ``percent`` percent of it.  All are
    returned if there are fewer.  Rows without label or vector, with an empty
    vector or with null or non-finite numbers take no part; vectors of different
    lengths are never compared.  A repeated anchor is answered once per row.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(rows[id].alias("id"), rows[label].alias("label"), rows[vector].cast("array<double>").alias("vector")) \
            .filter(F.col("label").isNotNull() & finite(F.col("vector")))

    rows = stored(usable(df), "candidates")
    asked = usable(anchors).withColumnRenamed("id", "anchor_id").withColumn("anchor", F.monotonically_increasing_id())
    asked, centres = _clustered(stored(asked, "anchors"), clusters)
    widest = asked.groupBy(F.size("vector").alias("n"), "cluster").agg(F.max("angle").alias("widest"))
    asked = stored(asked.withColumn("n", F.size("vector")).join(F.broadcast(widest), ["n", "cluster"]).drop("n", "angle"),
                   "anchors")  # a row per cluster is broadcast

    first = asked.withColumn("query", F.col("anchor")).withColumn("most", F.lit(float("inf")))
    near = _best_matches(rows, first, centres, positives, True, percent) \
        .select(F.col("query").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("most"))
    pairs = stored(near.join(asked, "anchor").withColumn("query", F.monotonically_increasing_id()), "positives")
    found = _best_matches(rows, pairs.drop("positive_id"), centres, negatives, False, percent)
    return found.join(pairs.select("query", "anchor_id", "positive_id", "most"), "query").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("most").alias("positive_score"),
        F.col("score").alias("negative_score"))
