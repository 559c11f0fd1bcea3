"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets a key: the signs of its projections on random
directions, one after the other.  Similar vectors agree on most signs, so after
sorting by key they often stand close together.  Each vector is compared with
the next ones in that order; pairs that are similar enough are joined, across
all passes.  A pair that one pass parts, by an early sign or at the edge of a
task, meets in another.

The more vectors share a label, the deeper two keys must agree to stand close,
so the number of passes is worked out for each label from a sample of its
vectors.  Very many vectors that all lie close to one another, yet below the
threshold, need many passes; comparing all pairs may then be cheaper, which the
caller can ask for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import map_batches
from ratingflow.operators import connected_components, share_join
from ratingflow.session import stored

PASSES = 12  # at least, and as many at a time
WINDOW = 64
RECALL = 0.999  # of the pairs that are only just similar enough; closer ones meet more often
_BLOCK = 2048  # vectors of one group that are compared in one go
_SAMPLE = 512


def _units(column: pa.Array) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _passes_needed(x: np.ndarray, rows: int, threshold: float, passes: int, window: int) -> int:
    """How many passes find the links among ``rows`` vectors of which ``x`` is a sample.

    Two vectors agree on a sign with a probability that follows from their
    angle around the sample's mean.  For each vector that tells how many signs
    leave no more than half a window of others beside it, and how likely a
    vector just similar enough agrees on all of these.
    """
    around = x - x.mean(axis=0)
    length = np.maximum(np.linalg.norm(around, axis=1), 1e-9)
    agree = 1 - np.arccos(np.clip(around @ around.T / np.outer(length, length), -1, 1)) / np.pi
    agree[x @ x.T >= threshold] = 0
    pair = 1 - np.arccos(np.clip(1 - (1 - threshold) / length ** 2, -1, 1)) / np.pi
    meet, beside = np.zeros(len(x)), np.ones_like(agree)
    for signs in range(63):
        meet = np.where((meet == 0) & (beside.mean(axis=1) * rows <= window / 2), pair ** signs, meet)
        beside *= agree
    meet = np.maximum(meet, min(1, window / rows))  # also in an order that says nothing
    while ((1 - meet) ** passes).mean() > 1 - RECALL:
        passes += passes // 4 + 1
    return passes


def _kinds(vectors: DataFrame, total: int, threshold: float, passes: int, window: int) -> DataFrame:
    """Per kind a number, its ``rows``, its ``passes`` and, if they do not fit into one window, the ``centre`` of its vectors."""
    sizes = stored(vectors.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("component", F.monotonically_increasing_id()), "sizes")
    large = sizes.filter(F.col("rows") > window).select("kind", "rows", F.col("rows").alias("n"))
    sample = share_join(vectors.select("kind", "row", "vector"), large, "kind", "rows", total, "inner") \
        .filter(F.pmod(F.xxhash64("row"), F.col("n")) < _SAMPLE)

    def plan(table: pa.Table) -> pa.Table:
        x = _units(table.column("vector").combine_chunks())
        needed = _passes_needed(x, table.column("n")[0].as_py(), threshold, passes, window)
        return pa.table({"kind": table.column("kind")[:1], "passes": pa.array([needed], pa.int32()),
                         "centre": pa.array([x.mean(axis=0).tolist()], pa.list_(pa.float64()))})

    plans = sample.groupBy("kind").applyInArrow(plan, "kind string, passes int, centre array<double>")
    return stored(sizes.join(plans, "kind", "left").withColumn("passes", F.coalesce("passes", F.lit(passes))), "kinds")


def _keys(vectors: DataFrame, first: int, end: int) -> DataFrame:
    """Each vector once for every pass from ``first`` up to ``end`` that its kind needs, with the pass's key."""
    def run(batches):
        for batch in batches:
            sizes, needed = np.array([len(v) for v in batch.column(2)]), batch.column(3).to_numpy()
            for size in np.unique(sizes):
                for p in range(first, end):
                    part = batch.filter(pa.array((sizes == size) & (needed > p)))
                    if part.num_rows:
                        planes = np.random.default_rng([int(size), p]).standard_normal((size, 62))
                        centre = part.column(4).flatten().to_numpy().reshape(-1, size)
                        keys = ((_units(part.column(2)) - centre) @ planes > 0) @ (np.int64(1) << np.arange(61, -1, -1))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(part), p), pa.int32()), part.column(1), pa.array(keys),
                             part.column(0), part.column(2)], ["pass", "kind", "key", "row", "vector"])

    return map_batches(vectors.select("row", "kind", "vector", "passes", "centre"), run,
                       "pass int, kind string, key bigint, row bigint, vector array<double>")


def _joined(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """For every member of the pairs one that it is connected with, the same for all that are."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in pairs:
        root[find(a)] = find(b)
    return {x: find(x) for x in root}


def _neighbour_links(sorted_keys: DataFrame, threshold: float, window: int) -> DataFrame:
    def run(batches):
        before = None
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = pa.Table.from_batches([batch.slice(start, 512)])
                table = part if before is None else pa.concat_tables([before, part])
                table = table.combine_chunks()
                run_of = [*zip(table.column("pass").to_pylist(), table.column("kind").to_pylist())]
                edges = [0, *(i for i in range(1, len(run_of)) if run_of[i] != run_of[i - 1]), len(run_of)]
                rows, found = table.column("row").to_numpy(), []
                for low, high in zip(edges[:-1], edges[1:]):
                    x = _units(table.column("vector").slice(low, high - low).combine_chunks())
                    i, j = np.nonzero(np.triu(x @ x.T >= threshold, 1))
                    near = j - i <= window
                    found += zip(rows[low + i[near]].tolist(), rows[low + j[near]].tolist())
                links = [(a, b) for a, b in _joined(found).items() if a != b]
                if links:
                    a, b = zip(*links)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                before = table.slice(max(0, table.num_rows - window))

    return map_batches(sorted_keys, run, "a bigint, b bigint")


def _links_of_passes(vectors: DataFrame, total: int, threshold: float, passes: int, window: int) -> DataFrame:
    """Pairs that connect what the passes find, ``passes`` of them at a time."""
    kinds = _kinds(vectors, total, threshold, passes, window)
    placed = share_join(vectors, kinds, "kind", "rows", total, "inner") \
        .withColumn("centre", F.coalesce("centre", F.transform("vector", lambda x: F.lit(0.0).cast("double"))))
    # few tasks for few vectors, as pairs across the edge of a task do not meet
    tasks = min(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), total * passes // (64 * window) + 1)
    order, links = ["pass", "kind", "key", "row"], None
    for first in range(0, kinds.agg(F.max("passes")).first()[0] or passes, passes):
        keys = _keys(placed.filter(F.col("passes") > first), first, first + passes)
        found = stored(_neighbour_links(keys.repartitionByRange(tasks, *order).sortWithinPartitions(*order), threshold, window),
                       "links")
        links = found if links is None else links.union(found)
    return links


def _compared(members: DataFrame, sizes: DataFrame, total: int, function, schema: str) -> DataFrame:
    """``function`` on tables in which all members of a component (``sizes`` has
    its ``rows``) meet each other.

    A component is cut into blocks, and each pair of blocks is a table by
    itself; small components share a lot.
    """
    blocks = F.ceil(F.col("size") / _BLOCK)
    own = F.pmod(F.xxhash64("row"), F.col("blocks"))
    sizes = sizes.select("component", "rows", F.col("rows").alias("size"))
    placed = share_join(members, sizes, "component", "rows", total, "inner") \
        .withColumn("blocks", blocks).withColumn("block", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))) \
        .withColumn("lot", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(total // _BLOCK + 1)))
                    .otherwise(F.col("component"))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return placed.groupBy("lot", "blocks", "low", "high").applyInArrow(function, schema)


def _similar(table: pa.Table, threshold: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each component of a table sorted by it: where it begins and ends, and which members link."""
    component = table.column("component").to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(component)) + 1).tolist(), len(component)]
    for low, high in zip(edges[:-1], edges[1:]):
        x = _units(table.column("vector").slice(low, high - low).combine_chunks())
        similar = x @ x.T >= threshold
        np.fill_diagonal(similar, False)
        yield low, high, similar


def _all_links(members: DataFrame, sizes: DataFrame, total: int, threshold: float) -> DataFrame:
    """Pairs that connect whatever links within a component, all members compared."""
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("component").combine_chunks()
        root = np.arange(len(table))
        for low, _, similar in _similar(table, threshold):
            left = similar.any(axis=1)
            for i in np.flatnonzero(left):
                reached = np.array([i]) if left[i] else np.zeros(0, int)
                while len(reached):
                    root[low + reached], left[reached] = low + i, False
                    reached = np.flatnonzero(similar[reached].any(axis=0) & left)
        rows, linked = table.column("row").to_numpy(), root != np.arange(len(table))
        return pa.table({"a": pa.array(rows[linked]), "b": pa.array(rows[root[linked]])})

    return _compared(members, sizes, total, link, "a bigint, b bigint")


def _link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """For every member of a group the number of members similar enough."""
    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("component").combine_chunks()
        block, n = table.column("block").to_numpy(), np.zeros(len(table), np.int64)
        for low, high, similar in _similar(table, threshold):
            b = block[low:high]
            if b.min() != b.max():  # pairs within a block are counted where it meets itself
                similar &= b[:, None] != b[None, :]
            n[low:high] = similar.sum(axis=1)
        return pa.table({"row": table.column("row"), "n": pa.array(n)})

    sizes = stored(members.groupBy("component").agg(F.count(F.lit(1)).alias("rows")), "sizes")
    return _compared(members, sizes, members.count(), count, "row bigint, n bigint") \
        .groupBy("row").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(df: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                           threshold: float = 0.93, passes: int = PASSES, window: int = WINDOW,
                           exact: bool = False) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``df``.

    Vectors link if their labels and lengths are equal and their cosine is at
    least ``threshold``.  There are at least ``passes`` passes, and more for a
    label as ``RECALL`` asks; groups are those that they connect.  With ``exact``
    all vectors of a label are compared instead, in blocks, so that no link is
    missed; this work grows with the square of a label.  Within a group
    ``n_links`` counts all links.  ``component_id`` is the smallest id of the
    group and ``kept`` tells whether the row has it.  A vector that is
    null, empty or zero or holds null or non-finite numbers, or that has no
    label, links with nothing.  Rows that repeat an id count one by one.
    """
    v = F.col("vector")
    usable = F.col("label").isNotNull() & (F.size(v) > 0) \
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = stored(df.select(df[id].alias("id"), df[label].alias("label"), df[vector].cast("array<double>").alias("vector"))
                  .withColumn("kind", F.when(usable, F.concat_ws(":", F.size(v), F.col("label").cast("string"))))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    vectors = rows.filter("kind is not null").select("row", "kind", "vector")
    total = vectors.count()
    if exact:
        sizes = stored(vectors.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))
                       .withColumn("component", F.monotonically_increasing_id()), "sizes")
        members = share_join(vectors, sizes, "kind", "rows", total, "inner").select("row", "component", "vector")
        links = _all_links(members, sizes, total, threshold)
    else:
        links = _links_of_passes(vectors, total, threshold, passes, window)
    groups = stored(connected_components(links).withColumnRenamed("node", "row"), "groups")
    counts = _link_counts(rows.select("row", "vector").join(groups, "row"), threshold)
    named = rows.select("row", "id").join(groups, "row").groupBy("component").agg(
        F.min("id").alias("component_id"), F.count(F.lit(1)).alias("rows"))
    out = rows.select("id", "row").join(share_join(groups, named, "component", "rows", total, "inner"), "row", "left").join(counts, "row", "left")
    return out.select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(True)))
