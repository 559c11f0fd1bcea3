"""The trie of conversations that begin alike.

A node stands for the first d turns that some conversations share.  Nodes are
told apart by a 128-bit digest of these turns, so counts are plain aggregates.
What a node needs from everything below it is summed in tables of nodes: each
digest gets a slot of its own through a minimal perfect hash, counts lie in flat
arrays by slot, and sums run from the deepest nodes up through an array of parent
slots.

No table holds the whole trie.  A subtree that at most about sqrt(W) turns pass
through, W being the sum of all depths, lies in one of many tables by itself.
The nodes above such subtrees are sqrt(W) at most and make up the last table.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.batches import map_batches
from ratingflow.llm.words import mixed
from ratingflow.session import stored

_PIECE = 1 << 20  # characters of joined ids in one row


class SlotTable:
    """A minimal perfect hash: each of n different digests has its own slot from 0 to n - 1.

    Digests that meet no other in a table twice their number take their cell;
    the rest go on to the next, smaller table.  Slots remember their digest, so
    one that is not in the table is recognised.
    """

    def __init__(self, digests: np.ndarray):
        """``digests`` has two 64-bit numbers a row; repeated ones share a slot."""
        left, taken = np.unique(digests, axis=0), 0
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.zeros_like(left)
        while len(left):
            cell = self._cell(left, len(self.levels), 2 * len(left))
            alone = np.bincount(cell, minlength=2 * len(left)) == 1
            slot = taken + np.cumsum(alone) - 1
            self.levels.append((alone, slot))
            placed = alone[cell]
            self.digests[slot[cell[placed]]] = left[placed]
            left, taken = left[~placed], taken + int(placed.sum())

    @staticmethod
    def _cell(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(digests[:, 0] + mixed(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.digests)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 if the table lacks it."""
        found = np.full(len(digests), -1)
        for level, (alone, slot) in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            cell = self._cell(digests[open_], level, len(alone))
            hit = alone[cell]
            open_, at = open_[hit], slot[cell[hit]]
            same = (self.digests[at] == digests[open_]).all(axis=1)
            found[open_[same]] = at[same]
        return found


def _digests(table: pa.Table, a: str, b: str) -> np.ndarray:
    return np.stack([table.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in (a, b)], axis=1)


def _summed(table: pa.Table) -> pa.Table:
    """The nodes with the sums over their subtrees and, as ``up_conv_id``, their
    parent's ``conv_id`` if it is in the table.  ``leaves``, ``saved`` and
    ``children`` bring what was summed below in other tables."""
    digests = _digests(table, "a", "b")
    slots = SlotTable(digests)
    at, n = slots.find(digests), len(slots)
    columns = {c: np.zeros(n, np.int64) for c in ("depth", "n_convs", "chars", "leaves", "saved", "children")}
    for c, values in columns.items():
        values[at] = table.column(c).to_numpy()
    parent, inside = np.full(n, -1), table.column("up_a").is_valid().to_numpy()
    parent[at[inside]] = slots.find(_digests(table.filter(pa.array(inside)), "up_a", "up_b"))
    columns["children"] += np.bincount(parent[parent >= 0], minlength=n)
    columns["leaves"] += columns["children"] == 0
    columns["saved"] += (columns["n_convs"] - 1) * columns["chars"]
    deepest = np.argsort(-columns["depth"], kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(columns["depth"][deepest])) + 1):
        level = level[parent[level] >= 0]
        for c in ("leaves", "saved"):
            np.add.at(columns[c], parent[level], columns[c][level])
    for c in ("leaves", "saved", "children"):
        table = table.set_column(table.column_names.index(c), c, pa.array(columns[c][at]))
    row = np.zeros(n, np.int64)
    row[at] = np.arange(n)
    above = pa.array(row[parent[at]], mask=parent[at] < 0)
    return table.set_column(table.column_names.index("up_conv_id"), "up_conv_id", table.column("conv_id").take(above))


def _turn_rows(turns: DataFrame) -> DataFrame:
    """Per turn its depth, the digests of the turns up to it (``a``, ``b``) and
    before it (``up_a``, ``up_b``), and how many turns are left, itself included.

    A digest is the exclusive or of hashes of turn and depth; only hashes are
    shuffled, no texts.
    """
    said = turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit(1), "role", "text").alias("y"),
                        F.char_length("text").cast("bigint").alias("chars"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = said.withColumn("depth", F.row_number().over(order)).withColumn("length", F.count(F.lit(1)).over(whole)) \
        .withColumn("x", F.xxhash64("depth", "x")).withColumn("y", F.xxhash64("depth", "y"))
    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("a", F.bit_xor("x").over(so_far)).withColumn("b", F.bit_xor("y").over(so_far)).select(
        "conv_id", "depth", "chars", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
        F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), (F.col("length") - F.col("depth") + 1).alias("left"))


def _id_hashes(ends: DataFrame) -> DataFrame:
    """For each node (``a``, ``b``) the SHA-256 of its ids in order, joined by commas.

    Ids are joined in pieces where they lie after a sort, so the task that
    hashes a node with very many reads few rows and holds one piece at a time.
    """
    def join(batches):
        for batch in batches:
            nodes = _digests(pa.Table.from_batches([batch]), "a", "b")
            edges = [0, *(np.flatnonzero((nodes[1:] != nodes[:-1]).any(axis=1)) + 1).tolist(), len(nodes)]
            low = np.array([i for start, end in zip(edges[:-1], edges[1:]) for i in range(start, end, _PIECE // 32)])
            ids, high = batch.column("conv_id").to_pylist(), np.append(low[1:], len(nodes))
            first = batch.take(pa.array(low))
            yield first.append_column("ids", pa.array([",".join(map(str, ids[i:j])) for i, j in zip(low, high)]))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    yield row(node, state)
                node, state = (a, b), hashlib.sha256(ids.encode())
        if node:
            yield row(node, state)

    def row(node, state):
        return pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": state.hexdigest()}])

    order = ["a", "b", "conv_id"]
    kind = ends.schema["conv_id"].dataType.simpleString()
    pieces = map_batches(ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order), join,
                         f"a bigint, b bigint, conv_id {kind}, ids string")
    return map_batches(pieces.repartition("a", "b").sortWithinPartitions(*order), digest, "a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row for each different sequence of first turns, from the empty one on.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the
    number of turns; ``parent_conv_id`` is the parent's ``conv_id``, null at the
    root.  ``n_convs`` counts the conversations that begin so, ``n_children`` the
    ways in which they go on and ``n_leaves`` the nodes without children from here
    down.  ``saved_tokens`` sums up, from here down, the characters of each node's
    last text for every conversation but the first, which a cache of prefixes
    saves.  ``ends_sha256`` is the hash of the ids of those that end here, in order
    and joined by commas.

    Turns are ordered by ``turn``, null first; equal numbers come in an order that
    depends only on role and text.  Null roles and texts count as empty.  Rows
    without ``id`` are left out.  ``conversations`` may name, in its column ``id``,
    conversations without turns.  Without any conversation there is no node.
    """
    said = turns.select(turns[id].alias("conv_id"), turns[turn].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"),
                        F.coalesce(turns[text], F.lit("")).alias("text")).filter(F.col("conv_id").isNotNull())
    rows = stored(_turn_rows(said), "turns")
    started = rows.filter("depth = 1").select("conv_id")
    if conversations is not None:
        started = started.union(conversations.select(conversations[id])).dropna().distinct()
    start = {"depth": F.lit(0), "chars": F.lit(0).cast("bigint"), "a": F.lit(0).cast("bigint"), "b": F.lit(0).cast("bigint")}

    nodes = stored(rows.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("left").alias("weight"),
        *(F.first(c).alias(c) for c in ("depth", "chars", "up_a", "up_b"))), "nodes")
    limit = math.isqrt(nodes.agg(F.sum("weight")).first()[0] or 0)
    none = F.lit(None).cast("bigint")
    root = started.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0") \
        .withColumns(start | {"up_a": none, "up_b": none})
    crown = stored(nodes.filter(F.col("weight") > limit).drop("weight").unionByName(root), "crown")

    # nodes below the crown, each with the highest node of its subtree there
    keys = F.broadcast(crown.select("a", "b"))  # limit + 1 rows at most
    top = rows.join(keys, ["a", "b"], "left_anti").groupBy("conv_id").agg(F.min(F.struct("depth", "a", "b")).alias("top"))
    light = nodes.filter(F.col("weight") <= limit).drop("weight").join(top, "conv_id")
    shards = nodes.count() // max(limit, 1) + 1
    sums = {c: F.lit(0).cast("bigint") for c in ("leaves", "saved", "children")}
    sums["up_conv_id"] = F.lit(None).cast(nodes.schema["conv_id"].dataType)
    light = light.withColumn("shard", F.pmod(F.xxhash64("top.a", "top.b"), F.lit(shards))).drop("top").withColumns(sums)
    above = F.broadcast(crown.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id")))
    below = stored(light.groupBy("shard").applyInArrow(_summed, light.schema).drop("shard"), "below")

    # the crown, with the sums of the subtrees that hang from it
    hanging = below.join(above.drop("parent_conv_id"), ["up_a", "up_b"], "left_semi").groupBy("up_a", "up_b").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.count(F.lit(1)).alias("children")) \
        .withColumnsRenamed({"up_a": "a", "up_b": "b"})
    crown = crown.join(hanging, ["a", "b"], "left").fillna(0, ["leaves", "saved", "children"]) \
        .withColumn("up_conv_id", sums["up_conv_id"])
    known = below.join(above, ["up_a", "up_b"], "left").withColumn("up_conv_id", F.coalesce("up_conv_id", "parent_conv_id")) \
        .drop("parent_conv_id").unionByName(crown.groupBy().applyInArrow(_summed, crown.schema))

    silent = started.join(rows.filter("depth = 1"), "conv_id", "left_anti").select(start["a"].alias("a"), start["b"].alias("b"), "conv_id")
    hashes = _id_hashes(rows.filter("left = 1").select("a", "b", "conv_id").unionByName(silent))
    return known.join(hashes, ["a", "b"], "left").select(
        F.col("conv_id").alias(id), F.col("depth").cast("bigint").alias("depth"), F.col("up_conv_id").alias(f"parent_{id}"), "n_convs",
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
