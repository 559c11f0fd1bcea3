"""Connected components of an undirected graph in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.joins import share_join
from ratingflow.session import stored


def connected_components(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``pairs``.

    Every round contracts the graph: each node moves to the neighbour that
    comes first in a fixed random order, then to where that neighbour moves,
    and pairs that fall together vanish.  On a path about two thirds of the
    nodes vanish per round and a star is gone after two, so the number of
    rounds grows with the logarithm of the longest path.  A hub is no
    burden: neighbours are aggregated before the shuffle and nodes with many
    pairs are looked up in a broadcast.  Pairs with a null end are ignored; a
    pair of equal ends makes a component of one node.
    """
    ends = pairs.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    nodes = ends.filter(F.col("a") == F.col("b")).select(F.col("a").alias("node")).distinct()
    left = stored(_joined_once(ends), "pairs")
    moves: list[DataFrame] = []
    while n := left.count():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), "b")).alias("first"),
                                     F.count(F.lit(1)).alias("rows"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b"))
        step = stored(near.select(F.col("a").alias("node"), F.least("first", own)["b"].alias("to"), "rows"), "step")
        arriving = step.groupBy("to").agg(F.count(F.lit(1)).alias("arriving"))
        onward = step.select(F.col("node").alias("to"), F.col("to").alias("onward")).join(arriving, "to")
        move = stored(share_join(step, onward, "to", "arriving", 2 * n).select(
            "node", F.coalesce("onward", "to").alias("to"), "rows"), "move")
        for end in ("a", "b"):
            left = share_join(left, move.withColumnRenamed("node", end), end, "rows", n) \
                .withColumn(end, F.coalesce("to", end)).drop("to")
        left = stored(_joined_once(left), "pairs")
        moves.append(move.drop("rows"))
    if not moves:
        return nodes.select("node", F.col("node").alias("component"))
    roots = moves.pop()
    while moves:
        roots = stored(_follow(moves.pop(), roots), "roots")  # each round's nodes were nodes of the round before
    smallest = roots.groupBy("to").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("rows"))
    found = share_join(roots, stored(smallest, "smallest"), "to", "rows", roots.count()).select("node", "component")
    alone = nodes.join(found, "node", "left_anti").select("node", F.col("node").alias("component"))
    return found.unionByName(alone)


def _joined_once(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("a") != F.col("b")) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _follow(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``earlier`` moves continued by ``later`` ones."""
    arriving = earlier.groupBy("to").agg(F.count(F.lit(1)).alias("rows"))
    onward = later.select(F.col("node").alias("to"), F.col("to").alias("onward")).join(arriving, "to")
    return share_join(earlier, stored(onward, "onward"), "to", "rows", earlier.count()) \
        .select("node", F.coalesce("onward", "to").alias("to"))
