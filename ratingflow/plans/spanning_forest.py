"""The lightest links that still connect all nodes which the graph connects.

Every component, at first each node, picks the lightest link that leaves it;
all these links belong to the forest.  What they connect becomes one component,
links inside it vanish, and of several links between two components only the
lightest stays.  At least half of the components vanish per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.components import connected_components
from ratingflow.operators.joins import share_join
from ratingflow.session import stored


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """``node_a``, ``node_b`` (the greater label) and ``weight`` for each pair of the forest.

    Direction and self-loops do not count, and a pair weighs as much as the
    lightest edge row between its nodes.  Equal weights are ordered by label, so
    there is one result only; pairs without any known weight come last.
    """
    pairs = edges.filter(F.col("src") != F.col("dst")) \
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.min("weight").alias("weight"))
    order = F.struct(F.isnull("weight").alias("unknown"), "weight", F.col("a").alias("node_a"), F.col("b").alias("node_b"))
    left = stored(pairs.select("a", "b", order.alias("pair")), "pairs")
    chosen = left.select("pair").limit(0)
    while n := left.count():
        both = left.union(left.select("b", "a", "pair"))
        lightest = stored(both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct("pair", "b")).alias("least"), F.count(F.lit(1)).alias("rows")), "lightest")
        chosen = chosen.union(lightest.select("least.pair"))
        merged = connected_components(lightest.select(F.col("node").alias("a"), "least.b"))
        merged = stored(merged.join(lightest.select("node", "rows"), "node"), "merged")
        for end in ("a", "b"):
            left = share_join(left, merged.withColumnRenamed("node", end), end, "rows", n) \
                .withColumn(end, F.col("component")).drop("component")
        left = stored(left.filter(F.col("a") != F.col("b")).groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .agg(F.min("pair").alias("pair")), "pairs")
    return chosen.distinct().select("pair.node_a", "pair.node_b", "pair.weight")
