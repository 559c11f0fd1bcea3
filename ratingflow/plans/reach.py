"""How many nodes each node can reach within a few steps, estimated.

Sets of reachable nodes would grow with the square of the graph.  Each node
keeps a sketch instead, which counts different nodes within a few per cent in a
few kilobytes; sketches merge, so one more step takes the union of the
sketches that a node's links lead to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.joins import DEFAULT_HOT_ROWS
from ratingflow.plans.graph import nodes_of, send_along, split_hub_edges
from ratingflow.session import bucketed_table


def nodes_within_steps(edges: DataFrame, max_steps: int = 3, precision: int = 12,
                       hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``node``, ``steps`` from 1 to ``max_steps`` and ``nodes_estimate``, the
    number of nodes within that many steps, the node itself included.

    A step follows an edge row from src to dst whatever its weight.  A sketch has
    2 ** ``precision`` places; its relative error is about 1.04 / sqrt(places),
    1.6 % by default.  A node's estimate never falls as steps grow.
    """
    own = nodes_of(edges).select(F.col("node").alias("a"), F.col("node").alias("b"))
    links = edges.select(F.col("dst").alias("a"), F.col("src").alias("b")).distinct()
    links = links.filter(F.col("a") != F.col("b")).union(own)  # sketches travel from where a link leads to where it starts
    first = links.groupBy(F.col("b").alias("node")).agg(F.hll_sketch_agg(F.xxhash64("a"), F.lit(precision)).alias("sketch"))
    reached = [bucketed_table(first, "node", name="reach")]
    if max_steps > 1:
        along = split_hub_edges(links, hot_rows, "reach-links")
    while len(reached) < max_steps:
        union = send_along(*along, reached[-1], "sketch").groupBy(F.col("b").alias("node")) \
            .agg(F.hll_union_agg("sketch").alias("sketch"))
        reached.append(bucketed_table(union, "node", name="reach"))
    so_far = Window.partitionBy("node").orderBy("steps")
    found = None
    for steps, state in enumerate(reached, 1):
        rows = state.select("node", F.lit(steps).alias("steps"), F.hll_sketch_estimate("sketch").alias("n"))
        found = rows if found is None else found.union(rows)
    return found.select("node", "steps", F.max("n").over(so_far).alias("nodes_estimate"))
