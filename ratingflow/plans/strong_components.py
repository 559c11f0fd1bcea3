"""Strongly connected components: nodes that can all reach one another.

Reachability runs from many start nodes at once.  Every node hands the highest
ranked node that it knows of along its links until nothing changes; the graph
then falls into regions, each with the node that reached all of it.  Those
members that also reach that node, inside the region, are its component.  What
is left goes on without them and without links between regions, as no component
lies in two.  Nodes rank by how many links enter and leave them, so that a large
component is found first.

Nodes without a link in or without one out are components by themselves.  They
are taken away first, again and again, as a long chain would otherwise give one
component per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.joins import DEFAULT_HOT_ROWS, share_join
from ratingflow.plans.graph import NodeSet, nodes_of, send_along, split_hub_edges
from ratingflow.session import bucketed_table, stored


def strongly_connected_components(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``node``, ``component`` (its smallest label) and ``size`` for every node.

    Every edge row is a link from src to dst whatever its weight.  Rounds grow
    with the longest shortest path inside a region and with the longest chain
    that leads into or out of a component; each moves messages only.
    """
    links = stored(edges.filter(F.col("src") != F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b")).distinct(),
                   "links")
    members: DataFrame | None = None
    while not (links := _trimmed(links)).isEmpty():
        region = _regions(links, hot_rows)
        ends = [region.select(F.col("node").alias(end), F.col("first").alias(f"first_{end}")) for end in "ab"]
        inside = stored(links.join(ends[0], "a").join(ends[1], "b").filter("first_a = first_b").select("a", "b"), "links")
        found = _reaching(inside, region.filter("node = first").select("node"), hot_rows)
        found = stored(found.join(region, "node").select("node", "first"), "members")
        members = found if members is None else members.union(found)
        for end in "ab":
            inside = inside.join(found.select(F.col("node").alias(end)), end, "left_anti")
        links = stored(inside, "links")

    nodes = nodes_of(edges)
    if members is not None:
        nodes = nodes.join(members, "node", "left").withColumn("first", F.coalesce("first", "node"))
    else:
        nodes = nodes.withColumn("first", F.col("node"))
    nodes = stored(nodes, "members")
    sizes = nodes.groupBy("first").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size")) \
        .withColumn("rows", F.col("size"))
    return share_join(nodes, sizes, "first", "rows", nodes.count()).select("node", "component", "size")


def _trimmed(links: DataFrame) -> DataFrame:
    """The links without those of nodes that nothing enters or nothing leaves."""
    n = links.count()
    while n:
        through = stored(links.select(F.col("a").alias("node")).distinct().join(
            links.select(F.col("b").alias("node")).distinct(), "node", "left_semi"), "through")
        kept = links
        for end in "ab":
            kept = kept.join(through.withColumnRenamed("node", end), end, "left_semi")
        links = stored(kept, "links")
        before, n = n, links.count()
        if n == before:
            break
    return links


def _regions(links: DataFrame, hot_rows: int) -> DataFrame:
    """``node`` and ``first``, the highest ranked node from which it can be reached."""
    degrees = [links.groupBy(F.col(end).alias("node")).agg(F.count(F.lit(1)).cast("double").alias(end)) for end in "ab"]
    own = F.struct((-F.col("a") * F.col("b")).alias("rank"), F.xxhash64("node").alias("tie"), F.col("node").alias("first"))
    state = bucketed_table(degrees[0].join(degrees[1], "node").select("node", own.alias("best"), F.lit(True).alias("new")),
                           "node", name="regions")
    along = split_hub_edges(links, hot_rows, "region-links")
    while not (told := state.filter("new")).isEmpty():
        heard = send_along(*along, told, "best").groupBy(F.col("b").alias("heard_by")).agg(F.min("best").alias("heard"))
        better = F.coalesce(F.col("heard") < F.col("best"), F.lit(False))
        state = bucketed_table(state.join(heard, state["node"] == heard["heard_by"], "left").select(
            "node", F.when(better, F.col("heard")).otherwise(F.col("best")).alias("best"), better.alias("new")),
            "node", name="regions")
    return stored(state.select("node", "best.first"), "regions")


def _reaching(links: DataFrame, targets: DataFrame, hot_rows: int) -> DataFrame:
    """The nodes from which a target can be reached, the targets included."""
    back = split_hub_edges(links.select(F.col("b").alias("a"), F.col("a").alias("b")), hot_rows, "links-back")
    reached = NodeSet()
    frontier = bucketed_table(targets, "node", name="reached")
    while reached.add(frontier):
        frontier = bucketed_table(reached.missing(send_along(*back, frontier).select(F.col("b").alias("node")).distinct()),
                                  "node", name="reached")
    return reached.all()


STRONGLY_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
links AS (SELECT DISTINCT src, dst FROM edges),
reach AS (SELECT node AS a, node AS b FROM nodes
          UNION SELECT r.a, l.dst FROM reach r JOIN links l ON r.b = l.src),
found AS (SELECT x.a AS node, min(x.b) AS component FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a GROUP BY x.a)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM found
"""
