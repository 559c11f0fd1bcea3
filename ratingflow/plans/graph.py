"""Weighted directed graph queries over an edge table ``src, dst, weight``.

Labels compare exactly (case and blanks kept).  Sums are 64-bit.  Iterative
algorithms keep the edge list in a table bucketed by node and write the
per-node state after every round as a table bucketed the same way, in the
shared folder: the per-round join moves no edges, the lineage stays one round
long, and a lost executor recomputes at most one round.  Nothing is collected.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators import group_sum, hot_key_join, sort_by_key, top_k
from ratingflow.operators.components import connected_components
from ratingflow.operators.joins import DEFAULT_HOT_ROWS, share_join
from ratingflow.session import bucketed_table, cut_lineage, stored


def _weight():
    return F.col("weight").cast("bigint")


def nodes_of(edges: DataFrame) -> DataFrame:
    """Every label that occurs as src or dst, once."""
    return edges.select(F.col("src").alias("node")).union(
        edges.select(F.col("dst").alias("node"))).distinct()


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """The simple undirected graph: one ``(a, b)`` row per direction of every
    adjacent pair of different nodes."""
    e = edges.filter(F.col("src") != F.col("dst"))
    once = e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    return once.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def split_hub_edges(und: DataFrame, hot_rows: int, name: str):
    """Store undirected pairs for message passing: pairs whose source ``a``
    has fewer than ``hot_rows`` pairs go to a table bucketed by ``a``; pairs
    of hub nodes (at most ``pairs / hot_rows`` hubs) go to a separate table
    spread evenly over tasks, to be joined with a broadcast of the hubs'
    state.  Returns (bucketed pairs, hub pairs or None, hub nodes or None)."""
    hubs = und.groupBy("a").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= hot_rows).select("a")
    if hubs.limit(1).count() == 0:
        return bucketed_table(und, "a", name=name), None, None
    hubs = cut_lineage(hubs)
    cold = bucketed_table(und.join(F.broadcast(hubs), "a", "left_anti"), "a", name=name)
    n = int(und.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = cut_lineage(und.join(F.broadcast(hubs), "a", "left_semi").repartition(n))
    return cold, hot, hubs


def send_along(cold: DataFrame, hot, hubs, state: DataFrame, *values: str) -> DataFrame:
    """Every pair (a, b) whose ``a`` is in ``state``: ``b``, the pair's further
    columns and the ``values`` of that row of ``state``.  Bucketed join for
    ordinary nodes, which never gathers the state on the driver, and broadcast of
    hub state for hubs."""
    columns = [*[c for c in cold.columns if c != "a"], *values]
    sent = cold.join(state.hint("merge"), cold["a"] == state["node"]).select(columns)
    if hot is None:
        return sent
    hub_state = state.join(F.broadcast(hubs), state["node"] == hubs["a"], "left_semi")
    return sent.unionByName(hot.join(F.broadcast(hub_state), hot["a"] == hub_state["node"]).select(columns))


class NodeSet:
    """The nodes that a search has reached, as a few tables bucketed by node.

    A level adds its new nodes as one more table.  Two tables are merged when
    the newer one is at least half as large as the older, so there are never more
    than about log2(n) and a node is rewritten as often at most.
    """

    def __init__(self):
        self.parts: list[tuple[int, DataFrame]] = []

    def add(self, nodes: DataFrame) -> int:
        """Add nodes that are not in the set yet, bucketed by ``node``; returns how many."""
        if n := nodes.count():
            self.parts.append((n, nodes))
        while len(self.parts) > 1 and self.parts[-2][0] <= 2 * self.parts[-1][0]:
            (m, older), (k, newer) = self.parts[-2:]
            self.parts[-2:] = [(m + k, bucketed_table(older.union(newer), "node", name="reached"))]
        return n

    def missing(self, nodes: DataFrame) -> DataFrame:
        """Those of ``nodes`` that are not in the set."""
        for _, part in self.parts:
            nodes = nodes.join(part, "node", "left_anti")
        return nodes

    def all(self) -> DataFrame:
        first, *rest = [part for _, part in self.parts]
        for part in rest:
            first = first.union(part)
        return first


# --- degrees and pairs -------------------------------------------------------

def weighted_in_degree(edges: DataFrame) -> DataFrame:
    """Sum of incoming weights per destination label, in label order."""
    sums = group_sum(edges.select("dst", "weight"), "dst", "weight", "in_weight")
    return sort_by_key(sums.withColumnRenamed("dst", "node"), "node")


WEIGHTED_IN_DEGREE_SQL = """
SELECT dst AS node, CAST(sum(weight) AS BIGINT) AS in_weight FROM edges
GROUP BY dst ORDER BY node
"""


def weighted_out_degree(edges: DataFrame) -> DataFrame:
    sums = group_sum(edges.select("src", "weight"), "src", "weight", "out_weight")
    return sums.withColumnRenamed("src", "node")


WEIGHTED_OUT_DEGREE_SQL = """
SELECT src AS node, CAST(sum(weight) AS BIGINT) AS out_weight FROM edges GROUP BY src
"""


def node_degree_summary(edges: DataFrame) -> DataFrame:
    """Per node: in/out edge counts and weight sums, from a single aggregation
    over both ends of every edge (no join)."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    ends = edges.select(F.col("dst").alias("node"), one.alias("i"), zero.alias("o"),
                        _weight().alias("wi"), zero.alias("wo")).union(
        edges.select(F.col("src").alias("node"), zero.alias("i"), one.alias("o"),
                     zero.alias("wi"), _weight().alias("wo")))
    return ends.groupBy("node").agg(F.sum("i").alias("in_edges"), F.sum("o").alias("out_edges"),
                                    F.sum("wi").alias("in_weight"), F.sum("wo").alias("out_weight"))


NODE_DEGREE_SUMMARY_SQL = """
SELECT node, CAST(sum(i) AS BIGINT) AS in_edges, CAST(sum(o) AS BIGINT) AS out_edges,
       CAST(sum(wi) AS BIGINT) AS in_weight, CAST(sum(wo) AS BIGINT) AS out_weight
FROM (SELECT dst AS node, 1 AS i, 0 AS o, weight AS wi, 0 AS wo FROM edges
      UNION ALL SELECT src, 0, 1, 0, weight FROM edges)
GROUP BY node
"""


def top_nodes_by_in_weight(edges: DataFrame, k: int = 10) -> DataFrame:
    sums = group_sum(edges.select("dst", "weight"), "dst", "weight", "in_weight") \
        .withColumnRenamed("dst", "node")
    return top_k(sums, "in_weight", "node", k)


TOP_NODES_BY_IN_WEIGHT_SQL = """
SELECT dst AS node, CAST(sum(weight) AS BIGINT) AS in_weight FROM edges
GROUP BY dst ORDER BY in_weight DESC, node LIMIT 10
"""


def edge_pair_weights(edges: DataFrame) -> DataFrame:
    """Parallel edges collapsed: edge count and weight per ordered pair."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edges"),
                                           F.sum(_weight()).alias("weight"))


EDGE_PAIR_WEIGHTS_SQL = """
SELECT src, dst, count(*) AS edges, CAST(sum(weight) AS BIGINT) AS weight FROM edges GROUP BY src, dst
"""


def reciprocal_edge_pairs(edges: DataFrame) -> DataFrame:
    """Pairs of different nodes joined in both directions, with each
    direction's weight.  Pair weights are aggregated first; the self-join is
    on both labels, so each pair meets only its reverse."""
    pairs = edges.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.sum(_weight()).alias("w"))
    fwd = pairs.filter(F.col("src") < F.col("dst")).select(
        F.col("src").alias("node_a"), F.col("dst").alias("node_b"), F.col("w").alias("weight_ab"))
    back = pairs.filter(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("node_a"), F.col("src").alias("node_b"), F.col("w").alias("weight_ba"))
    return fwd.join(back, ["node_a", "node_b"], "inner")


RECIPROCAL_EDGE_PAIRS_SQL = """
SELECT f.src AS node_a, f.dst AS node_b, f.w AS weight_ab, b.w AS weight_ba
FROM (SELECT src, dst, CAST(sum(weight) AS BIGINT) AS w FROM edges GROUP BY ALL) f
JOIN (SELECT src, dst, CAST(sum(weight) AS BIGINT) AS w FROM edges GROUP BY ALL) b
  ON f.src = b.dst AND f.dst = b.src
WHERE f.src < f.dst
"""


# --- triangles ----------------------------------------------------------------

def node_triangle_counts(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Triangles per node of the simple undirected graph.

    Every undirected edge is oriented from its lower-ranked end to its
    higher-ranked end (rank = degree, then number).  A node then has at most
    about sqrt(2m) out-neighbours, the high-degree hubs having the fewest.
    Nodes are numbered first, so that lists of numbers travel, not of labels.
    Each oriented edge (a, b) takes the out-neighbours of b, as a rule the
    shorter list, to those of a; their intersection lists the third corners, so
    every triangle is produced exactly once, at its lowest-ranked edge, and no
    pairs are enumerated.
    Joins of edges with per-node tables split nodes that have at least
    ``hot_rows`` edges over several tasks (``hot_key_join``).  Where each edge
    takes a whole list along, a node's work is edges times list length, so
    nodes are split from the square root of ``hot_rows`` edges on.
    """
    pairs = stored(undirected_pairs(edges).filter("a < b"), "pairs")
    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node")
                   .agg(F.count(F.lit(1)).alias("deg"))
                   .withColumn("id", F.monotonically_increasing_id()), "nodes")
    da, db = (nodes.select(F.col("node").alias(end), F.struct("deg", "id").alias(f"r{end}")) for end in "ab")
    with_ra = hot_key_join(pairs, da, "a", "inner", hot_rows, rows=F.col("ra.deg")).select("b", "ra")
    ranked = hot_key_join(with_ra, db, "b", "inner", hot_rows, rows=F.col("rb.deg"))
    oriented = cut_lineage(ranked.select(F.least("ra", "rb")["id"].alias("a"), F.greatest("ra", "rb")["id"].alias("b")))
    adjacency = oriented.groupBy("a").agg(F.collect_list("b").alias("out"))
    hot_lists = max(2, isqrt(hot_rows))
    with_b = hot_key_join(oriented, adjacency.select(F.col("a").alias("b"), F.col("out").alias("out_b")),
                          "b", "inner", hot_lists)
    with_a = hot_key_join(with_b, adjacency, "a", "inner", hot_lists, keys=oriented)
    corners = with_a.select("a", "b", F.explode(F.array_intersect("out", "out_b")).alias("c"))
    members = corners.select(F.explode(F.array("a", "b", "c")).alias("id"))
    return members.groupBy("id").agg(F.count(F.lit(1)).alias("triangles")) \
        .join(nodes, "id").select("node", "triangles")


NODE_TRIANGLE_COUNTS_SQL = """
WITH und AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM edges WHERE src <> dst),
tri AS (SELECT e1.u AS x, e1.v AS y, e2.v AS z FROM und e1
        JOIN und e2 ON e1.u = e2.u AND e1.v < e2.v
        JOIN und e3 ON e3.u = e1.v AND e3.v = e2.v)
SELECT node, count(*) AS triangles
FROM (SELECT x AS node FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri)
GROUP BY node
"""


# --- connectivity -------------------------------------------------------------

def weakly_connected_components(edges: DataFrame) -> DataFrame:
    """Component (smallest label) and component size of every node, edge
    direction ignored.  The number of rounds grows with the logarithm of the
    longest path (``connected_components``)."""
    found = connected_components(edges, "src", "dst")
    found = stored(found, "components")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size")).withColumn("rows", F.col("size"))
    return share_join(found, sizes, "component", "rows", found.count()).select("node", "component", "size")


def hop_distance_from_node(edges: DataFrame, start: str = "H0000000 ",
                           hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Fewest directed edges from ``start`` to every reachable node
    (breadth-first search, one frontier join per level).  Links are a table
    bucketed by source and the frontier a table bucketed by node, so a level
    moves and writes only the newly reached nodes; nodes with at least ``hot_rows`` links
    are kept apart, spread over all tasks."""
    links = split_hub_edges(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).distinct(),
                            hot_rows, "bfs-links")
    frontier = bucketed_table(nodes_of(edges).filter(F.col("node") == start).select("node", F.lit(0).alias("hops")),
                              "node", name="bfs-frontier")
    nothing, visited, level = frontier, NodeSet(), 0
    while visited.add(frontier):
        level += 1
        reached = send_along(*links, frontier).select(F.col("b").alias("node")).distinct()
        frontier = bucketed_table(visited.missing(reached).select("node", F.lit(level).alias("hops")), "node", name="bfs-frontier")
    return visited.all() if visited.parts else nothing


# --- ranking and communities ---------------------------------------------------

def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
                      max_rounds: int = 1000, extrapolate_every: int = 10,
                      hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """PageRank with rank passed along positive-weight edges in proportion to
    weight; rank of nodes without positive out-weight is spread evenly.

    Power iteration until the largest relative change of any rank is below
    ``tol`` (the remaining error is then below ``tol * d / (1 - d)``).
    Dangling mass needs no extra pass: ranks sum to one, so
    ``new = d * contributions + (1 - d * S) / N`` with S the sum of the
    contributions.  Edge shares are a table bucketed by source and ranks a
    table bucketed by node, so each round moves only the contributions; one
    aggregate per round sums them and measures the previous round's change.

    Every ``extrapolate_every`` rounds the last four iterates are combined by
    quadratic extrapolation (Kamvar et al., 2003), which removes the slowest
    error components and roughly halves the rounds; power iteration then
    continues from the combined vector, so the stopping rule, and with it the
    accuracy, is unchanged.  ``extrapolate_every=0`` turns this off.

    Nodes with at least ``hot_rows`` links are kept apart, spread over all tasks.
    Ranks that still change after ``max_rounds`` rounds are an error.
    """
    nodes = nodes_of(edges)
    w = edges.filter(F.col("weight") > 0).groupBy("src", "dst").agg(F.sum(_weight()).alias("w"))
    out = w.groupBy("src").agg(F.sum("w").alias("out_w"))
    share = split_hub_edges(hot_key_join(w, out, "src", "inner", hot_rows).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), (F.col("w") / F.col("out_w")).alias("p")),
        hot_rows, "pagerank-shares")
    ranks = bucketed_table(nodes.select("node"), "node", name="pagerank-ranks")
    n = ranks.count()
    if n == 0:
        return ranks.select("node", F.lit(None).cast("double").alias("rank"))
    empty = F.lit(None).cast("double")
    ranks = ranks.select("node", F.lit(1.0 / n).alias("rank"), empty.alias("h1"), empty.alias("h2"),
                         empty.alias("h3"))
    steps = 0
    for rounds in range(1, max_rounds + 1):
        contrib = send_along(*share, ranks, "rank") \
            .groupBy(F.col("b").alias("dst")).agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        raw = bucketed_table(ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
                             .select("node", "rank", "h1", "h2", F.coalesce("c", F.lit(0.0)).alias("c")),
                             "node", name="pagerank-ranks")
        total, change = raw.agg(
            F.sum("c"), F.max(F.abs(F.col("rank") - F.col("h1")) / F.col("rank"))).first()
        if change is not None and change < tol:
            break
        base = (1.0 - damping * (total or 0.0)) / n
        ranks = raw.select("node", (F.lit(damping) * F.col("c") + F.lit(base)).alias("rank"),
                           F.col("rank").alias("h1"), F.col("h1").alias("h2"), F.col("h2").alias("h3"))
        steps += 1
        if extrapolate_every and rounds % extrapolate_every == 0 and steps >= 3:
            combined = _quadratic_extrapolation(ranks)
            if combined is not None:
                ranks = combined.select("node", "rank", empty.alias("h1"), empty.alias("h2"), empty.alias("h3"))
                steps = 0
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds")
    return ranks.select("node", "rank")


def _quadratic_extrapolation(ranks: DataFrame):
    """Combine iterates x0..x3 (columns h3, h2, h1, rank) as
    ``b0 x1 + b1 x2 + b2 x3`` with the b fitted by least squares on the
    differences (five inner products, one aggregate); None when the fit is
    degenerate."""
    y1 = F.col("h2") - F.col("h3")
    y2 = F.col("h1") - F.col("h3")
    y3 = F.col("rank") - F.col("h3")
    a11, a12, a22, b1, b2 = ranks.agg(F.sum(y1 * y1), F.sum(y1 * y2), F.sum(y2 * y2),
                                      F.sum(y1 * y3), F.sum(y2 * y3)).first()
    det = (a11 or 0.0) * (a22 or 0.0) - (a12 or 0.0) ** 2
    if not det or abs(det) <= 1e-12 * max(abs(a11 * a22), 1e-300):
        return None
    g1 = -(b1 * a22 - b2 * a12) / det
    g2 = -(a11 * b2 - a12 * b1) / det
    beta0, beta1, beta2 = g1 + g2 + 1.0, g2 + 1.0, 1.0
    scale = beta0 + beta1 + beta2
    if abs(scale) < 1e-12:
        return None
    combined = (F.lit(beta0) * F.col("h2") + F.lit(beta1) * F.col("h1") + F.lit(beta2) * F.col("rank")) / F.lit(scale)
    return ranks.withColumn("rank", combined)


def shortest_weighted_paths(edges: DataFrame, start: str = "H0000000 ") -> DataFrame:
    """Least total edge weight from ``start`` to every node reachable from it.

    Distances are relaxed round by round (Bellman-Ford), each round only from
    the nodes whose distance changed in the previous one.  Weights may be
    zero or negative.  Where a negative cycle can be reached the least weight
    is unbounded: such nodes get ``unbounded = true`` and a null distance.
    A reached node is unbounded when it lies on a negative self-loop or a
    negative two-node cycle, when its best walk uses more edges than there
    are reachable nodes (that walk repeats a node, so it runs around a
    negative cycle), or when an unbounded node has an edge to it.  Rounds end
    when nothing changes, so the result is exact.

    Columns: ``node, distance, hops, unbounded`` (``hops`` is the edge count
    of the best walk found).
    """
    links = bucketed_table(edges.filter(F.col("src") != F.col("dst")).groupBy("src", "dst")
                           .agg(F.min(_weight()).alias("w")), "src", name="paths-links")
    loops = edges.filter((F.col("src") == F.col("dst")) & (F.col("weight") < 0)).select(
        F.col("src").alias("node"))
    pair = links.alias("f").join(links.alias("b"), (F.col("f.src") == F.col("b.dst"))
                                 & (F.col("f.dst") == F.col("b.src")))
    two = pair.filter(F.col("f.w") + F.col("b.w") < 0).select(F.col("f.src").alias("node"))
    seeds = cut_lineage(loops.union(two).distinct().withColumn("seed", F.lit(True)))
    # links say whether they lead to a seed, so that no round has to look it up
    links = bucketed_table(links.join(seeds.withColumnRenamed("node", "dst"), "dst", "left").select(
        "src", "dst", "w", F.coalesce("seed", F.lit(False)).alias("seed")), "src", name="paths-links")
    reachable = hop_distance_from_node(edges, start).count()

    state = bucketed_table(nodes_of(edges).filter(F.col("node") == start).join(seeds, "node", "left").select(
        "node", F.lit(0).cast("bigint").alias("distance"), F.lit(0).alias("hops"),
        F.coalesce("seed", F.lit(False)).alias("unbounded"), F.lit(True).alias("changed")), "node", name="paths-state")
    while state.filter("changed").limit(1).count() > 0:
        frontier = state.filter("changed")
        offers = links.join(frontier, links["src"] == frontier["node"]).select(
            F.col("dst").alias("node"), (F.col("distance") + F.col("w")).alias("d"),
            (F.col("hops") + 1).alias("h"), (F.col("unbounded") | F.col("seed")).alias("u"))
        best = offers.groupBy("node").agg(F.max("u").alias("u"),
                                          F.min(F.struct("d", "h")).alias("dh"))
        merged = state.join(best, "node", "full_outer")
        was_unbounded = F.coalesce("unbounded", F.lit(False))
        newly_unbounded = ~was_unbounded & F.coalesce("u", F.lit(False))
        better = ~was_unbounded & F.col("dh").isNotNull() & (
            F.col("distance").isNull() | (F.col("dh.d") < F.col("distance")))
        nxt = merged.select(
            "node",
            F.when(better, F.col("dh.d")).otherwise(F.col("distance")).alias("distance"),
            F.when(better, F.col("dh.h")).otherwise(F.col("hops")).alias("hops"),
            (was_unbounded | newly_unbounded).alias("unbounded"),
            (better | newly_unbounded).alias("changed"))
        # a node can only reach that many hops in the round it changed
        state = bucketed_table(nxt.withColumn("unbounded", F.col("unbounded") | (F.col("hops") >= reachable)),
                               "node", name="paths-state")
    return state.select("node", F.when(~F.col("unbounded"), F.col("distance")).alias("distance"),
                        F.col("hops").cast("int"), "unbounded")


def label_propagation_communities(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Communities by synchronous label propagation on the simple undirected
    graph: every round each node adopts the label most common among its
    neighbours, ties to the smallest label; isolated nodes keep their own.
    Labels start as the node's own label.  Rounds end when no label changes or
    all labels equal those of two rounds before: neighbours may go on swapping
    their labels, and the labels of the last round are returned then.  The
    edge list and the labels are tables bucketed by node, so only the votes
    (counted partially before their shuffle) move each round; hub nodes with
    at least ``hot_rows`` pairs are fed from a broadcast of their labels."""
    cold, hot, hubs = split_hub_edges(undirected_pairs(edges), hot_rows, "lpa-edges")
    nothing = F.lit(None).cast("string")
    labels = bucketed_table(nodes_of(edges).select("node", F.col("node").alias("community"), nothing.alias("before")),
                            "node", name="lpa-labels")
    while True:
        votes = send_along(cold, hot, hubs, labels, "community") \
            .groupBy(F.col("b").alias("voter"), "community").agg(F.count(F.lit(1)).alias("n"))
        best = votes.groupBy("voter").agg(F.min(F.struct((-F.col("n")).alias("neg"), "community"))
                                          .alias("best")).select("voter", F.col("best.community").alias("new"))
        labels = bucketed_table(labels.join(best, labels["node"] == best["voter"], "left").select(
            "node", F.coalesce("new", "community").alias("community"), F.col("community").alias("before"),
            F.col("before").alias("earlier")), "node", name="lpa-labels")
        changed, differs = labels.agg(F.max(~F.col("community").eqNullSafe(F.col("before"))),
                                      F.max(~F.col("community").eqNullSafe(F.col("earlier")))).first()
        if not changed or not differs:
            return labels.select("node", "community")
