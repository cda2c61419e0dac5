"""Graph algorithms on the term co-occurrence graph, as iterated DataFrame jobs.

Edges are undirected ``(src, dst)`` rows. Each iteration is a join of the edge table
with the current node values and an aggregate; the node table is broadcast when its
measured size allows. Lineage is cut with reliable checkpoints (written to
``spark.checkpoint.dir``), so a lost executor never forces a replay of all rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.session import checkpoint_root, fits_broadcast


def _both_directions(edges: DataFrame, a: str, b: str, extra: tuple[str, ...] = ()) -> DataFrame:
    fwd = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), *extra)
    rev = edges.select(F.col(b).alias("src"), F.col(a).alias("dst"), *extra)
    return fwd.unionByName(rev)


def _sender(nodes: int):
    """How node values reach the edges: broadcast when so many nodes are within the bounds.

    The nodes of a graph do not change between rounds, so this is decided once.
    """
    return F.broadcast if fits_broadcast(nodes, 24 * nodes) else lambda df: df


def contracted(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges ``(a, b)`` with the same nodes and components, far fewer in a dense graph.

    Each node is linked to its smallest neighbour, and every edge moves to those neighbours of
    its ends. Most edges then have equal ends and go. ``edges`` without loops; they are read twice.
    """
    checkpoint_root(edges.sparkSession)
    lowest = (_both_directions(edges, a, b).groupBy("src")
              .agg(F.least(F.min("dst"), F.first("src")).alias("low")).checkpoint())
    low = _sender(lowest.count())(lowest)
    moved = (edges.join(low.select(F.col("src").alias(a), F.col("low").alias("_a")), a)
             .join(low.select(F.col("src").alias(b), F.col("low").alias("_b")), b)
             .where(F.col("_a") != F.col("_b"))
             .select(F.least("_a", "_b").alias(a), F.greatest("_a", "_b").alias(b)).distinct())
    own = lowest.where(F.col("src") != F.col("low"))
    return moved.unionByName(own.select(F.col("low").alias(a), F.col("src").alias(b)))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)``: the smallest node reachable from each node.

    Every node points to a smaller one of its component. In each round a node and its
    parent take over the smallest grandparent among the neighbours, so trees merge and
    flatten together and the number of rounds grows with the logarithm of the longest path.
    The rounds end when no pointer changes.
    """
    checkpoint_root(edges.sparkSession)
    arcs = _both_directions(edges, a, b).distinct().checkpoint()
    labels = arcs.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.min("src")).alias("label")).checkpoint()
    send = _sender(labels.count())
    while True:
        parents = send(labels.select(F.col("node").alias("label"), F.col("label").alias("up")))
        grand = labels.join(parents, "label")
        far = send(grand.select(F.col("node").alias("dst"), F.col("up").alias("far")))
        own = send(labels.select(F.col("node").alias("src"), "label"))
        offers = (arcs.join(far, "dst").join(own, "src")
                  .select(F.explode(F.array("src", "label")).alias("node"), "far")
                  .groupBy("node").agg(F.min("far").alias("far")))
        new = F.least("up", "far")
        step = (grand.join(offers, "node", "left")
                .select("node", new.alias("label"), (new != F.col("label")).alias("changed"))
                .checkpoint())
        labels = step.drop("changed")
        if step.where("changed").isEmpty():
            return labels.withColumnRenamed("label", "component")


def pagerank(edges: DataFrame, a: str, b: str, weight: str, damping: float = 0.85,
             tol: float = 1e-10, max_rounds: int = 1000, check_every: int = 5) -> DataFrame:
    """Weighted PageRank on an undirected graph: ``(node, rank)``.

    r(v) = (1-d)/N + d * sum_u r(u) w(u,v) / W(u); stops when the summed absolute change
    of one round falls below ``tol``. ``edges`` are read in every round and never copied, so
    they should be a stored table. Several rounds are chained per checkpoint. Raises an
    error if ``max_rounds`` rounds do not get there.
    """
    checkpoint_root(edges.sparkSession)
    arcs = _both_directions(edges, a, b, (weight,))
    nodes = arcs.groupBy(F.col("src").alias("node")).agg(F.sum(weight).alias("_W")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    send = _sender(n)
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))

    def one_round(current: DataFrame) -> DataFrame:
        small = send(current.select(F.col("node").alias("src"), (F.col("rank") / F.col("_W")).alias("_r")))
        flow = (arcs.join(small, "src").groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("_r") * F.col(weight)).alias("_in")))
        return (nodes.join(flow, "node", "left")
                .select("node", "_W", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)))
                        .alias("rank")))

    rounds = 0
    while rounds < max_rounds:
        for _ in range(check_every - 1):
            ranks = one_round(ranks)
            rounds += 1
        before = ranks.checkpoint()
        ranks = one_round(before).checkpoint()
        rounds += 1
        delta = (ranks.join(before.select("node", F.col("rank").alias("_prev")), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("_prev")))).first()[0])
        if delta is not None and delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {rounds} rounds")
