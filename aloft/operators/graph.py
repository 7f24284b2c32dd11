"""Weighted directed graphs as edge and node DataFrames, and weighted PageRank on them.

The graph here is a route network: nodes are airports and edge weights count flights, so its
size is set by the number of routes, not by the number of flights. Edges lie partitioned by their
source, so each PageRank round is a local join with the current scores and one small shuffle that
adds them up by destination. Rounds need no query plan of their own, which would take far longer
than their work.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aloft.sources.tables import TASK_ROWS, bounded_broadcast

# Score tables are broadcast to the fact rows only below this many nodes.
NODE_BROADCAST_ROWS = 1_000_000


def weighted_edges(df: DataFrame, src: str, dst: str, weight: str = "weight") -> DataFrame:
    """One edge per (src, dst) that occurs, weighted by the number of rows."""
    return df.groupBy(src, dst).agg(F.count(F.lit(1)).alias(weight))


def graph_nodes(edges: DataFrame, src: str, dst: str, weight: str = "weight", name: str = "airport") -> DataFrame:
    """(node, out_weight, dangling, start): every end of an edge with its total out-weight
    (0 if none), a dangling mark for out-weight 0, and the starting score 1/N."""
    ends = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias(name)).distinct()
    out = edges.groupBy(F.col(src).alias(name)).agg(F.sum(weight).alias("out_weight"))
    nodes = ends.join(out, name, "left").fillna({"out_weight": 0})
    return nodes.select(
        name,
        F.col("out_weight").cast("long").alias("out_weight"),
        F.when(F.col("out_weight") == 0, 1).otherwise(0).cast("int").alias("dangling"),
        (F.lit(1.0) / F.count(F.lit(1)).over(Window.partitionBy())).alias("start"),
    )


def pagerank(
    edges: DataFrame, src: str, dst: str, weight: str = "weight", alpha: float = 0.15, iterations: int = 20,
    name: str = "airport",
) -> DataFrame:
    """Weighted PageRank: r'(v) = α/N + (1 − α)(D/N + Σ_u r(u)·w(u,v)/W(u)).

    ``W(u)`` is u's out-weight and ``D`` the total score of dangling nodes, spread evenly, so
    the scores stay positive and sum to 1. Runs exactly ``iterations`` rounds from 1/N.
    Returns (node, out_weight, pagerank).
    """
    edges = edges.checkpoint(eager=True)
    nodes = graph_nodes(edges, src, dst, weight, name).checkpoint(eager=True)
    n, parts = max(nodes.count(), 1), 1 + edges.count() // TASK_ROWS
    shares = edges.join(nodes.select(F.col(name).alias(src), "out_weight"), src).select(
        src, dst, (F.col(weight) / F.col("out_weight")).alias("share"))
    links = shares.rdd.map(lambda e: (e[0], (e[1], e[2]))).partitionBy(parts).cache()
    empty = nodes.select(name).rdd.map(lambda v: (v[0], 0.0)).partitionBy(parts).cache()
    ranks = empty.mapValues(lambda _: 1 / n)
    for _ in range(iterations):
        passed = links.join(ranks, parts).map(lambda e: (e[1][0][0], e[1][0][1] * e[1][1]))
        received = passed.union(empty).reduceByKey(add, parts)
        # What is not passed on along edges is the score of dangling nodes.
        even = (alpha + (1 - alpha) * (1 - received.values().sum())) / n
        ranks = received.mapValues(lambda x, even=even: even + (1 - alpha) * x)
    schema = nodes.select(name).schema.add("pagerank", "double")
    scores = edges.sparkSession.createDataFrame(ranks, schema).checkpoint(eager=True)
    links.unpersist()
    empty.unpersist()
    return scores.join(nodes.select(name, "out_weight"), name).select(name, "out_weight", "pagerank")


def attach_node_score(df: DataFrame, scores: DataFrame, key: str, node: str, score: str, how: str = "left") -> DataFrame:
    """Add a node's score to each row by key; with ``how="left"`` unknown nodes get NULL."""
    side = scores.select(F.col(node).alias("_node"), F.col(score))
    return df.join(bounded_broadcast(side, NODE_BROADCAST_ROWS), df[key] == side["_node"], how).drop("_node")
