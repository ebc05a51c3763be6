"""Connected components of a graph given as a table of edges.

Large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond") replace the edges by shorter ones until every node
hangs directly on the smallest node it can reach. No step gathers the
neighbours of a node: each takes a grouped minimum, which Spark combines before
the shuffle, and joins it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mashtun.llm.common import settled


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """One step over edges (a > b). ``upward`` (large star) moves each node's
    greater neighbours to its smallest neighbour, else (small star) its smaller ones."""
    if upward:
        near = edges.union(edges.select("b", "a")).toDF("u", "v")
    else:
        near = edges.toDF("u", "v")
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = near.filter("v > u") if upward else near
    out = moved.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not upward:
        out = out.union(least.select("u", "m"))
    return out.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: columns ``id``, ``component``.

    ``edges`` has two integer columns naming the linked nodes, in any order;
    loops, repeated edges and edges with a null end count for nothing. The
    component is the smallest node reachable. An empty table gives no rows.
    """
    a, b = edges.columns[:2]
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = settled(edges.filter("a != b").distinct())
    before = None
    while True:
        edges = settled(_star(_star(edges, upward=True), upward=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
