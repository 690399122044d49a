"""Connected components of a graph given as edges, by alternating stars.

Nodes move to smaller neighbours in rounds until every component is a star around its
smallest node. Each round joins and aggregates edges, so no component is ever gathered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star(edges: DataFrame) -> DataFrame:
    """Connect the neighbours of each ``node``, and the node itself, to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = edges.join(smallest, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    kept = smallest.select("node", F.col("least").alias("other"))
    return moved.unionByName(kept).where("node != other").distinct()


def both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges (node, other)``: its component's smallest node.

    Edges may repeat and point either way; loops count as nodes without neighbours and are left out.
    """
    edges = edges.where("node != other").select("node", "other").distinct().checkpoint()
    before = None
    while True:
        large = both_ways(edges)
        large = large.join(large.groupBy("node").agg(F.min("other").alias("least")), "node")
        large = large.withColumn("least", F.least("least", "node")).where("other > node")
        large = large.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        edges = star(large).checkpoint()
        # Equal edge sets have equal sums of their hashes.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = edges.select("node", F.col("other").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
