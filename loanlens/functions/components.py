"""Connected components of a link table, found by rounds of joins on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round hangs the larger neighbours of every node on its smallest neighbour, then the smaller ones, so
    paths shrink until only stars are left. Every round is checkpointed, which keeps plans short and lets the
    part of a lost executor be read again. An empty link table gives an empty result.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = edges.where("node > root").distinct().checkpoint()
    before = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = state
        edges = _smaller_hung(_larger_hung(edges)).checkpoint()
    return edges.select("node", F.col("root").alias("component")).unionAll(edges.select("root", "root").distinct())


def _larger_hung(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
    return both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _smaller_hung(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionAll(least.select("node", "least")).distinct()
