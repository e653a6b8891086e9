"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours of each node to its least neighbour.

    ``both_ways`` moves every node's larger neighbours; otherwise its smaller ones and itself move.
    """
    if both_ways:
        edges = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = edges.join(least, "a")
    if both_ways:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    moved = near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node of the ``a``-``b`` edges.

    Alternates two star operations until the edges stay the same: the diameter halves each time, and
    every edge table is stored, so lineage stays short. Loops and repeated edges are harmless.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = stored(edges, "components"), None
    while True:
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row == state or not row[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = row
        edges = stored(_to_least(_to_least(edges, True), False), "components")
