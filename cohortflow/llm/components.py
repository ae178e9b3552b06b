"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import keep


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node (or the node and its smaller ones) to the smallest."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    joined = edges.join(least, "node").withColumn("least", F.least("node", "least"))
    if larger_only:
        return joined.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return joined.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))


def components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every node but the roots.

    ``edges`` has the columns node and other, in either direction.  Each step is written
    to the shared folder, and their number grows with the logarithm of the graph's size.
    """

    def tidy(rows: DataFrame) -> DataFrame:
        return rows.where("node != other").select(
            F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
        ).distinct()

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())

    current = keep(tidy(edges), "component-links")
    seen = state(current)
    while seen[0]:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        current = keep(tidy(_stars(tidy(_stars(both, True)), False)), "component-links")
        now = state(current)
        if now == seen:
            break
        seen = now
    return current.withColumnRenamed("other", "root")
