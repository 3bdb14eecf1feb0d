"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.batches import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For every node u, links its neighbours to the smallest node next to u (or u itself)."""
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return edges.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """Returns (node, root) for every node of the undirected edges (u, v); root is the smallest node it reaches.

    Alternates two steps until nothing changes: larger neighbours move to the
    smallest neighbour, then each node and its smaller neighbours do. The number
    of passes grows with the logarithm of a component's width, no node's
    neighbourhood is gathered in one place, and each pass is stored.
    """
    edges = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v").distinct()
        joined = _to_smallest(larger)
        smaller = joined.select(F.col("v").alias("u"), F.col("least").alias("v")).union(joined.select("u", F.col("least").alias("v")))
        edges = stored(smaller.where("u != v").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
