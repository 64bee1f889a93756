"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (its smallest node) for edges (a, b) of whole numbers.

    Alternates two steps until nothing changes: link the larger neighbours of each
    node to its smallest neighbour, then the smaller ones. Only minima are grouped,
    so a node with very many edges burdens no task. Lineage is cut by checkpoints.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        edges = (joined.select("a", F.col("m").alias("b"))
                 .union(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
