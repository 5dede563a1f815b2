"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.common import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()


def _gather(edges: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the smallest of these (edges run from larger to smaller)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    across = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smallest.select("a", F.col("m").alias("b")).unionByName(across).distinct()


def stars(edges: DataFrame) -> DataFrame:
    """(a, b) for every node a that has a link, with b the smallest node it can reach; b itself is left out.

    ``edges`` has two long columns ``a`` and ``b``. Both steps are grouped
    minimums and joins, so nodes with very many links need no task of their own,
    and a few repeats suffice even for long chains.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        edges = stored(_gather(_to_smallest(edges)), "links")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
