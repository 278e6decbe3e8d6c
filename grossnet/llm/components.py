"""Shared steps of the operators: cut lineage, and group linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.session import checkpoint_dir


def staged(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and keep it in the shared checkpoint folder."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def connected(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: (node, root).

    ``links`` has columns a and b.  This is union-find run in parallel: every
    node hooks its neighbours onto the smallest id it knows, first the larger
    neighbours, then the smaller ones, until each tree is a star.  The number
    of passes grows with the logarithm of the longest chain, and a node with
    many links costs one partial aggregate, not one task.
    """
    edges = staged(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        hooked = (
            both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        )
        lowest = hooked.groupBy("node").agg(F.min("root").alias("low"))
        edges = staged(
            hooked.join(lowest, "node")
            .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
            .select("e.*")
            .where("node != root")
            .distinct()
        )
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
