"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.frames import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``links`` (``a``, ``b``).

    Each step points the larger neighbours of every node, then the smaller ones,
    to its smallest neighbour, until nothing changes. The number of links never
    grows, smallest neighbours are found by partial aggregation, and every step
    is written, so no node's neighbours meet in one task.
    """
    edges = written(_pairs(links.where("a <> b")), "links")
    before = None
    while True:
        edges = written(_pairs(_to_smallest(_to_smallest(edges, larger=True), larger=False)), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state


def _pairs(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    if larger:
        sides = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = sides.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        return sides.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    sides = edges.toDF("node", "other")
    least = sides.groupBy("node").agg(F.min("other").alias("least"))
    moved = sides.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("node", "least"))
