"""Connected components of a large graph, by rounds of joins over its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citepulse.llm.staging import staged


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest neighbour."""
    if large:
        links = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = staged(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "centres")
    joined = links.join(centre, "a")
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(centre.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node but the smallest itself.

    ``links`` has the node columns ``a`` and ``b``.  Alternating large and small
    stars keep the links from growing, however many neighbours a node has, and
    end in a number of rounds that grows with the logarithm of a path's length.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    now, before = staged(ordered, "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        now = staged(_stars(staged(_stars(now, large=True), "links"), large=False), "links")
