"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Alternates two steps until the links stop changing: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are.  Paths shrink by about half
    each time, and what is left are stars round the smallest node.  Each step is a minimum per
    node and a join, so a node with very many neighbours is never gathered in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        wide = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        wide = wide.distinct().checkpoint()
        lowest = wide.groupBy("high").agg(F.min("low").alias("least"))
        narrow = wide.join(lowest, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"),
        )
        edges = narrow.where("high <> low").distinct().checkpoint()
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.union(edges.select("low", "low").distinct())
