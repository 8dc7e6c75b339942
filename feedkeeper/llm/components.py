"""Connected components of links between ids, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.session import materialize

# A pass over so many links takes a task about a second; small graphs need no shuffles.
LINKS_A_TASK = 1 << 16


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the least id reachable) of every id in ``links``.

    Each pass hangs the greater neighbours of an id on its least neighbour, then its lesser ones.
    The tree depth falls by a constant factor, so passes grow with the logarithm of the longest
    chain. Only counts reach the driver. A pass runs in as many tasks as its number of links needs.
    """
    greater, lesser = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = materialize(links.where(F.col(a) != F.col(b)).select(greater, lesser).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = state
        tasks = 1 + state[0] // LINKS_A_TASK
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("v", "u")).coalesce(tasks)
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(least).coalesce(tasks).distinct().coalesce(tasks))
