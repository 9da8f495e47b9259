"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcheck.tables import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it can reach.

    Every round replaces the links of each id by links to its smallest neighbour, first among its
    larger neighbours and then among its smaller ones, until only stars around the smallest ids
    are left. Smallest neighbours are found by a partial aggregate, so an id with very many links
    costs one row per task. Each round is checkpointed to the shared folder. Links from an id to
    itself and links with NULL are ignored.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).where("v > m").distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        # To the smallest neighbour m of u, from each larger neighbour v of u.
        both = edges.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            edges.select(F.col("m").alias("u"), "v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select("v", "m").distinct()
        # To the smallest of u's smaller neighbours, from u and from the others.
        low = large.groupBy("v").agg(F.min("m").alias("least"))
        small = large.join(low, "v").select(
            F.when(F.col("m") == F.col("least"), F.col("v")).otherwise(F.col("m")).alias("v"),
            F.col("least").alias("m")).distinct()
        edges = small.checkpoint()
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.hash("v", "m").cast("bigint")),
                              F.sum(F.xxhash64("v", "m") % 1_000_003)).first())
        if now == before:
            break
        before = now
    stars = edges.select(F.col("v").alias("id"), F.col("m").alias("component"))
    return stars.unionByName(edges.select(F.col("m").alias("id"), F.col("m").alias("component")).distinct())
