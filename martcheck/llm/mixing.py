"""Mixing sources to target weights by capped water-filling.

Sources share a budget of words in proportion to their weights. A source stops at ``max_epochs`` times
its own size; what it leaves is shared again among the others by weight, until no share is above its
limit. Within a source the mix takes every document a whole number of times and, for the remaining
fraction, documents in a seeded random order until the words are taken. The document at the end of
that order is taken in part.

The random order is never sorted as a whole: documents are dealt into slices by their random number,
sizes are summed per slice before any shuffle, and only the one slice per source in which the fraction
ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcheck.tables import new_work_dir, read_table

_SLICES = 4096


def count_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def share_budget(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """``sources(source, source_size, weight)`` with its ``target``.

    Sources are taken in the order of ``limit / weight``: those first in it are full while the others
    still fill up, so the level at which each would be full decides who is capped. The table has one
    row per source.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = F.col("cap") / F.col("weight")
    ranked = sources.withColumn("cap", limit).withColumn("level", level)
    whole = Window.partitionBy(F.lit(1))
    upto = whole.orderBy("level", "source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.select(
        "*", (F.sum("source_size").over(whole) * F.lit(float(budget_share))).alias("budget"),
        F.sum("cap").over(upto).alias("caps"),
        (F.sum("weight").over(whole) - F.sum("weight").over(upto)).alias("rest"))
    # The water needed to fill everything up to a source's level.
    fits = F.col("caps") + F.col("rest") * F.col("level") <= F.col("budget")
    full = ranked.withColumn("full", fits)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    used = F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(whole), F.lit(0.0))
    share = (F.col("budget") - used) * F.col("weight") / open_weight
    return full.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(
        F.least("cap", share)).alias("target"))


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), budget_share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words a mix takes from each row of ``sized(doc_id, source, size)``.

    Sources in the order of their UTF-8 text, NULL last, get ``weights`` in turn and share
    ``budget_share`` times all words. Returns ``doc_id, size, source_size, target, taken``. The words
    taken from a source add up to its target, rounded down. Rows that repeat a ``doc_id`` are drawn
    together; an empty source has the target 0. The draw depends on ``seed`` and ``doc_id`` alone.
    """
    spark = sized.sparkSession
    drawn = F.xxhash64(F.lit(seed), "doc_id")
    sized = sized.select("doc_id", "source", "size", drawn.alias("drawn"), F.pmod(drawn, F.lit(_SLICES)).alias("slice"))
    sized.write.parquet(path := new_work_dir(spark, "sizes"))
    sized = spark.read.parquet(path)
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    order = Window.partitionBy(F.lit(1)).orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    targets = share_budget(sources.withColumn("weight", weight), budget_share, max_epochs)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = targets.withColumn("epochs", epochs).withColumn(
        "part", F.floor(F.col("target")) - F.col("epochs") * F.col("source_size"))
    before = F.coalesce(F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = slices.withColumn("before", before).withColumnRenamed("source", "of").join(
        targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    starts = starts.select(
        "source", "slice", "source_size", "target", "epochs",
        # Words to take from this slice beyond whole epochs; NULL for all of them.
        F.when(F.col("before") + F.col("slice_size") > F.col("part"), F.greatest(
            F.col("part") - F.col("before"), F.lit(0))).alias("room")).withColumnRenamed("source", "of").withColumnRenamed(
        "slice", "at")
    found = sized.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    columns = ["doc_id", "size", "source_size", "target"]
    base = F.col("epochs") * F.col("size")
    sliced = found.where("room > 0")
    earlier = F.coalesce(F.sum("size").over(Window.partitionBy("of").orderBy("drawn", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    cut = sliced.select(*columns, (base + F.greatest(F.lit(0), F.least("size", F.col("room") - earlier))).alias("taken"))
    rest = found.where("room is null or room = 0").select(
        *columns, (base + F.when(F.col("room").isNull(), F.col("size")).otherwise(F.lit(0))).alias("taken"))
    return rest.unionByName(cut).select("doc_id", "size", "source_size", "target", F.col("taken").cast("bigint").alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words a mix of all ``documents`` takes from each of them, by source weights 5, 2 and 1."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
