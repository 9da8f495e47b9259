"""Numbering the rows of a globally sorted DataFrame without funnelling it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcheck.tables import shared_dir

_OFFSET_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based position column ``name``.

    ``row_number()`` over an unpartitioned window moves every row into a single task. Here the
    sort stays a range-partitioned distributed sort: each row gets
    ``monotonically_increasing_id()`` (partition index in the upper bits, offset inside the
    partition in the lower 33 bits), a per-partition row count -- one small row per partition,
    so its size is bounded by the partition count, not by the data -- gives each partition its
    starting position, and that small table is broadcast back.

    The sorted rows are checkpointed to the shared folder before they are counted: the count and
    the numbering must see the very same partitions, and two evaluations of a sort may sample
    different range bounds (or be coalesced differently by adaptive execution). The checkpoint
    also survives lost executors. This runs the sort eagerly, when the function is called.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright("_row_id", _OFFSET_BITS))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"),
    )
    offset = F.col("_row_id") - F.shiftleft(F.col("_part"), _OFFSET_BITS)
    numbered = ordered.join(F.broadcast(starts), "_part").select(
        (F.coalesce(F.col("_start"), F.lit(0)) + offset + 1).alias(name),
        *[F.col(f"`{c}`") for c in df.columns],
    )
    return numbered
