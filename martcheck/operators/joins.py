"""Outer joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_split(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    right_columns: list[str]) -> DataFrame:
    """``left LEFT JOIN right ON left[left_key] = right[right_key]``, planned as two joins.

    A plain left outer join cannot split a hot key on its inner (right) side: adaptive
    execution may only split the preserved side. Written as an inner join -- whose skewed
    partitions adaptive execution splits on either side -- plus a left anti join against the
    distinct right keys for the rows without a partner, every task stays bounded. NULL keys
    match nothing, as in the outer join.

    The result has every ``left`` column followed by ``right_columns`` (NULL for unmatched rows).
    """
    rcols = [F.col(f"r.`{c}`").alias(c) for c in right_columns]
    matched = left.alias("l").join(
        right.alias("r"), F.col(f"l.`{left_key}`") == F.col(f"r.`{right_key}`"), "inner"
    ).select("l.*", *rcols)
    keys = right.select(F.col(f"`{right_key}`").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    types = {f.name: f.dataType for f in right.schema.fields}
    unmatched = left.alias("l").join(keys, F.col(f"l.`{left_key}`") == F.col("_k"), "left_anti").select(
        "l.*", *[F.lit(None).cast(types[c]).alias(c) for c in right_columns]
    )
    return matched.unionByName(unmatched)
