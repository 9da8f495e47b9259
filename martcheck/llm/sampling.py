"""Seeded draws that hold for tables of any size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RANGE = 1 << 62


def drawn(key: str, share: Column | float, seed: int) -> Column:
    """Whether the row of ``key`` is in a draw of about ``share`` of all rows, the same draw at every run."""
    share = share if isinstance(share, Column) else F.lit(float(share))
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_RANGE)) < (share * F.lit(float(_RANGE))).cast("bigint")
