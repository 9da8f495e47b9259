"""Seeded pseudo-random draws that depend only on (seed, field, key).

Each draw hashes the text ``seed:field:key`` with MD5 and reads the first 15 hexadecimal
digits as a non-negative 60-bit integer ``h``. Unlike ``rand(seed)``, the value of a row does not
change with the number or order of partitions, so a regenerated table is identical on any
cluster layout, and the same numbers can be reproduced in any SQL engine with MD5.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, field: str, key: Column | str) -> Column:
    """``h(seed, field, key)``: the first 15 hex digits of ``md5('seed:field:key')`` as bigint."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def random_int(seed: int, field: str, key: Column | str, start: int, end: int) -> Column:
    """Uniform integer in ``[start, end)``: ``start + h mod (end - start)``."""
    if end <= start:
        raise ValueError("end must be greater than start")
    return (F.lit(start) + seeded_hash(seed, field, key) % F.lit(end - start)).cast("bigint")


def random_date(seed: int, field: str, key: Column | str, min_year: int, max_year: int,
                fmt: str = "dd.MM.yyyy") -> Column:
    """A real calendar date from 1 January ``min_year`` up to, not including, 1 January
    ``max_year``, drawn uniformly and written with ``fmt``."""
    first = _dt.date(min_year, 1, 1)
    days = (_dt.date(max_year, 1, 1) - first).days
    if days <= 0:
        raise ValueError("max_year must be after min_year")
    offset = (seeded_hash(seed, field, key) % F.lit(days)).cast("int")
    return F.date_format(F.date_add(F.lit(first), offset), fmt)


def random_choice(seed: int, field: str, key: Column | str, values) -> Column:
    """Uniform pick from ``values`` (0-based index ``h mod len``); repeats act as weights."""
    values = list(values)
    if not values:
        raise ValueError("values must not be empty")
    index = (seeded_hash(seed, field, key) % F.lit(len(values))).cast("int")
    return F.get(F.array(*[F.lit(v) for v in values]), index)
