"""Rendering rows as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render_row(df: DataFrame, sep: str = ",", null_text: str = "null") -> Column:
    """One line of text per row: every column in table order joined by ``sep``.

    Values are cast to text (integers in plain decimal), text is kept as stored, and a NULL in
    any column is written as ``null_text``. The same shape is used in failure reasons.
    """
    parts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(null_text)) for c in df.columns]
    return F.concat_ws(sep, *parts)
