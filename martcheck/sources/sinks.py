"""Writing and reading ``;``-separated text with a header.

White space at the edges of text is data here, so it is neither trimmed on write nor on read;
quotes inside values are doubled (RFC 4180 style) so a value holding ``"`` or ``;`` reads back
unchanged. NULL is written as an empty field and an empty text as ``""``, so the two stay
distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DELIMITED_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}
# On read, an unquoted empty field is NULL and a quoted empty field ("") is the empty text.
# Spark maps a field equal to ``nullValue`` to NULL after the parser has replaced empty
# fields, so the parser's NULL marker must differ from the empty text.
_READ_OPTIONS = {**DELIMITED_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``df`` at ``path`` as ``;``-separated text with a header line.

    ``mode`` is a save mode: the default fails when ``path`` exists and leaves it unchanged;
    ``overwrite`` replaces earlier output. ``single_file`` writes exactly one data file; the
    rows are gathered by a shuffle into one writer task, so the upstream work stays parallel.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**DELIMITED_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read ``;``-separated text with a header at ``path`` using a fixed ``schema``.

    Columns bind by position, whatever the header says; a value that does not fit its type is
    NULL.
    """
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files below ``path``, as the readers list them (markers and hidden files left out)."""
    return list(spark.read.text(path).inputFiles())
