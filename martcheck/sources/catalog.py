"""The session catalog: temporary views, persistent tables over stored files, DESCRIBE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DESCRIBE_SCHEMA = "pos int, col_name string, data_type string"


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` visible to SQL as ``name`` (replacing an earlier view) and read it back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def define_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Define a persistent catalog table ``name`` over the files at ``path`` and read it.

    The table is external: dropping it later never deletes the files. An earlier definition of
    the same name is replaced.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)


def column_rows(describe_rows) -> list[tuple[int, str, str]]:
    """Column entries of DESCRIBE output, in table order.

    The listing stops at the first blank name or the first name starting with ``#`` (the
    partition and metadata sections), so a partition column is listed once and header rows are
    never taken for columns. DESCRIBE output is table metadata, a handful of rows.
    """
    out = []
    for row in describe_rows:
        name = row[0]
        if name is None or not name.strip() or name.startswith("#"):
            break
        out.append((len(out) + 1, name, row[1]))
    return out


def describe(spark: SparkSession, table: str) -> DataFrame:
    """A table's columns as rows ``pos, col_name, data_type``, types as the engine writes them."""
    rows = spark.sql(f"DESCRIBE TABLE {table}").collect()
    return spark.createDataFrame(column_rows(rows), DESCRIBE_SCHEMA)


def describe_result(df: DataFrame) -> DataFrame:
    """Columns listed by the result of a DESCRIBE statement (or any two-column listing)."""
    rows = df.collect()
    return df.sparkSession.createDataFrame(column_rows(rows), DESCRIBE_SCHEMA)
