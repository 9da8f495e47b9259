"""Lasting tables of the catalog that are replaced as a whole, never in part.

Every version of a table is written to a folder of its own, below the session's shared folder. When it is complete,
the table is pointed at it in one step. Readers see the old rows or the new ones, a write that fails leaves the
table as it was, and earlier versions stay until their folders are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martcheck.tables import new_work_dir


def _qualified(spark: SparkSession, name: str) -> str:
    """``name`` in the current database, so that no view of the session hides the table."""
    return f"`{spark.catalog.currentDatabase()}`.`{name}`"


def is_published(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(_qualified(spark, name))


def published_table(spark: SparkSession, name: str) -> DataFrame:
    """The table as it is now; later versions don't change this DataFrame."""
    return spark.table(_qualified(spark, name))


def published_version(spark: SparkSession, name: str) -> str | None:
    """The label of the table's version, or ``None`` when there is no such table."""
    if not is_published(spark, name):
        return None
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {_qualified(spark, name)}").where("col_name = 'Location'").first()
    return about["data_type"].rstrip("/").rpartition("/")[2]


def publish_table(df: DataFrame, name: str, version: str = "table") -> DataFrame:
    """Store ``df`` as the new version of the table ``name`` and return the stored rows.

    A table that exists keeps its columns: other ones, or other types, are refused.
    """
    spark = df.sparkSession
    if is_published(spark, name):
        columns = [(f.name, f.dataType) for f in published_table(spark, name).schema]
        if columns != [(f.name, f.dataType) for f in df.schema]:
            raise ValueError(f"the columns of table {name} are {columns}")
    path = f"{new_work_dir(spark, name)}/{version}"
    df.write.parquet(path)
    location = path.replace("'", "\\'")
    if is_published(spark, name):
        spark.sql(f"ALTER TABLE {_qualified(spark, name)} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {_qualified(spark, name)} USING parquet LOCATION '{location}'")
    return published_table(spark, name)
