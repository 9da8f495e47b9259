"""Writing tables as delimited text and defining catalog tables over stored files.

Each job writes under a fresh folder below the session's shared folder and returns what it
reads back, so the round trip itself is what the result shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.plans.mart import MART_SCHEMA, account_flows
from martcheck.sources.catalog import define_table
from martcheck.sources.sinks import data_files, read_delimited, write_delimited
from martcheck.tables import new_work_dir, read_table


class SinkError(RuntimeError):
    """Raised when a sink did not leave its folder in the promised state."""


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_flows(read_table(spark, tables_dir, "bank_accounts"),
                         read_table(spark, tables_dir, "bank_operations"))


def csv_sink_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``bank_accounts`` to a new folder as ``;``-separated text and read it back.

    A second write into the same folder must fail and leave the folder as it was; the job
    raises :class:`SinkError` otherwise.
    """
    accounts = read_table(spark, tables_dir, "bank_accounts")
    path = new_work_dir(spark, "accounts-csv")
    write_delimited(accounts, path)
    before = sorted(data_files(spark, path))
    try:
        write_delimited(accounts, path)
    except Exception:  # the expected refusal: the folder exists
        pass
    else:
        raise SinkError(f"writing into the existing folder {path} did not fail")
    if sorted(data_files(spark, path)) != before:
        raise SinkError(f"the refused write changed {path}")
    return read_delimited(spark, path, accounts.schema)


def csv_sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mart over a folder holding an earlier output and read the folder back.

    The earlier output is the mart of the personal accounts alone, so a left-over row would
    show up as a mart row of the wrong totals or an extra file.
    """
    accounts = read_table(spark, tables_dir, "bank_accounts")
    operations = read_table(spark, tables_dir, "bank_operations")
    path = new_work_dir(spark, "mart-csv")
    earlier = account_flows(accounts.where(F.col("client_type") == "Ф"), operations)
    write_delimited(earlier, path)
    write_delimited(account_flows(accounts, operations), path, mode="overwrite")
    return read_delimited(spark, path, MART_SCHEMA)


def csv_sink_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mart into a new folder as exactly one data file and read that file back."""
    path = new_work_dir(spark, "mart-one-file")
    write_delimited(_mart(spark, tables_dir), path, single_file=True)
    files = data_files(spark, path)
    if len(files) != 1:
        raise SinkError(f"expected one data file in {path}, found {len(files)}")
    return read_delimited(spark, files[0], MART_SCHEMA)


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Define a persistent table over the stored ``bank_accounts`` files and read it by name.

    The table is external, so its definition points at the stored data and dropping it never
    deletes files. The rows are read through a new session, which shares the catalog but no
    temporary views.
    """
    define_table(spark, "bank_accounts_stored", f"{tables_dir.rstrip('/')}/bank_accounts.parquet")
    return spark.newSession().table("bank_accounts_stored")


# DuckDB: the rows a round trip must give back.
ACCOUNTS_COPY_SQL = "SELECT account_num, account_balance, open_dt, id, client_type FROM bank_accounts"
