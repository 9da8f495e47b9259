"""Structured Streaming jobs over the transfer feed.

The feed is a folder that receives Parquet files of transfer rows (the columns of ``bank_operations``) in arrival
order. Each job reads it with ``readStream`` and merges every batch into a lasting table of the catalog, which
readers find by name and complete at any time (:mod:`martcheck.sources.published`).

Progress lives in the job's checkpoint folder. A batch that was cut short is run again with the same number, and the
table's version tells which batch it holds, so a batch that was merged before is left out. No row is lost or
counted twice. Late rows need no watermark: a row counts in the batch it arrives in, however old its day is.

A batch writes its table anew, since files can't be changed in place. So a batch takes at least a fixed share of all
files of the feed (:data:`LEAST_SHARE`), however many there are: what a run writes grows with the feed, not with its square.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.functions.dates import strict_date
from martcheck.plans.mart import flows_from_totals, leg_totals
from martcheck.sources.published import publish_table, published_table, published_version
from martcheck.tables import MART_TABLE, resolved_path

OPERATIONS_SCHEMA = (
    "operation_id bigint, account_num bigint, account_num_recipient bigint, operation_sum bigint, "
    "operation_date string, loaded_at timestamp"
)
OPERATION_COLUMNS = ["operation_id", "account_num", "account_num_recipient", "operation_sum",
                     "operation_date", "loaded_at"]

#: The least part of a feed's files that one batch takes, if as many are new.
LEAST_SHARE = 1 / 2


def feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The transfer feed at ``feed_path`` as a streaming DataFrame, files taken in arrival order.

    With ``max_files_per_trigger``, a batch takes so many files, or ``LEAST_SHARE`` of all files where that is more.
    """
    reader = spark.readStream.schema(OPERATIONS_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        files = len(spark.read.schema(OPERATIONS_SCHEMA).parquet(feed_path).inputFiles())
        reader = reader.option("maxFilesPerTrigger", str(max(max_files_per_trigger, math.ceil(files * LEAST_SHARE))))
    return reader.parquet(feed_path)


def merge_batch(rows: DataFrame, merge: Callable[[DataFrame], DataFrame], table: str, stream: str, batch_id: int) -> DataFrame:
    """Merge ``rows`` into the stored ``table`` as batch ``batch_id`` of ``stream``, and return the table.

    ``merge`` reduces the stored rows and the new ones to one row per key. A batch that the table holds already
    changes nothing. A table that another stream fills is refused, as its rows would count twice.
    """
    spark = rows.sparkSession
    version = published_version(spark, table)
    if version:
        owner, _, last = version.rpartition("-")
        if owner != stream:
            raise ValueError(f"table {table} is filled by another stream")
        if int(last) >= batch_id:
            return published_table(spark, table)
        rows = published_table(spark, table).unionByName(rows)
    return publish_table(merge(rows), table, f"{stream}-{batch_id}")


def keep_current(stream: DataFrame, table: str, checkpoint_path: str, reduce: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame], then: Callable[[DataFrame], object] | None = None) -> None:
    """Merge everything that has arrived in ``stream`` into ``table``, then stop.

    ``reduce`` turns the transfers of a batch into rows of the table, and ``then`` gets the table after each
    batch. The next run continues from the progress saved under ``checkpoint_path``.
    """
    name = f"{zlib.crc32(resolved_path(stream.sparkSession, checkpoint_path)[0].encode()):08x}"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        stored = merge_batch(reduce(batch), merge, table, name, batch_id)
        if then:
            then(stored)

    stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True).start().awaitTermination()


# --- income and outcome per account -------------------------------------------------------------


def merge_flows(rows: DataFrame) -> DataFrame:
    """One row per account of ``rows(account_num, income, outcome)``."""
    return rows.groupBy("account_num").agg(F.sum("income").alias("income"), F.sum("outcome").alias("outcome"))


def stream_account_flows(spark: SparkSession, feed_path: str, accounts: DataFrame, checkpoint_path: str,
                         mart: str = MART_TABLE, max_files_per_trigger: int | None = None) -> None:
    """Keep the account flow mart, the table ``mart``, current with the transfers that have arrived.

    What every account received and sent so far is kept in the table ``<mart>_totals``. If a run is cut short
    between the two tables, the repeated batch brings the mart up to date.
    """
    keep_current(feed_stream(spark, feed_path, max_files_per_trigger), f"{mart}_totals", checkpoint_path, leg_totals,
                 merge_flows, lambda totals: publish_table(flows_from_totals(accounts, totals), mart))


# --- one current row per operation id -----------------------------------------------------------


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per ``operation_id``: the version with the greatest ``loaded_at``; among those,
    the greatest ``operation_sum`` with NULL lowest; the remaining columns break full ties.

    A partial aggregate (``max`` of an ordered struct) runs before the shuffle, so an id
    delivered many times costs one row per task.
    """
    best = F.max(F.struct(
        F.col("loaded_at"), F.col("operation_sum").isNotNull().alias("has_sum"), F.col("operation_sum"),
        F.col("account_num"), F.col("account_num_recipient"), F.col("operation_date"))).alias("v")
    return rows.groupBy("operation_id").agg(best).select(
        "operation_id", "v.account_num", "v.account_num_recipient", "v.operation_sum", "v.operation_date",
        "v.loaded_at")


def stream_latest_versions(spark: SparkSession, feed_path: str, table: str, checkpoint_path: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Keep ``table`` current: one row per operation id, the latest version that has arrived."""
    keep_current(feed_stream(spark, feed_path, max_files_per_trigger), table, checkpoint_path,
                 lambda batch: batch.select(*OPERATION_COLUMNS), latest_versions)


# --- count and amount per operation day ---------------------------------------------------------


def day_totals(rows: DataFrame) -> DataFrame:
    """Rows and summed amounts per operation day (NULL day: missing or not a real date)."""
    return rows.groupBy(strict_date("operation_date").alias("operation_day")).agg(
        F.count(F.lit(1)).alias("transfers"), F.coalesce(F.sum("operation_sum"), F.lit(0)).alias("amount"))


def merge_days(rows: DataFrame) -> DataFrame:
    """One row per day of ``rows(operation_day, transfers, amount)``."""
    return rows.groupBy("operation_day").agg(F.sum("transfers").alias("transfers"), F.sum("amount").alias("amount"))


def stream_daily_totals(spark: SparkSession, feed_path: str, table: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep ``table`` current: transfers and their amount per operation day, 0 when no amount was given."""
    keep_current(feed_stream(spark, feed_path, max_files_per_trigger), table, checkpoint_path, day_totals, merge_days)


# DuckDB: the current row per operation id over the whole feed.
LATEST_VERSIONS_SQL = """
SELECT operation_id, account_num, account_num_recipient, operation_sum, operation_date, loaded_at
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY operation_id
        ORDER BY loaded_at DESC, operation_sum DESC NULLS LAST, account_num DESC NULLS LAST,
                 account_num_recipient DESC NULLS LAST, operation_date DESC NULLS LAST) AS rn
    FROM bank_operations)
WHERE rn = 1
"""

# DuckDB: rows and amounts per operation day over the whole feed.
DAILY_TOTALS_SQL = """
SELECT CASE WHEN regexp_full_match(operation_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
            THEN CAST(try_strptime(operation_date, '%d.%m.%Y') AS DATE) END AS operation_day,
       COUNT(*) AS transfers, CAST(COALESCE(SUM(operation_sum), 0) AS BIGINT) AS amount
FROM bank_operations
GROUP BY 1
"""
