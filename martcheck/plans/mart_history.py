"""Every past state of the account flow mart, restorable as it stood at the end of any day.

What is stored is how much each account's totals grew with the transfers loaded on each day, as the table
``mart_day_changes``. A load adds one partition to it and touches no other, and adding a load again writes the same
partition again. The mart of a day is the sum of the changes up to that day, and the history lists for how long each
pair of totals stayed the same. Changes are summed per account and day before they are stored, so an account with very many
transfers has at most one row a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcheck.functions.dates import utc_day
from martcheck.plans.mart import flows_from_totals, transfer_legs
from martcheck.tables import new_work_dir, read_table

DAY_CHANGES = "mart_day_changes"
_KEYS = ["id", "account_num", "client_type"]


def _sum(name: str):
    return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)


def start_history(spark: SparkSession) -> None:
    """Begin a history without any load. Files of an earlier one stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {DAY_CHANGES}")
    location = new_work_dir(spark, DAY_CHANGES).replace("'", "\\'")
    # A load replaces its own partition only, when all of its rows are written.
    spark.sql(f"CREATE TABLE {DAY_CHANGES} (account_num BIGINT, day DATE, income BIGINT, outcome BIGINT, loaded_to DATE) "
              f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (loaded_to) LOCATION '{location}'")


def stored_loads(spark: SparkSession) -> list[dt.date]:
    """The last day of every stored load, in order."""
    found = spark.sql(f"SHOW PARTITIONS {DAY_CHANGES}").collect()
    return sorted(dt.date.fromisoformat(r["partition"].partition("=")[2]) for r in found)


def add_load(operations: DataFrame, last_day: dt.date) -> None:
    """Add the transfers loaded after the previous stored load and up to the end of ``last_day`` (UTC).

    Days that a later load already covers are left as they are, so adding a load again changes nothing.
    """
    spark = operations.sparkSession
    loads = stored_loads(spark)
    if last_day not in loads and any(load > last_day for load in loads):
        return
    before = max((load for load in loads if load < last_day), default=None)
    new = operations.withColumn("day", utc_day("loaded_at")).where(F.col("day") <= F.lit(last_day))
    if before is not None:
        new = new.where(F.col("day") > F.lit(before))
    changes = transfer_legs(new, "day").groupBy("account_num", "day").agg(_sum("income"), _sum("outcome"))
    changes.where("income <> 0 OR outcome <> 0").select(
        F.col("account_num").cast("bigint"), "day", "income", "outcome", F.lit(last_day).alias("loaded_to")).write.insertInto(
        DAY_CHANGES, overwrite=True)


def mart_at(accounts: DataFrame, day: dt.date) -> DataFrame:
    """The mart as it stood at the end of ``day``, for the given account rows."""
    changes = accounts.sparkSession.table(DAY_CHANGES).where(F.col("day") <= F.lit(day))
    return flows_from_totals(accounts, changes.groupBy("account_num").agg(_sum("income"), _sum("outcome")))


def history_rows(accounts: DataFrame) -> DataFrame:
    """One row per mart row and longest run of days on which its totals stayed the same.

    ``valid_from`` and ``valid_to`` are the first and last day of the run; the first run has no beginning and the
    last one no end.
    """
    changes = accounts.sparkSession.table(DAY_CHANGES).select("account_num", "day", "income", "outcome")
    zero = F.lit(0).cast("bigint")
    beginnings = accounts.select(F.col("account_num").cast("bigint"), F.lit(None).cast("date").alias("day"),
                                 zero.alias("income"), zero.alias("outcome")).distinct()
    in_order = Window.partitionBy("account_num").orderBy(F.col("day").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = beginnings.unionByName(changes).select(
        F.col("account_num").alias("num"), F.sum("income").over(so_far).alias("income"), F.sum("outcome").over(so_far).alias("outcome"),
        F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to"))
    held = accounts.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    return held.join(runs, F.col("account_num").eqNullSafe(F.col("num"))).select(
        *_KEYS, (F.col("income") * F.col("copies")).alias("income"), (F.col("outcome") * F.col("copies")).alias("outcome"),
        "valid_from", "valid_to")


def mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history up to the day before the last loaded one, add that day, and return all runs."""
    operations = read_table(spark, tables_dir, "bank_operations")
    start_history(spark)
    last = operations.agg(F.max(utc_day("loaded_at"))).first()[0]
    if last is not None:
        add_load(operations, last - dt.timedelta(days=1))
        add_load(operations, last)
    return history_rows(read_table(spark, tables_dir, "bank_accounts"))


# DuckDB: totals at the end of every day on which an account's totals changed, and before the first of them.
MART_HISTORY_SQL = """
WITH legs AS (
    SELECT account_num_recipient AS num, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day, operation_sum AS income, 0 AS outcome
    FROM bank_operations
    UNION ALL
    SELECT account_num, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE), 0, operation_sum FROM bank_operations
), changed AS (
    SELECT num, day FROM legs WHERE num IS NOT NULL GROUP BY ALL
    HAVING COALESCE(SUM(income), 0) <> 0 OR COALESCE(SUM(outcome), 0) <> 0
), held AS (SELECT id, account_num, client_type, COUNT(*) AS copies FROM bank_accounts GROUP BY ALL),
states AS (
    SELECT held.*, day FROM held JOIN changed ON num = account_num
    UNION ALL
    SELECT held.*, NULL FROM held
)
SELECT id, account_num, client_type,
       CAST(copies * COALESCE((SELECT SUM(l.income) FROM legs l WHERE l.num = s.account_num AND l.day <= s.day), 0) AS BIGINT) AS income,
       CAST(copies * COALESCE((SELECT SUM(l.outcome) FROM legs l WHERE l.num = s.account_num AND l.day <= s.day), 0) AS BIGINT) AS outcome,
       day AS valid_from,
       CAST((SELECT MIN(c.day) FROM changed c WHERE c.num = s.account_num AND (s.day IS NULL OR c.day > s.day)) - 1 AS DATE) AS valid_to
FROM states s
"""
