"""Correcting the mart after the transfer feed was replayed from a day on.

A replay sends every transfer from its day on once more. So each day has one valid delivery: the latest replay that
covers it, or the first delivery where none does. The mart isn't built anew for that. Next to it, the totals per
account and day are stored. From the day on from which there are replays, the stored totals are taken off the
mart and those of the valid deliveries are added. Stored totals are ordered by day, so only the part from that day
on is read.

The first delivery's mart and day totals stay as they are, and each correction starts from them. So running a
correction again gives the same mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.functions.dates import strict_date
from martcheck.operators import check_rows
from martcheck.plans.checks import assert_passed
from martcheck.plans.mart import MART_COLUMNS, account_flows, transfer_legs
from martcheck.sources.published import is_published, publish_table, published_table
from martcheck.streaming.flows import OPERATION_COLUMNS, latest_versions
from martcheck.tables import MART_TABLE, read_table

DELIVERED_MART = "dm_sum_operations_delivered"
DAY_TOTALS = "account_day_totals"
COMPARED = ["account_num", "account_num_recipient", "operation_sum", "operation_date"]


def replay_starts(replays: DataFrame) -> list[dt.date]:
    """The days from which the feed was replayed, one for each replay."""
    day = strict_date("replayed_from").alias("day")
    return sorted(r["day"] for r in replays.select(day).where("day is not null").distinct().collect())


def _valid_replays(replays: DataFrame, starts: list[dt.date]) -> DataFrame:
    """The replayed transfers of days that no later replay covers."""
    day = strict_date("operation_date")
    latest = F.array_max(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= day))
    return replays.where(strict_date("replayed_from") == latest).select(*OPERATION_COLUMNS)


def valid_transfers(operations: DataFrame, replays: DataFrame) -> DataFrame:
    """The transfers of each day's valid delivery. Transfers without a real day come from the first delivery."""
    starts, first = replay_starts(replays), operations.select(*OPERATION_COLUMNS)
    if not starts:
        return first
    day = strict_date("operation_date")
    return first.where(day.isNull() | (day < F.lit(starts[0]))).unionByName(_valid_replays(replays, starts))


def store_delivery(accounts: DataFrame, operations: DataFrame) -> None:
    """Store the mart of the first delivery, and what each account received and sent per day."""
    publish_table(account_flows(accounts, operations), DELIVERED_MART)
    legs = transfer_legs(operations.withColumn("day", strict_date("operation_date")), "day")
    totals = legs.groupBy("day", "account_num").agg(F.sum("income").alias("income"), F.sum("outcome").alias("outcome"))
    publish_table(totals.repartitionByRange("day", "account_num").sortWithinPartitions("day"), DAY_TOTALS)


def corrected_mart(accounts: DataFrame, replays: DataFrame) -> DataFrame:
    """The stored mart with the days from the first replay on exchanged for their valid deliveries."""
    delivered, starts = published_table(accounts.sparkSession, DELIVERED_MART), replay_starts(replays)
    if not starts:
        return delivered
    old = published_table(accounts.sparkSession, DAY_TOTALS).where(F.col("day") >= F.lit(starts[0])).select(
        "account_num", (-F.col("income")).alias("income"), (-F.col("outcome")).alias("outcome"))
    sums = [F.sum("income").alias("income"), F.sum("outcome").alias("outcome")]
    change = old.unionByName(transfer_legs(_valid_replays(replays, starts))).groupBy("account_num").agg(*sums)
    # An account row that is there twice counts twice, as in the mart.
    changed = accounts.select("id", "account_num", "client_type").join(change, "account_num").select(*MART_COLUMNS)
    return delivered.unionByName(changed).groupBy("id", "account_num", "client_type").agg(*sums).select(*MART_COLUMNS)


def correct_mart(accounts: DataFrame, operations: DataFrame, replays: DataFrame) -> DataFrame:
    """Correct the stored mart and publish it as ``dm_sum_operations``, if it equals one built anew.

    Raises :class:`~martcheck.plans.checks.CheckFailed` otherwise, and the published mart stays as it was. It
    also stays when the correction changes nothing.
    """
    spark = accounts.sparkSession
    # Stored once, as it is compared, perhaps twice, and then published.
    corrected = publish_table(corrected_mart(accounts, replays), f"{MART_TABLE}_corrected")
    anew = account_flows(accounts, valid_transfers(operations, replays))
    assert_passed(check_rows(anew, corrected, "bag"), "corrected mart against one built anew")
    if is_published(spark, MART_TABLE):
        published = published_table(spark, MART_TABLE)
        if check_rows(published, corrected, "bag").first()["status"] == "PASS":
            return published
    return publish_table(corrected, MART_TABLE)


def mart_replay_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the first delivery's mart, then correct it by all replays and publish the result."""
    accounts, operations = read_table(spark, tables_dir, "bank_accounts"), read_table(spark, tables_dir, "bank_operations")
    store_delivery(accounts, operations)
    return correct_mart(accounts, operations, read_table(spark, tables_dir, "bank_replays"))


def transfer_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two states of the transfers, one row per ``operation_id`` that does.

    Each side is reduced to its latest version per id. ``change`` is ``withdrawn``, ``added`` or ``changed``, and
    ``changed_columns`` names the unequal columns of a changed transfer. Load times are not compared.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return latest_versions(df).select("operation_id", F.lit(name).alias("side"), F.struct(*COMPARED).alias("row"))

    def only(name: str) -> Column:
        return F.max(F.when(F.col("side") == name, F.col("row"))).alias(name)

    # Both sides are summed up by id in one shuffle, with one row per id and side.
    both = side(before, "old").unionByName(side(after, "new")).groupBy("operation_id").agg(only("old"), only("new"))
    unequal = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]))
    change = F.when(F.col("new").isNull(), "withdrawn").when(F.col("old").isNull(), "added").when(F.size(unequal) > 0, "changed")
    return both.select(
        "operation_id", change.alias("change"),
        F.when(change == "changed", unequal).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old.operation_sum").alias("old_sum"), F.col("new.operation_sum").alias("new_sum")).where("change is not null")


def replay_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer that the replays withdrew, added or changed against the first delivery."""
    operations = read_table(spark, tables_dir, "bank_operations")
    return transfer_changes(operations, valid_transfers(operations, read_table(spark, tables_dir, "bank_replays")))


# DuckDB: the transfers of each day's valid delivery.
VALID_TRANSFERS_CTE = """
WITH sent_again AS (
    SELECT *, CASE WHEN regexp_full_match(replayed_from, '\\d{2}\\.\\d{2}\\.\\d{4}') THEN try_strptime(replayed_from, '%d.%m.%Y') END AS start,
           CASE WHEN regexp_full_match(operation_date, '\\d{2}\\.\\d{2}\\.\\d{4}') THEN try_strptime(operation_date, '%d.%m.%Y') END AS day
    FROM bank_replays
), starts AS (SELECT DISTINCT start FROM sent_again WHERE start IS NOT NULL),
valid AS (
    SELECT operation_id, account_num, account_num_recipient, operation_sum, operation_date, loaded_at
    FROM bank_operations
    WHERE NOT EXISTS (
        SELECT 1 FROM starts WHERE regexp_full_match(operation_date, '\\d{2}\\.\\d{2}\\.\\d{4}')
                               AND start <= try_strptime(operation_date, '%d.%m.%Y'))
    UNION ALL
    SELECT operation_id, account_num, account_num_recipient, operation_sum, operation_date, loaded_at
    FROM sent_again WHERE start = (SELECT MAX(s.start) FROM starts s WHERE s.start <= sent_again.day)
)
"""

# DuckDB: the mart over those transfers.
REPLAYED_MART_SQL = VALID_TRANSFERS_CTE + """
SELECT id, account_num,
       CAST(COALESCE(COUNT(*) * (SELECT SUM(operation_sum) FROM valid v WHERE v.account_num_recipient = a.account_num), 0) AS BIGINT) AS income,
       CAST(COALESCE(COUNT(*) * (SELECT SUM(operation_sum) FROM valid v WHERE v.account_num = a.account_num), 0) AS BIGINT) AS outcome,
       client_type
FROM bank_accounts a GROUP BY id, account_num, client_type
"""

# DuckDB: the latest version of each transfer before and after the replays, where they differ.
REPLAY_CHANGES_SQL = VALID_TRANSFERS_CTE + """
, old AS (
    SELECT * FROM bank_operations QUALIFY ROW_NUMBER() OVER (PARTITION BY operation_id ORDER BY loaded_at DESC,
        operation_sum DESC NULLS LAST, account_num DESC NULLS LAST, account_num_recipient DESC NULLS LAST, operation_date DESC NULLS LAST) = 1
), new AS (
    SELECT * FROM valid QUALIFY ROW_NUMBER() OVER (PARTITION BY operation_id ORDER BY loaded_at DESC,
        operation_sum DESC NULLS LAST, account_num DESC NULLS LAST, account_num_recipient DESC NULLS LAST, operation_date DESC NULLS LAST) = 1
), compared AS (
    SELECT COALESCE(old.operation_id, new.operation_id) AS operation_id, old.operation_id IS NULL AS is_new, new.operation_id IS NULL AS is_gone,
           list_filter([CASE WHEN old.account_num IS DISTINCT FROM new.account_num THEN 'account_num' END,
                        CASE WHEN old.account_num_recipient IS DISTINCT FROM new.account_num_recipient THEN 'account_num_recipient' END,
                        CASE WHEN old.operation_sum IS DISTINCT FROM new.operation_sum THEN 'operation_sum' END,
                        CASE WHEN old.operation_date IS DISTINCT FROM new.operation_date THEN 'operation_date' END], lambda c: c IS NOT NULL) AS cols,
           old.operation_sum AS old_sum, new.operation_sum AS new_sum
    FROM old FULL JOIN new ON old.operation_id = new.operation_id
)
SELECT operation_id, CASE WHEN is_gone THEN 'withdrawn' WHEN is_new THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN is_gone OR is_new THEN [] ELSE cols END AS changed_columns, old_sum, new_sum
FROM compared WHERE is_gone OR is_new OR len(cols) > 0
"""
