"""Reviewing a rebuild of the mart: re-delivered transfers, build-to-build differences, late
arrivals, and money moved between account pairs.

A transfer feed re-delivers rows: the same ``operation_id`` arrives again, sometimes with a
corrected amount. :func:`mart_over_latest_versions` builds the mart counting each operation once,
in its latest version. :func:`diff_builds` lines up two builds of the mart by their row key and
keeps what changed, so a rebuild can be reviewed before it replaces the published copy.
:func:`late_transfers` sizes how far back a daily rebuild must reach, and :func:`pair_flows`
shows which account pairs carry the money.

Every job is one or two grouped aggregations with partial aggregation before the shuffle, or a
join on a key that is unique on both sides; none collects rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.functions.dates import strict_date
from martcheck.plans.mart import ACCOUNT_FLOWS_SQL, account_flows
from martcheck.streaming.flows import LATEST_VERSIONS_SQL, latest_versions
from martcheck.tables import read_table

MART_KEYS = ["id", "account_num", "client_type"]
DEFAULT_MAX_LAG_DAYS = 1


def mart_over_latest_versions(accounts: DataFrame, operations: DataFrame) -> DataFrame:
    """The mart counting every ``operation_id`` once, in the version loaded last."""
    return account_flows(accounts, latest_versions(operations))


def diff_builds(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mart rows whose totals differ between two builds, matched on ``id, account_num,
    client_type`` (NULL matches NULL).

    One row per key present in either build with different totals: the totals of each build
    (NULL where the build lacks the key), the differences (after minus before, a missing side
    counting as 0) and ``change``: ``added``, ``removed`` or ``changed``. Both builds hold one
    row per key, so the join never multiplies rows and no key is hot.
    """
    b = before.select(*MART_KEYS, F.col("income").alias("income_before"), F.col("outcome").alias("outcome_before"),
                      F.lit(True).alias("_in_before"))
    a = after.select(*[F.col(k).alias(f"_{k}") for k in MART_KEYS], F.col("income").alias("income_after"),
                     F.col("outcome").alias("outcome_after"), F.lit(True).alias("_in_after"))
    on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in MART_KEYS]
    joined = b.join(a, on[0] & on[1] & on[2], "full_outer")
    in_before, in_after = F.coalesce("_in_before", F.lit(False)), F.coalesce("_in_after", F.lit(False))
    change = (F.when(~in_before, F.lit("added")).when(~in_after, F.lit("removed"))
              .when(~F.col("income_before").eqNullSafe(F.col("income_after"))
                    | ~F.col("outcome_before").eqNullSafe(F.col("outcome_after")), F.lit("changed")))
    zero = F.lit(0)
    return joined.select(
        *[F.when(in_before, F.col(k)).otherwise(F.col(f"_{k}")).alias(k) for k in MART_KEYS],
        "income_before", "income_after",
        (F.coalesce("income_after", zero) - F.coalesce("income_before", zero)).alias("income_change"),
        "outcome_before", "outcome_after",
        (F.coalesce("outcome_after", zero) - F.coalesce("outcome_before", zero)).alias("outcome_change"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def late_transfers(operations: DataFrame, max_lag_days: int = DEFAULT_MAX_LAG_DAYS) -> DataFrame:
    """Per sender account, the transfers loaded more than ``max_lag_days`` days after their
    operation day: how many, their summed amount, and the longest lag in days.

    Operation days that are missing or not real ``dd.MM.yyyy`` dates are left out (they have no
    lag); a NULL sender is a group of its own.
    """
    lag = F.datediff(F.to_date("loaded_at"), strict_date("operation_date"))
    return (operations.select("account_num", "operation_sum", lag.alias("lag_days"))
            .where(F.col("lag_days") > max_lag_days)
            .groupBy("account_num")
            .agg(F.count(F.lit(1)).alias("late_transfers"),
                 F.coalesce(F.sum("operation_sum"), F.lit(0)).cast("bigint").alias("late_amount"),
                 F.max("lag_days").alias("max_lag_days")))


def pair_flows(operations: DataFrame) -> DataFrame:
    """Transfers and summed amount per (sender, recipient) account pair, NULL accounts included
    as their own value. A pair that carries a large share of all transfers is combined within
    each task before the shuffle, so it costs one row per task."""
    return operations.groupBy("account_num", "account_num_recipient").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum("operation_sum"), F.lit(0)).cast("bigint").alias("amount"))


# --- jobs over the stored tables ---------------------------------------------------------------

def mart_from_latest_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account flow mart with re-delivered transfers counted once, in their latest version."""
    return mart_over_latest_versions(read_table(spark, tables_dir, "bank_accounts"),
                                     read_table(spark, tables_dir, "bank_operations"))


def last_load_day(operations: DataFrame) -> DataFrame:
    """The first instant of the day of the latest ``loaded_at``, as a one-row DataFrame."""
    return operations.agg(F.date_trunc("day", F.max("loaded_at")).alias("cutoff"))


def mart_build_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yesterday's build against today's: the mart over the transfers loaded before the day of
    the latest load, against the mart over all of them; only the accounts whose totals moved."""
    accounts = read_table(spark, tables_dir, "bank_accounts")
    operations = read_table(spark, tables_dir, "bank_operations")
    cutoff = last_load_day(operations).first()["cutoff"]  # one scalar
    earlier = operations.where(F.col("loaded_at") < F.lit(cutoff)) if cutoff is not None else operations
    return diff_builds(account_flows(accounts, earlier), account_flows(accounts, operations))


def late_operations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender, the transfers that arrived more than a day after their operation day."""
    return late_transfers(read_table(spark, tables_dir, "bank_operations"))


def counterparty_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money moved per (sender, recipient) account pair over the whole transfer table."""
    return pair_flows(read_table(spark, tables_dir, "bank_operations"))


# DuckDB: the mart over the latest version of each operation id.
LATEST_MART_SQL = (
    "WITH latest_operations AS (" + LATEST_VERSIONS_SQL + ")\n"
    + ACCOUNT_FLOWS_SQL.replace("bank_operations", "latest_operations")
)

# DuckDB: yesterday's and today's mart, lined up by key, rows whose totals differ.
BUILD_DIFF_SQL = (
    "WITH earlier_operations AS (SELECT * FROM bank_operations WHERE loaded_at < "
    "(SELECT date_trunc('day', MAX(loaded_at)) FROM bank_operations)),\n"
    "before_build AS (" + ACCOUNT_FLOWS_SQL.replace("bank_operations", "earlier_operations") + "),\n"
    "after_build AS (" + ACCOUNT_FLOWS_SQL + ")\n"
    + """
SELECT CASE WHEN b.income IS NOT NULL THEN b.id ELSE a.id END AS id,
       CASE WHEN b.income IS NOT NULL THEN b.account_num ELSE a.account_num END AS account_num,
       CASE WHEN b.income IS NOT NULL THEN b.client_type ELSE a.client_type END AS client_type,
       b.income AS income_before, a.income AS income_after,
       COALESCE(a.income, 0) - COALESCE(b.income, 0) AS income_change,
       b.outcome AS outcome_before, a.outcome AS outcome_after,
       COALESCE(a.outcome, 0) - COALESCE(b.outcome, 0) AS outcome_change,
       CASE WHEN b.income IS NULL THEN 'added' WHEN a.income IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM before_build b
FULL OUTER JOIN after_build a
  ON b.id IS NOT DISTINCT FROM a.id AND b.account_num IS NOT DISTINCT FROM a.account_num
 AND b.client_type IS NOT DISTINCT FROM a.client_type
WHERE b.income IS DISTINCT FROM a.income OR b.outcome IS DISTINCT FROM a.outcome
""")

# DuckDB: per sender, transfers loaded more than one day after a real operation day.
LATE_TRANSFERS_SQL = """
SELECT account_num, COUNT(*) AS late_transfers, CAST(COALESCE(SUM(operation_sum), 0) AS BIGINT) AS late_amount,
       MAX(lag_days) AS max_lag_days
FROM (
    SELECT account_num, operation_sum,
           CAST(date_diff('day', CAST(try_strptime(operation_date, '%d.%m.%Y') AS DATE),
                          CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
    FROM bank_operations
    WHERE regexp_full_match(operation_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
)
WHERE lag_days > 1
GROUP BY account_num
"""

# DuckDB: transfers and amount per (sender, recipient) pair.
PAIR_FLOWS_SQL = """
SELECT account_num, account_num_recipient, COUNT(*) AS transfers,
       CAST(COALESCE(SUM(operation_sum), 0) AS BIGINT) AS amount
FROM bank_operations
GROUP BY account_num, account_num_recipient
"""
