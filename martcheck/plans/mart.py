"""The account flow mart ``dm_sum_operations``: money received and sent per account.

One row per distinct ``(id, account_num, client_type)`` of the accounts table. ``income`` sums
the transfers whose recipient is the account, ``outcome`` those it sent. Totals are never NULL
(an idle account gets 0 and 0); a self-transfer counts on both sides; a transfer naming an unknown
or NULL account still counts for its other side; an account row present twice doubles its
totals, as a join of the two tables before grouping would.

Plan: every transfer becomes two legs in one pass over the transfers (no second scan), the legs
are summed per account with partial aggregation before the shuffle (so an account that sends a
tenth of all transfers costs one row per task, not a skewed partition), and only then joined to
the account keys, which are themselves grouped first. Account rows with a NULL number skip the
join altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.tables import MART_TABLE, read_table

MART_COLUMNS = ["id", "account_num", "income", "outcome", "client_type"]
# Keys are 32-bit in the text exports.
MART_TEXT_SCHEMA = "id int, account_num int, income bigint, outcome bigint, client_type string"
MART_SCHEMA = "id bigint, account_num bigint, income bigint, outcome bigint, client_type string"


def transfer_legs(operations: DataFrame, *keep: str) -> DataFrame:
    """Each transfer as two legs: ``(account_num, income, outcome)``, after the columns to ``keep``.

    The recipient leg carries the amount as income and 0 as outcome, the sender leg 0 as
    income and the amount as outcome. Legs with a NULL account are dropped.
    """
    zero = F.lit(0).cast("bigint")
    amount = F.col("operation_sum").cast("bigint")
    legs = F.array(
        F.struct(F.col("account_num_recipient").alias("account_num"), amount.alias("income"),
                 zero.alias("outcome")),
        F.struct(F.col("account_num").alias("account_num"), zero.alias("income"),
                 amount.alias("outcome")),
    )
    return operations.select(*keep, F.inline(legs)).where(F.col("account_num").isNotNull())


def leg_totals(operations: DataFrame) -> DataFrame:
    """Received and sent totals per account number seen in transfers.

    ``income`` is NULL only when the account never sends and all amounts it received are NULL
    (likewise ``outcome``): exactly the regrouping of a received branch ``(account, total, 0)``
    and a sent branch ``(account, 0, total)``.
    """
    return transfer_legs(operations).groupBy("account_num").agg(
        F.sum("income").alias("income"), F.sum("outcome").alias("outcome"))


def account_flows(accounts: DataFrame, operations: DataFrame) -> DataFrame:
    """The mart rows: ``id, account_num, income, outcome, client_type``."""
    return flows_from_totals(accounts, leg_totals(operations))


def flows_from_totals(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    """The mart rows from per-account totals ``(account_num, income, outcome)``, one row per
    account number (NULL totals count as 0)."""
    keys = ["id", "account_num", "client_type"]
    known = accounts.where(F.col("account_num").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"))
    joined = known.join(totals, "account_num", "left").select(
        "id", "account_num",
        (F.coalesce(F.col("income"), F.lit(0)) * F.col("copies")).alias("income"),
        (F.coalesce(F.col("outcome"), F.lit(0)) * F.col("copies")).alias("outcome"),
        "client_type")
    zero = F.lit(0).cast("bigint")
    unkeyed = accounts.where(F.col("account_num").isNull()).select(*keys).distinct().select(
        "id", "account_num", zero.alias("income"), zero.alias("outcome"), "client_type")
    return joined.unionByName(unkeyed)


def account_flow_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart from ``bank_accounts`` and ``bank_operations`` and register it as
    ``dm_sum_operations`` for SQL."""
    mart = account_flows(read_table(spark, tables_dir, "bank_accounts"),
                         read_table(spark, tables_dir, "bank_operations"))
    mart.createOrReplaceTempView(MART_TABLE)
    return mart


def publish_mart(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    """Write ``mart`` as Parquet at ``path`` (replacing earlier output) and register the stored
    copy as ``dm_sum_operations``, so that many queries read it without recomputing it."""
    mart.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(MART_TABLE)
    return stored


# The mart recomputed from its sources, to reconcile the built one with: what each account received
# and sent is summed before it meets the accounts, where repeated account rows multiply it.
MART_PROTOTYPE_SQL = """
WITH received AS (
    SELECT account_num_recipient AS num, SUM(operation_sum) AS total FROM bank_operations GROUP BY ALL
), sent AS (
    SELECT account_num AS num, SUM(operation_sum) AS total FROM bank_operations GROUP BY ALL
), held AS (
    SELECT id, account_num, client_type, COUNT(*) AS copies FROM bank_accounts GROUP BY ALL
)
SELECT held.id, held.account_num, COALESCE(received.total * held.copies, 0) AS income,
       COALESCE(sent.total * held.copies, 0) AS outcome, held.client_type
FROM held
LEFT JOIN received ON received.num = held.account_num
LEFT JOIN sent ON sent.num = held.account_num
"""

# DuckDB: the mart, with what an account received and sent looked up per account.
ACCOUNT_FLOWS_SQL = """
SELECT id, account_num,
       CAST(COALESCE(COUNT(*) * (SELECT SUM(operation_sum) FROM bank_operations o WHERE o.account_num_recipient = a.account_num), 0)
            AS BIGINT) AS income,
       CAST(COALESCE(COUNT(*) * (SELECT SUM(operation_sum) FROM bank_operations o WHERE o.account_num = a.account_num), 0)
            AS BIGINT) AS outcome,
       client_type
FROM bank_accounts a
GROUP BY id, account_num, client_type
"""

# The same statement as a common table expression named ``flows``, for statements over the mart.
ACCOUNT_FLOWS_CTE = "WITH flows AS (" + ACCOUNT_FLOWS_SQL + ")\n"
