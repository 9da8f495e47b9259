"""Relational building blocks of the mart, as jobs over the bank tables.

Each job exercises one operator the mart and its checks are made of -- projections, filters,
outer joins, grouped and global aggregates, sorts, set operations -- over whole tables. Each
has a DuckDB statement beside it that states the same result independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.functions import render_row, strict_date
from martcheck.operators import left_join_split, with_positions
from martcheck.plans.mart import ACCOUNT_FLOWS_CTE, account_flows, leg_totals
from martcheck.tables import read_table, register_tables


def _accounts(spark, tables_dir):
    return read_table(spark, tables_dir, "bank_accounts")


def _operations(spark, tables_dir):
    return read_table(spark, tables_dir, "bank_operations")


def _mart(spark, tables_dir):
    return account_flows(_accounts(spark, tables_dir), _operations(spark, tables_dir))


# --- projections and filters -------------------------------------------------------------------

def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualified projection: ``t.id, t.account_num`` of every account row, repeats kept."""
    return _accounts(spark, tables_dir).alias("t").select("t.id", "t.account_num")


ACCOUNT_KEYS_SQL = "SELECT t.id, t.account_num FROM bank_accounts t"


def project_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account number with a constant integer column ``outcome`` = 0."""
    return _accounts(spark, tables_dir).select("account_num", F.lit(0).alias("outcome"))


ACCOUNTS_WITH_ZERO_SQL = "SELECT account_num, CAST(0 AS INTEGER) AS outcome FROM bank_accounts"


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns ``names``; names it lacks are ignored."""
    return df.drop(*names)


def drop_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts without ``open_dt`` and ``comment`` (a column the table does not have)."""
    return drop_columns(_accounts(spark, tables_dir), ["open_dt", "comment"])


ACCOUNTS_WITHOUT_OPEN_DATE_SQL = "SELECT account_num, account_balance, id, client_type FROM bank_accounts"


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose client type is exactly the personal code U+0424 (compared by code point)."""
    return _accounts(spark, tables_dir).where(F.col("client_type") == F.lit("Ф"))


PERSONAL_ACCOUNTS_SQL = "SELECT * FROM bank_accounts WHERE client_type = 'Ф'"


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of mart rows whose account number is above 2 (NULL numbers not counted)."""
    return _mart(spark, tables_dir).where(F.col("account_num") > 2).agg(
        F.count(F.lit(1)).alias("row_count"))


MART_ROWS_ABOVE_TWO_SQL = ACCOUNT_FLOWS_CTE + "SELECT COUNT(*) AS row_count FROM flows WHERE account_num > 2"


# Spark SQL: the mart prototype as queries nested two deep in FROM, counted by the outer query.
NESTED_PROTOTYPE_COUNT_SPARK_SQL = """
SELECT COUNT(*) AS row_count
FROM (
    SELECT held.id, held.account_num, held.client_type, SUM(moved.amount) AS turnover
    FROM (SELECT DISTINCT id, account_num, client_type FROM bank_accounts) held
    LEFT JOIN (
        SELECT account_num, SUM(operation_sum) AS amount FROM bank_operations GROUP BY account_num
    ) moved ON moved.account_num = held.account_num
    GROUP BY held.id, held.account_num, held.client_type
) prototype
"""


def derived_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the mart prototype written as nested subqueries in FROM, counted.

    Transfers are summed per account before the join, so a busy account is one row there.
    """
    register_tables(spark, tables_dir, ("bank_accounts", "bank_operations"))
    return spark.sql(NESTED_PROTOTYPE_COUNT_SPARK_SQL)


DISTINCT_TRIPLES_COUNT_SQL = (
    "SELECT COUNT(*) AS row_count FROM (SELECT DISTINCT id, account_num, client_type FROM bank_accounts)"
)


# --- joins ---------------------------------------------------------------------------------------

def _account_transfers(spark, tables_dir, key: str) -> DataFrame:
    accounts = _accounts(spark, tables_dir).select("account_num", "id", "client_type")
    ops = _operations(spark, tables_dir).select(key, "operation_id", "operation_sum")
    return left_join_split(accounts, ops, "account_num", key, ["operation_id", "operation_sum"])


def left_join_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account row with each transfer it received; NULL transfer columns when none."""
    return _account_transfers(spark, tables_dir, "account_num_recipient")


INCOMING_TRANSFERS_SQL = """
SELECT a.account_num, a.id, a.client_type, o.operation_id, o.operation_sum
FROM bank_accounts a LEFT JOIN bank_operations o ON a.account_num = o.account_num_recipient
"""


def left_join_outgoing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account row with each transfer it sent; NULL transfer columns when none."""
    return _account_transfers(spark, tables_dir, "account_num")


OUTGOING_TRANSFERS_SQL = """
SELECT a.account_num, a.id, a.client_type, o.operation_id, o.operation_sum
FROM bank_accounts a LEFT JOIN bank_operations o ON a.account_num = o.account_num
"""


# --- aggregates ----------------------------------------------------------------------------------

def received_totals(accounts: DataFrame, operations: DataFrame) -> DataFrame:
    """Sum received per distinct ``(id, account_num, client_type)``; NULL when nothing matched.

    Amounts are summed per recipient before the join, so the join sees one row per account
    number; each account row carrying the triple adds the total once.
    """
    received = operations.where(F.col("account_num_recipient").isNotNull()).groupBy(
        F.col("account_num_recipient").alias("account_num")).agg(F.sum("operation_sum").alias("received"))
    keys = ["id", "account_num", "client_type"]
    known = accounts.where(F.col("account_num").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies")).join(received, "account_num", "left").select(
        "id", "account_num", "client_type", (F.col("received") * F.col("copies")).alias("income"))
    unkeyed = accounts.where(F.col("account_num").isNull()).select(*keys).distinct().withColumn(
        "income", F.lit(None).cast("bigint"))
    return known.unionByName(unkeyed)


def grouped_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of received amounts per account triple, NULL where nothing was received."""
    return received_totals(_accounts(spark, tables_dir), _operations(spark, tables_dir))


RECEIVED_PER_ACCOUNT_SQL = """
SELECT a.id, a.account_num, a.client_type, CAST(SUM(o.operation_sum) AS BIGINT) AS income
FROM bank_accounts a LEFT JOIN bank_operations o ON a.account_num = o.account_num_recipient
GROUP BY a.id, a.account_num, a.client_type
"""


def regroup_after_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received and sent totals merged into one row per account number seen in transfers."""
    return leg_totals(_operations(spark, tables_dir)).select("account_num", "income", "outcome")


FLOW_BRANCHES_REGROUPED_SQL = """
SELECT account_num, CAST(SUM(income) AS BIGINT) AS income, CAST(SUM(outcome) AS BIGINT) AS outcome
FROM (
    SELECT account_num_recipient AS account_num, SUM(operation_sum) AS income, 0 AS outcome
    FROM bank_operations WHERE account_num_recipient IS NOT NULL GROUP BY account_num_recipient
    UNION ALL
    SELECT account_num, 0 AS income, SUM(operation_sum) AS outcome
    FROM bank_operations WHERE account_num IS NOT NULL GROUP BY account_num
) b
GROUP BY account_num
"""


def global_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of transfer rows, every repeat counted; 0 for an empty table."""
    return _operations(spark, tables_dir).agg(F.count(F.lit(1)).alias("row_count"))


TRANSFER_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM bank_operations"


def global_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest real operation day (strict ``dd.MM.yyyy`` text only) and latest arrival time."""
    return _operations(spark, tables_dir).agg(
        F.max(strict_date("operation_date")).alias("latest_operation_date"),
        F.max("loaded_at").alias("latest_loaded_at"))


LATEST_DAY_AND_ARRIVAL_SQL = """
SELECT MAX(CASE WHEN regexp_full_match(operation_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
                THEN CAST(try_strptime(operation_date, '%d.%m.%Y') AS DATE) END) AS latest_operation_date,
       MAX(loaded_at) AS latest_loaded_at
FROM bank_operations
"""


# --- sorts ---------------------------------------------------------------------------------------

def _personal_mart(spark, tables_dir):
    return _mart(spark, tables_dir).where(F.col("client_type") == F.lit("Ф"))


def _owner_order():
    return [F.col("id").asc_nulls_first(), F.col("account_num").asc_nulls_first()]


def sort_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal-account mart rows sorted by owner then account (NULLs first), numbered from 1."""
    rows = _personal_mart(spark, tables_dir).select("id", "account_num", "income", "outcome")
    return with_positions(rows, _owner_order())


PERSONAL_MART_POSITIONS_SQL = ACCOUNT_FLOWS_CTE + """
SELECT row_number() OVER (ORDER BY id NULLS FIRST, account_num NULLS FIRST) AS pos,
       id, account_num, income, outcome
FROM flows WHERE client_type = 'Ф'
"""


def first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first personal-account mart row by owner then account; planned as a top-1."""
    return _personal_mart(spark, tables_dir).select("id", "account_num", "income", "outcome") \
        .orderBy(*_owner_order()).limit(1)


FIRST_PERSONAL_MART_ROW_SQL = ACCOUNT_FLOWS_CTE + """
SELECT id, account_num, income, outcome
FROM flows WHERE client_type = 'Ф'
ORDER BY id NULLS FIRST, account_num NULLS FIRST LIMIT 1
"""


# --- set operations ------------------------------------------------------------------------------

def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct account number held or used as a sender (NULL once if present)."""
    held = _accounts(spark, tables_dir).select("account_num")
    sent = _operations(spark, tables_dir).select("account_num")
    return held.union(sent).distinct()


HELD_OR_SENDING_ACCOUNTS_SQL = (
    "SELECT account_num FROM bank_accounts UNION SELECT account_num FROM bank_operations"
)


def except_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sender numbers that no account row holds; NULL equals NULL.

    Both sides are made distinct before the null-safe anti join, so a sender with a large
    share of the transfers is collapsed by partial aggregation before any shuffle.
    """
    sent = _operations(spark, tables_dir).select("account_num").distinct()
    held = _accounts(spark, tables_dir).select("account_num").distinct()
    return sent.subtract(held)


UNKNOWN_SENDERS_SQL = "SELECT account_num FROM bank_operations EXCEPT SELECT account_num FROM bank_accounts"


# --- rendering and views -------------------------------------------------------------------------

def render_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account row as one line: values joined by ``,``, NULL written as ``null``."""
    accounts = _accounts(spark, tables_dir)
    return accounts.select(render_row(accounts).alias("line"))


RENDERED_ACCOUNTS_SQL = """
SELECT concat_ws(',', COALESCE(CAST(account_num AS VARCHAR), 'null'),
                 COALESCE(CAST(account_balance AS VARCHAR), 'null'), COALESCE(open_dt, 'null'),
                 COALESCE(CAST(id AS VARCHAR), 'null'), COALESCE(client_type, 'null')) AS line
FROM bank_accounts
"""


def temp_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transfers registered under the session name ``Operations`` and read back by it."""
    _operations(spark, tables_dir).createOrReplaceTempView("Operations")
    return spark.table("Operations")


ALL_TRANSFERS_SQL = "SELECT * FROM bank_operations"
