"""Data-quality reports over the raw bank exports.

These explain why a mart differs from what its users expect: transfers naming accounts nobody
holds, date texts that are not dates, client-type codes outside the two valid ones, owners that
do not exist, and account rows that repeat and so multiply the mart's totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.functions import strict_date
from martcheck.plans.mart import ACCOUNT_FLOWS_CTE, account_flows
from martcheck.tables import read_table

VALID_CLIENT_TYPES = ("Ф", "Ю")  # personal (U+0424) and legal entity (U+042E)


def orphan_operation_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer legs naming an account number no account row holds, per side.

    Legs are counted and summed per (side, account) before the anti join, so the join sees one
    row per account and side however hot an account is.
    """
    ops = read_table(spark, tables_dir, "bank_operations")
    legs = ops.select(F.inline(F.array(
        F.struct(F.lit("sender").alias("side"), F.col("account_num").alias("acct"), F.col("operation_sum").alias("amt")),
        F.struct(F.lit("recipient").alias("side"), F.col("account_num_recipient").alias("acct"),
                 F.col("operation_sum").alias("amt")),
    ))).where(F.col("acct").isNotNull())
    per_account = legs.groupBy("side", "acct").agg(F.count(F.lit(1)).alias("legs"), F.sum("amt").alias("amount"))
    held = read_table(spark, tables_dir, "bank_accounts").select(F.col("account_num").alias("acct")) \
        .where(F.col("acct").isNotNull()).distinct()
    orphans = per_account.join(held, "acct", "left_anti").groupBy("side").agg(
        F.sum("legs").alias("legs"), F.sum("amount").alias("amount"))
    sides = spark.createDataFrame([("sender",), ("recipient",)], "side string")
    return sides.join(orphans, "side", "left").select(
        "side", F.coalesce(F.col("legs"), F.lit(0)).cast("bigint").alias("legs"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("bigint").alias("amount"))


ORPHAN_LEGS_SQL = """
WITH legs AS (
    SELECT 'sender' AS side, account_num AS acct, operation_sum AS amt FROM bank_operations
    UNION ALL
    SELECT 'recipient', account_num_recipient, operation_sum FROM bank_operations
), orphan AS (
    SELECT * FROM legs
    WHERE acct IS NOT NULL
      AND acct NOT IN (SELECT account_num FROM bank_accounts WHERE account_num IS NOT NULL)
)
SELECT s.side, CAST(COUNT(o.acct) AS BIGINT) AS legs, CAST(COALESCE(SUM(o.amt), 0) AS BIGINT) AS amount
FROM (VALUES ('sender'), ('recipient')) s(side) LEFT JOIN orphan o ON o.side = s.side
GROUP BY s.side
"""

# Table columns holding dd.MM.yyyy text, as (report name, table, column).
DATE_TEXT_COLUMNS = (
    ("bank_users.birth_dt", "bank_users", "birth_dt"),
    ("bank_companies.birth_dt", "bank_companies", "birth_dt"),
    ("bank_accounts.open_dt", "bank_accounts", "open_dt"),
    ("bank_operations.operation_date", "bank_operations", "operation_date"),
)


def invalid_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date column: total rows, NULL values and non-NULL texts that are not real
    ``dd.MM.yyyy`` dates. Each table is scanned for its one column only."""
    parts = [
        read_table(spark, tables_dir, table).select(F.lit(name).alias("column_name"), F.col(column).alias("v"))
        for name, table, column in DATE_TEXT_COLUMNS
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(F.col("v").isNotNull() & strict_date("v").isNull()).alias("invalid"))


_STRICT_DATE_DUCKDB = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END"
)

INVALID_DATE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, COUNT(*) AS total, COUNT(*) FILTER (WHERE {column} IS NULL) AS nulls, "
    f"COUNT(*) FILTER (WHERE {column} IS NOT NULL AND ({_STRICT_DATE_DUCKDB.format(c=column)}) IS NULL) AS invalid "
    f"FROM {table}"
    for name, table, column in DATE_TEXT_COLUMNS
)


def parse_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer row with its date text and the day it names (NULL when not a real date)."""
    return read_table(spark, tables_dir, "bank_operations").select(
        "operation_id", "operation_date", strict_date("operation_date").alias("operation_day"))


OPERATION_DAYS_SQL = (
    f"SELECT operation_id, operation_date, {_STRICT_DATE_DUCKDB.format(c='operation_date')} AS operation_day "
    "FROM bank_operations"
)


def client_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows per exact client-type text, flagging texts outside the two valid codes."""
    return read_table(spark, tables_dir, "bank_accounts").groupBy("client_type").agg(
        F.count(F.lit(1)).alias("rows")).select(
        "client_type", "rows",
        F.coalesce(F.col("client_type").isin(*VALID_CLIENT_TYPES), F.lit(False)).alias("valid"))


CLIENT_TYPE_COUNTS_SQL = """
SELECT client_type, COUNT(*) AS rows, COALESCE(client_type IN ('Ф', 'Ю'), FALSE) AS valid
FROM bank_accounts GROUP BY client_type
"""

OWNER_PROBLEMS = ("owner_null", "owner_rule", "type_rule", "owner_missing")


def account_owner_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows whose owner is missing or breaks the numbering rule, per problem.

    Rule: the owner ``id`` is ``(account_num + 1) div 2`` rounded down; odd numbers are personal
    (``Ф``, owner in ``bank_users``), even numbers legal entities (``Ю``, owner in
    ``bank_companies``). Owner existence is one left join against the union of both owner key
    sets, tagged by parity.
    """
    accounts = read_table(spark, tables_dir, "bank_accounts").where(F.col("account_num").isNotNull())
    parity = F.pmod(F.col("account_num"), F.lit(2))
    rule_id = F.expr("(account_num + 1 - pmod(account_num + 1, 2)) div 2")
    owners = read_table(spark, tables_dir, "bank_users").select(
        F.col("user_id").alias("owner_id"), F.lit(1).cast("bigint").alias("parity")).unionByName(
        read_table(spark, tables_dir, "bank_companies").select(
            F.col("company_id").alias("owner_id"), F.lit(0).cast("bigint").alias("parity"))) \
        .where(F.col("owner_id").isNotNull()).distinct().withColumn("found", F.lit(True))
    tagged = accounts.select("id", "client_type", "account_num", parity.alias("parity"),
                             rule_id.cast("bigint").alias("rule_id"))
    joined = tagged.join(owners, (F.col("id") == F.col("owner_id")) & (tagged.parity == owners.parity), "left")
    expected_type = F.when(F.col("account_num") % 2 != 0, F.lit("Ф")).otherwise(F.lit("Ю"))
    counts = joined.agg(
        F.count_if(F.col("id").isNull()).alias("owner_null"),
        F.count_if(F.col("id").isNotNull() & (F.col("id") != F.col("rule_id"))).alias("owner_rule"),
        F.count_if(~F.col("client_type").eqNullSafe(expected_type)).alias("type_rule"),
        F.count_if(F.col("id").isNotNull() & F.col("found").isNull()).alias("owner_missing"))
    stacked = ", ".join(f"'{p}', {p}" for p in OWNER_PROBLEMS)
    return counts.selectExpr(f"stack({len(OWNER_PROBLEMS)}, {stacked}) AS (problem, rows)")


OWNER_PROBLEM_COUNTS_SQL = """
WITH a AS (SELECT * FROM bank_accounts WHERE account_num IS NOT NULL),
flags AS (
    SELECT a.*,
           CASE WHEN a.account_num % 2 <> 0 THEN 'Ф' ELSE 'Ю' END AS expected_type,
           CAST(floor((a.account_num + 1) / 2) AS BIGINT) AS rule_id,
           CASE WHEN a.account_num % 2 <> 0
                THEN EXISTS (SELECT 1 FROM bank_users u WHERE u.user_id = a.id)
                ELSE EXISTS (SELECT 1 FROM bank_companies c WHERE c.company_id = a.id) END AS found
    FROM a
)
SELECT 'owner_null' AS problem, COUNT(*) FILTER (WHERE id IS NULL) AS rows FROM flags
UNION ALL SELECT 'owner_rule', COUNT(*) FILTER (WHERE id IS NOT NULL AND id <> rule_id) FROM flags
UNION ALL SELECT 'type_rule', COUNT(*) FILTER (WHERE client_type IS DISTINCT FROM expected_type) FROM flags
UNION ALL SELECT 'owner_missing', COUNT(*) FILTER (WHERE id IS NOT NULL AND NOT found) FROM flags
"""


def flow_totals_by_client_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows, income and outcome per exact client-type text (NULL one group)."""
    mart = account_flows(read_table(spark, tables_dir, "bank_accounts"),
                         read_table(spark, tables_dir, "bank_operations"))
    return mart.groupBy("client_type").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("income").alias("income"), F.sum("outcome").alias("outcome"))


# DuckDB: mart rows and summed flows per exact client-type text, over the mart statement.
FLOW_TOTALS_BY_TYPE_SQL = ACCOUNT_FLOWS_CTE + """
SELECT client_type, COUNT(*) AS accounts, CAST(SUM(income) AS BIGINT) AS income,
       CAST(SUM(outcome) AS BIGINT) AS outcome
FROM flows GROUP BY client_type
"""


def duplicate_account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account numbers held by two or more rows, with how many rows and distinct versions.

    Exact copies are collapsed by grouping on the whole row first, so a row copied many times
    costs one row per task before the shuffle; the second grouping counts versions.
    """
    accounts = read_table(spark, tables_dir, "bank_accounts").where(F.col("account_num").isNotNull())
    versions = accounts.groupBy(*accounts.columns).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("account_num").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")).where(F.col("copies") >= 2)


REPEATED_ACCOUNT_NUMBERS_SQL = """
SELECT account_num, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS versions
FROM (SELECT account_num, account_balance, open_dt, id, client_type, COUNT(*) AS n
      FROM bank_accounts WHERE account_num IS NOT NULL
      GROUP BY ALL)
GROUP BY account_num HAVING SUM(n) >= 2
"""
