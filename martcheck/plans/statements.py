"""Statements over the mart's sources: balances per account and month, money per client, and the bridge between
the money in the transfer feed and the money in the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcheck.functions.dates import strict_date
from martcheck.plans.checks import VALID_CLIENT_TYPES, CheckFailed
from martcheck.plans.mart import ACCOUNT_FLOWS_CTE, account_flows, transfer_legs
from martcheck.sources.published import publish_table
from martcheck.tables import MART_TABLE, read_table

PERSON, COMPANY = VALID_CLIENT_TYPES


def turnover_statement(accounts: DataFrame, operations: DataFrame) -> DataFrame:
    """One row per account and month with a transfer: ``opening``, ``income``, ``outcome`` and ``closing``.

    Transfers without a real day are in a month of their own, NULL, which comes first. Amounts are summed per
    account and month before balances run over an account's months, so a hot account has few rows there too.
    """
    month = F.trunc(strict_date("operation_date"), "month").alias("month")
    legs = transfer_legs(operations.select("*", month), "month")
    months = legs.groupBy("account_num", "month").agg(
        F.coalesce(F.sum("income"), F.lit(0)).alias("income"), F.coalesce(F.sum("outcome"), F.lit(0)).alias("outcome"))
    known = months.join(accounts.select("account_num").distinct(), "account_num", "left_semi")
    so_far = Window.partitionBy("account_num").orderBy(F.asc_nulls_first("month")).rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("income") - F.col("outcome")).over(so_far)
    return known.withColumn("closing", closing).select(
        "account_num", "month", (F.col("closing") - F.col("income") + F.col("outcome")).alias("opening"), "income", "outcome", "closing")


def account_turnover_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly statement of every account."""
    return turnover_statement(read_table(spark, tables_dir, "bank_accounts"), read_table(spark, tables_dir, "bank_operations"))


TURNOVER_SQL = """
WITH booked AS (
    SELECT account_num_recipient AS num, operation_date, operation_sum AS plus, 0 AS minus FROM bank_operations
    UNION ALL SELECT account_num, operation_date, 0, operation_sum FROM bank_operations
), months AS (
    SELECT num AS account_num, CAST(date_trunc('month', CASE WHEN regexp_full_match(operation_date, '\\d{2}\\.\\d{2}\\.\\d{4}')
                                                            THEN try_strptime(operation_date, '%d.%m.%Y') END) AS DATE) AS month,
           COALESCE(SUM(plus), 0) AS income, COALESCE(SUM(minus), 0) AS outcome
    FROM booked WHERE num IN (SELECT account_num FROM bank_accounts) GROUP BY ALL
), run AS (
    SELECT *, SUM(income - outcome) OVER (PARTITION BY account_num ORDER BY month NULLS FIRST) AS closing FROM months
)
SELECT account_num, month, CAST(closing - income + outcome AS BIGINT) AS opening, CAST(income AS BIGINT) AS income,
       CAST(outcome AS BIGINT) AS outcome, CAST(closing AS BIGINT) AS closing
FROM run
"""


def client_flows(users: DataFrame, companies: DataFrame, mart: DataFrame) -> DataFrame:
    """The mart's rows summed per client, with the names of people and companies.

    Clients without accounts have zeros. One more row, without type and id, sums the mart rows that belong to no
    client, so that the sums over all rows are those of the mart.
    """
    names = ["last_nm", "first_nm", "middle_nm", "company_name"]
    people = users.select(F.lit(PERSON).alias("client_type"), F.col("user_id").alias("id"), *names[:3])
    firms = companies.select(F.lit(COMPANY).alias("client_type"), F.col("company_id").alias("id"), "company_name")
    clients = people.unionByName(firms, allowMissingColumns=True)
    owners = mart.groupBy("client_type", "id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("income").alias("income"), F.sum("outcome").alias("outcome"))
    sums = ["accounts", "income", "outcome"]
    found = clients.join(owners, ["client_type", "id"], "left").select(
        "client_type", "id", *names, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in sums])
    others = owners.join(clients.select("client_type", "id"), ["client_type", "id"], "left_anti").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    return found.unionByName(others, allowMissingColumns=True)


def client_flow_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money received and sent per client of the bank, over all accounts."""
    users, companies, accounts, operations = (read_table(spark, tables_dir, f"bank_{name}")
                                              for name in ("users", "companies", "accounts", "operations"))
    return client_flows(users, companies, account_flows(accounts, operations))


CLIENT_FLOWS_SQL = ACCOUNT_FLOWS_CTE.rstrip() + """,
clients AS (
    SELECT 'Ф' AS client_type, user_id AS id, last_nm, first_nm, middle_nm, NULL AS company_name FROM bank_users
    UNION ALL SELECT 'Ю', company_id, NULL, NULL, NULL, company_name FROM bank_companies
), owned AS (
    SELECT flows.*, c.id IS NOT NULL AS is_client FROM flows LEFT JOIN clients c ON c.client_type = flows.client_type AND c.id = flows.id
)
SELECT c.client_type, c.id, last_nm, first_nm, middle_nm, company_name, COUNT(account_flow.is_client) AS accounts,
       CAST(COALESCE(SUM(income), 0) AS BIGINT) AS income, CAST(COALESCE(SUM(outcome), 0) AS BIGINT) AS outcome
FROM clients c LEFT JOIN owned account_flow ON is_client AND account_flow.client_type = c.client_type AND account_flow.id = c.id
GROUP BY ALL
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, COUNT(*), CAST(COALESCE(SUM(income), 0) AS BIGINT), CAST(COALESCE(SUM(outcome), 0) AS BIGINT)
FROM owned WHERE NOT is_client
"""


def money_bridge(accounts: DataFrame, operations: DataFrame) -> DataFrame:
    """How the money of the transfer feed becomes that of the mart: ``side, item, transfers, amount``.

    For ``income`` a transfer is looked at by its recipient, for ``outcome`` by its sender. ``feed`` is all of them;
    ``no_account`` and ``unknown_account`` are what the mart leaves out, ``repeated_account`` is what it counts again
    because an account has several rows, and ``mart`` is what it holds.
    """
    sides = F.array(F.struct(F.lit("income").alias("side"), F.col("account_num_recipient").alias("account_num")),
                    F.struct(F.lit("outcome").alias("side"), F.col("account_num").alias("account_num")))
    # One row per side and account before the accounts are joined, NULL accounts among them.
    legs = operations.select("operation_sum", F.inline(sides)).groupBy("side", "account_num").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("operation_sum"), F.lit(0)).alias("sum"))
    rows = accounts.groupBy("account_num").agg(F.count(F.lit(1)).alias("rows"))
    times = F.coalesce("rows", F.lit(0))
    counted = {"feed": F.lit(1), "no_account": F.col("account_num").isNull().cast("int"),
               "unknown_account": (F.col("account_num").isNotNull() & (times == 0)).cast("int"),
               "repeated_account": F.greatest(times - 1, F.lit(0)), "mart": times}
    items = F.array(*[F.struct(F.lit(item).alias("item"), often.alias("often")) for item, often in counted.items()])
    found = legs.join(rows, "account_num", "left").select("side", "n", "sum", F.inline(items)).groupBy("side", "item").agg(
        F.sum(F.col("n") * F.col("often")).alias("transfers"), F.sum(F.col("sum") * F.col("often")).alias("amount"))
    spark = accounts.sparkSession
    every = spark.createDataFrame([(side, item) for side in ("income", "outcome") for item in counted], "side string, item string")
    return every.join(found, ["side", "item"], "left").select(
        "side", "item", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("transfers", "amount")])


def check_bridge(bridge: DataFrame, mart: DataFrame) -> list:
    """The ten rows of ``bridge``; raises :class:`CheckFailed` if a side does not add up or not to ``mart``."""
    rows = bridge.collect()
    held = mart.agg(F.coalesce(F.sum("income"), F.lit(0)).alias("income"), F.coalesce(F.sum("outcome"), F.lit(0)).alias("outcome")).first()
    for side in ("income", "outcome"):
        for value in ("transfers", "amount"):
            of = {r["item"]: r[value] for r in rows if r["side"] == side}
            left = of["feed"] - of["no_account"] - of["unknown_account"] + of["repeated_account"]
            if left != of["mart"]:
                raise CheckFailed(f"{side}: {value} of the feed lead to {left}, the mart's sources to {of['mart']}")
        if of["mart"] != held[side]:
            raise CheckFailed(f"{side}: the stored mart holds {held[side]}, its sources {of['mart']}")
    return rows


def mart_money_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the mart, and account for every unit of money between the feed and the stored mart."""
    accounts, operations = read_table(spark, tables_dir, "bank_accounts"), read_table(spark, tables_dir, "bank_operations")
    mart = publish_table(account_flows(accounts, operations), MART_TABLE)
    bridge = money_bridge(accounts, operations)
    return spark.createDataFrame(check_bridge(bridge, mart), bridge.schema)


MONEY_BRIDGE_SQL = """
WITH legs AS (
    SELECT 'income' AS side, account_num_recipient AS num, operation_sum FROM bank_operations
    UNION ALL SELECT 'outcome', account_num, operation_sum FROM bank_operations
), counted AS (
    SELECT side, num, operation_sum, (SELECT COUNT(*) FROM bank_accounts a WHERE a.account_num = num) AS held FROM legs
), items AS (
    SELECT side, 'feed' AS item, 1 AS often, operation_sum FROM counted
    UNION ALL SELECT side, 'no_account', 1, operation_sum FROM counted WHERE num IS NULL
    UNION ALL SELECT side, 'unknown_account', 1, operation_sum FROM counted WHERE num IS NOT NULL AND held = 0
    UNION ALL SELECT side, 'repeated_account', held - 1, operation_sum FROM counted WHERE held > 1
    UNION ALL SELECT side, 'mart', held, operation_sum FROM counted
)
SELECT s.side, i.item, CAST(COALESCE(SUM(often), 0) AS BIGINT) AS transfers, CAST(COALESCE(SUM(often * operation_sum), 0) AS BIGINT) AS amount
FROM (VALUES ('income'), ('outcome')) s(side)
CROSS JOIN (VALUES ('feed'), ('no_account'), ('unknown_account'), ('repeated_account'), ('mart')) i(item)
LEFT JOIN items ON items.side = s.side AND items.item = i.item
GROUP BY s.side, i.item
"""
