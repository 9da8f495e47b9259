"""Reconciliation checks over the bank tables and the mart.

Each job states one question about the data as a check: do two counts agree, do two queries
return the same rows, does a table match its schema contract, does a query return the expected
constants. The answer is the one-row verdict of :mod:`martcheck.operators.compare`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.operators import VERDICT_COLUMNS, check_constants, check_counts, check_rows, check_schema, diff_rows
from martcheck.operators.verdict import PASS
from martcheck.plans.mart import ACCOUNT_FLOWS_CTE, MART_PROTOTYPE_SQL, account_flows, publish_mart
from martcheck.sources.catalog import describe
from martcheck.tables import MART_TABLE, new_work_dir, read_table, register_tables

VALID_CLIENT_TYPES = ("Ф", "Ю")
FORBIDDEN_CLIENT_TYPE = "Л"  # U+041B: a type code the mart must never hold


class CheckFailed(AssertionError):
    """Raised by a gate when a check did not pass."""


def _verdict(df: DataFrame) -> DataFrame:
    return df.select(*VERDICT_COLUMNS)


def _accounts(spark, tables_dir):
    return read_table(spark, tables_dir, "bank_accounts")


def _expected(spark: SparkSession, lines: list[list[str]]) -> DataFrame:
    """Expected rows given as field lists, numbered from 1 (a small parameter table)."""
    return spark.createDataFrame([(i + 1, fields) for i, fields in enumerate(lines)], "pos bigint, fields array<string>")


def check_counts_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the accounts against their count of distinct non-NULL account numbers."""
    accounts = _accounts(spark, tables_dir)
    source = accounts.agg(F.count(F.lit(1)))
    target = accounts.agg(F.count_distinct("account_num"))
    return _verdict(check_counts(source, target))


ACCOUNT_COUNTS_SQL = """
SELECT CASE WHEN s = t THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN s = t THEN NULL ELSE 'COUNT_MISMATCH' END AS code,
       s AS source_value, t AS target_value,
       CAST(NULL AS BIGINT) AS source_only, CAST(NULL AS BIGINT) AS target_only
FROM (SELECT COUNT(*) AS s, COUNT(DISTINCT account_num) AS t FROM bank_accounts)
"""


def check_counts_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count checks whose source does not yield one integer: each must be an ERROR.

    Target of every case: the row count of ``bank_users``. Sources: a single NULL, the average
    transfer amount (not an integer type), two columns in one row, and no rows at all.
    """
    users = read_table(spark, tables_dir, "bank_users")
    ops = read_table(spark, tables_dir, "bank_operations")
    target = users.agg(F.count(F.lit(1)))
    cases = {
        "null": users.agg(F.max(F.lit(None).cast("bigint"))),
        "fraction": ops.agg(F.avg("operation_sum")),
        "two_columns": users.agg(F.count(F.lit(1)), F.lit(1)),
        "no_rows": users.where(F.lit(False)).select(F.col("user_id")),
    }
    out = None
    for name, source in cases.items():
        v = check_counts(source, target).select(F.lit(name).alias("case_name"), *VERDICT_COLUMNS)
        out = v if out is None else out.unionByName(v)
    return out


INVALID_COUNT_SOURCES_SQL = """
SELECT c.case_name, 'ERROR' AS status, 'BAD_INPUT' AS code, CAST(NULL AS BIGINT) AS source_value,
       (SELECT COUNT(*) FROM bank_users) AS target_value,
       CAST(NULL AS BIGINT) AS source_only, CAST(NULL AS BIGINT) AS target_only
FROM (VALUES ('null'), ('fraction'), ('two_columns'), ('no_rows')) c(case_name)
"""


def check_rows_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account keys against the keys of rows with a clean client type, as sets."""
    accounts = _accounts(spark, tables_dir)
    source = accounts.select("account_num", "id")
    target = accounts.where(F.col("client_type").isin(*VALID_CLIENT_TYPES)).select("account_num", "id")
    return _verdict(check_rows(source, target, "set"))


_SET_VERDICT = """
SELECT CASE WHEN so = 0 AND t_o = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN so = 0 AND t_o = 0 THEN NULL ELSE 'ROW_MISMATCH' END AS code,
       sv AS source_value, tv AS target_value, so AS source_only, t_o AS target_only
FROM (
    SELECT (SELECT COUNT(*) FROM src) AS sv, (SELECT COUNT(*) FROM tgt) AS tv,
           (SELECT COUNT(*) FROM (SELECT * FROM src EXCEPT SELECT * FROM tgt)) AS so,
           (SELECT COUNT(*) FROM (SELECT * FROM tgt EXCEPT SELECT * FROM src)) AS t_o
)
"""

CLEAN_TYPE_KEYS_SQL = """
WITH src AS (SELECT account_num, id FROM bank_accounts),
     tgt AS (SELECT account_num, id FROM bank_accounts WHERE client_type IN ('Ф', 'Ю'))
""" + _SET_VERDICT


def check_rows_bag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account keys against their distinct versions, copy for copy."""
    accounts = _accounts(spark, tables_dir).select("account_num", "id")
    return _verdict(check_rows(accounts, accounts.distinct(), "bag"))


DISTINCT_KEYS_BAG_SQL = """
WITH src AS (SELECT account_num, id FROM bank_accounts),
     tgt AS (SELECT DISTINCT account_num, id FROM bank_accounts),
     s AS (SELECT account_num, id, COUNT(*) AS n FROM src GROUP BY ALL),
     t AS (SELECT account_num, id, COUNT(*) AS n FROM tgt GROUP BY ALL),
     j AS (SELECT COALESCE(s.n, 0) AS sn, COALESCE(t.n, 0) AS tn
           FROM s FULL JOIN t ON s.account_num IS NOT DISTINCT FROM t.account_num
                             AND s.id IS NOT DISTINCT FROM t.id)
SELECT CASE WHEN so = 0 AND t_o = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN so = 0 AND t_o = 0 THEN NULL ELSE 'ROW_MISMATCH' END AS code,
       sv AS source_value, tv AS target_value, so AS source_only, t_o AS target_only
FROM (SELECT CAST(SUM(sn) AS BIGINT) AS sv, CAST(SUM(tn) AS BIGINT) AS tv,
             CAST(SUM(GREATEST(sn - tn, 0)) AS BIGINT) AS so,
             CAST(SUM(GREATEST(tn - sn, 0)) AS BIGINT) AS t_o FROM j)
"""


def trim_spaces(col):
    """``col`` without leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(col)


def diff_client_type_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows that differ once spaces around the client type are removed."""
    accounts = _accounts(spark, tables_dir)
    source = accounts.select("account_num", "client_type")
    target = accounts.select("account_num", trim_spaces(F.col("client_type")).alias("client_type"))
    return diff_rows(source, target, "set")


SPACED_CLIENT_TYPES_SQL = """
WITH s AS (SELECT account_num AS col_1, client_type AS col_2, COUNT(*) AS n FROM bank_accounts GROUP BY ALL),
     t AS (SELECT account_num AS col_1, regexp_replace(client_type, '^ +| +$', '', 'g') AS col_2, COUNT(*) AS n
           FROM bank_accounts GROUP BY ALL)
SELECT COALESCE(s.col_1, t.col_1) AS col_1, COALESCE(s.col_2, t.col_2) AS col_2,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS source_count, CAST(COALESCE(t.n, 0) AS BIGINT) AS target_count
FROM s FULL JOIN t ON s.col_1 IS NOT DISTINCT FROM t.col_1 AND s.col_2 IS NOT DISTINCT FROM t.col_2
WHERE s.n IS NULL OR t.n IS NULL
"""


def income_by_type_from_sources(accounts: DataFrame, operations: DataFrame) -> DataFrame:
    """Per client type: the sum of transfers received by its account rows (types with at least
    one such transfer). Amounts are summed per recipient before the join."""
    received = operations.where(F.col("account_num_recipient").isNotNull()).groupBy(
        F.col("account_num_recipient").alias("account_num")).agg(F.sum("operation_sum").alias("s"))
    return accounts.select("account_num", "client_type").join(received, "account_num", "inner") \
        .groupBy("client_type").agg(F.sum("s").alias("total"))


def check_rows_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income per client type from the mart against the same total from the sources, as sets."""
    accounts, ops = _accounts(spark, tables_dir), read_table(spark, tables_dir, "bank_operations")
    source = account_flows(accounts, ops).groupBy("client_type").agg(F.sum("income").alias("total"))
    target = income_by_type_from_sources(accounts, ops)
    return _verdict(check_rows(source, target, "set"))


INCOME_BY_TYPE_SQL = ACCOUNT_FLOWS_CTE.rstrip() + """,
src AS (SELECT client_type, SUM(income) AS total FROM flows GROUP BY client_type),
tgt AS (SELECT a.client_type, SUM(o.operation_sum) AS total
        FROM bank_accounts a JOIN bank_operations o ON a.account_num = o.account_num_recipient
        GROUP BY a.client_type)
""" + _SET_VERDICT


def check_scalar_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregates of the mart against constants: no row with the forbidden type code, and no
    row with a NULL type. Each compares one value with the expected row ``0``, in order."""
    mart = account_flows(_accounts(spark, tables_dir), read_table(spark, tables_dir, "bank_operations"))
    cases = {
        "forbidden_code": F.col("client_type") == F.lit(FORBIDDEN_CLIENT_TYPE),
        "null_type": F.col("client_type").isNull(),
    }
    found = mart.agg(*[F.count_if(cond).alias(name) for name, cond in cases.items()]).first()  # one pass, one row
    expected, out = _expected(spark, [["0"]]), None
    for name in cases:
        actual = spark.createDataFrame([(found[name],)], "n bigint")
        verdict = check_constants(actual, expected, n_expected=1).select(
            F.lit(name).alias("case_name"), *VERDICT_COLUMNS, F.lit(found[name]).cast("bigint").alias("actual_value"))
        out = verdict if out is None else out.unionByName(verdict)
    return out


SCALAR_CONSTANTS_SQL = ACCOUNT_FLOWS_CTE + """
SELECT case_name, CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN v = 0 THEN NULL ELSE 'ROW_MISMATCH' END AS code,
       CAST(1 AS BIGINT) AS source_value, CAST(1 AS BIGINT) AS target_value,
       CAST(NULL AS BIGINT) AS source_only, CAST(NULL AS BIGINT) AS target_only, v AS actual_value
FROM (SELECT 'forbidden_code' AS case_name, COUNT(*) FILTER (WHERE client_type = 'Л') AS v FROM flows
      UNION ALL SELECT 'null_type', COUNT(*) FILTER (WHERE client_type IS NULL) FROM flows)
"""


def check_constants_unordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct raw client types against the two valid codes, ignoring order only."""
    actual = _accounts(spark, tables_dir).select("client_type").distinct()
    expected = _expected(spark, [[t] for t in VALID_CLIENT_TYPES])
    return _verdict(check_constants(actual, expected, ordered=False))


CLIENT_TYPES_UNORDERED_SQL = """
WITH a AS (SELECT client_type, COUNT(*) AS n FROM (SELECT DISTINCT client_type FROM bank_accounts) GROUP BY ALL),
     e AS (SELECT client_type, COUNT(*) AS n FROM (VALUES ('Ф'), ('Ю')) v(client_type) GROUP BY ALL),
     j AS (SELECT COALESCE(a.n, 0) AS an, COALESCE(e.n, 0) AS en
           FROM a FULL JOIN e ON a.client_type IS NOT DISTINCT FROM e.client_type)
SELECT CASE WHEN so = 0 AND t_o = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN so = 0 AND t_o = 0 THEN NULL ELSE 'ROW_MISMATCH' END AS code,
       sv AS source_value, tv AS target_value, so AS source_only, t_o AS target_only
FROM (SELECT CAST(SUM(an) AS BIGINT) AS sv, CAST(SUM(en) AS BIGINT) AS tv,
             CAST(SUM(GREATEST(an - en, 0)) AS BIGINT) AS so,
             CAST(SUM(GREATEST(en - an, 0)) AS BIGINT) AS t_o FROM j)
"""


def assert_passed(verdict: DataFrame, what: str = "check") -> list:
    """Collect a verdict table and raise :class:`CheckFailed` unless every row passed."""
    rows = verdict.collect()
    failed = [r for r in rows if r["status"] != PASS]
    if not rows or failed:
        raise CheckFailed(f"{what} did not pass: {failed or 'no verdict'}")
    return rows


def mart_prototype_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the mart, then reconcile it with a prototype recomputing it from the
    raw tables; raise :class:`CheckFailed` if they differ.

    The stored mart is written under the session's shared folder and registered as
    ``dm_sum_operations``; the prototype is SQL in the shape of the mart's definition.
    """
    register_tables(spark, tables_dir, ("bank_accounts", "bank_operations"))
    built = account_flows(spark.table("bank_accounts"), spark.table("bank_operations"))
    stored = publish_mart(spark, built, new_work_dir(spark, "mart") + "/" + MART_TABLE)
    verdict = _verdict(check_rows(spark.sql(MART_PROTOTYPE_SQL), stored, "set"))
    rows = assert_passed(verdict, "mart reconciliation")
    return spark.createDataFrame(rows, verdict.schema)


DISTINCT_TRIPLES_PASS_SQL = """
SELECT 'PASS' AS status, CAST(NULL AS VARCHAR) AS code, n AS source_value, n AS target_value,
       CAST(0 AS BIGINT) AS source_only, CAST(0 AS BIGINT) AS target_only
FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT id, account_num, client_type FROM bank_accounts))
"""

MART_CONTRACT = [
    ("id", "bigint"), ("account_num", "bigint"), ("income", "bigint"), ("outcome", "bigint"),
    ("client_type", "string"),
]


def contract_frame(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """A schema contract given in code, in the shape of parsed contract lines."""
    return spark.createDataFrame([(n, t, True) for n, t in pairs], "col_name string, data_type string, valid boolean")


def partitioned_mart_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the mart as a catalog table partitioned by client type and check its schema
    contract against the table's DESCRIBE listing (partition entries are not extra columns)."""
    mart = account_flows(_accounts(spark, tables_dir), read_table(spark, tables_dir, "bank_operations"))
    path = new_work_dir(spark, "partitioned-mart")
    name = "dm_sum_operations_by_type"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    mart.write.partitionBy("client_type").option("path", path).saveAsTable(name)
    actual = describe(spark, name)
    return _verdict(check_schema(contract_frame(spark, MART_CONTRACT), actual))


MART_CONTRACT_PASS_SQL = """
SELECT 'PASS' AS status, CAST(NULL AS VARCHAR) AS code, CAST(5 AS BIGINT) AS source_value,
       CAST(5 AS BIGINT) AS target_value, CAST(0 AS BIGINT) AS source_only, CAST(0 AS BIGINT) AS target_only
"""
