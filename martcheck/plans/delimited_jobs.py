"""Jobs over the bank's ``;``-separated exports, held as lines in the ``csv_lines`` table.

Files sit in the folders ``Bank.Users/``, ``Bank.Accounts/``, ``Bank.Companies/`` and
``Bank.Operations/``. The jobs read them with fixed schemas (:mod:`martcheck.sources.delimited`),
keep malformed records apart, build the account flow mart from them, write it as delimited text
and prove that what was written reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martcheck.operators import VERDICT_COLUMNS, check_rows, check_schema
from martcheck.plans.checks import contract_frame
from martcheck.plans.mart import MART_TEXT_SCHEMA, account_flows
from martcheck.sources.catalog import describe
from martcheck.sources.delimited import (
    ACCOUNTS_SCHEMA,
    EXPORTS,
    OPERATIONS_SCHEMA,
    malformed_records,
    parse_text,
    read_export,
    scan_typed,
)
from martcheck.sources.published import publish_table
from martcheck.sources.sinks import read_delimited, write_delimited
from martcheck.tables import new_work_dir, read_table

# Folder of each export and the view name it is registered under.
EXPORT_VIEWS = {
    "Bank.Users/": "Users",
    "Bank.Accounts/": "Accounts",
    "Bank.Companies/": "Companies",
    "Bank.Operations/": "Operations",
}
# The published contract of the mart built from the exports (keys stay 32-bit there).
MART_TEXT_CONTRACT = [
    ("id", "int"), ("account_num", "int"), ("income", "bigint"), ("outcome", "bigint"), ("client_type", "string"),
]


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "csv_lines")


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account files read with their fixed schema, one row per record."""
    return scan_typed(_lines(spark, tables_dir), "Bank.Accounts/", ACCOUNTS_SCHEMA)


def csv_scan_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transfer files read with their fixed schema, one row per record."""
    return scan_typed(_lines(spark, tables_dir), "Bank.Operations/", OPERATIONS_SCHEMA)


def parse_delimited_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transfer files split into named text columns, one row per record."""
    return parse_text(_lines(spark, tables_dir), "Bank.Operations/", OPERATIONS_SCHEMA.names)


def csv_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all four exports that do not fit their schema cleanly."""
    return malformed_records(_lines(spark, tables_dir))


def register_exports(spark: SparkSession, lines: DataFrame) -> dict[str, DataFrame]:
    """Read the four exports with fixed schemas and register each as a view."""
    frames = {}
    for folder, view in EXPORT_VIEWS.items():
        frames[view] = read_export(lines, folder)
        frames[view].createOrReplaceTempView(view)
    return frames


def build_mart_from_exports(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Load the exports, build the mart, write it as delimited text at ``out_path`` replacing
    earlier output, and return the mart as read back from the written files."""
    frames = register_exports(spark, lines)
    mart = account_flows(frames["Accounts"], frames["Operations"])
    write_delimited(mart, out_path, mode="overwrite")
    return read_delimited(spark, out_path, MART_TEXT_SCHEMA)


def mart_build_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart built from the delimited exports, written and read back."""
    return build_mart_from_exports(spark, _lines(spark, tables_dir), new_work_dir(spark, "mart-text"))


def mart_csv_roundtrip_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart from the exports, write it, read it back with its schema and check that
    the two hold the same rows."""
    lines = _lines(spark, tables_dir)
    frames = register_exports(spark, lines)
    mart = account_flows(frames["Accounts"], frames["Operations"])
    path = new_work_dir(spark, "mart-text")
    write_delimited(mart, path, mode="overwrite")
    back = read_delimited(spark, path, MART_TEXT_SCHEMA)
    return check_rows(mart, back, "set").select(*VERDICT_COLUMNS)


def mart_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart built from the exports, stored as a table, against its published contract."""
    built = build_mart_from_exports(spark, _lines(spark, tables_dir), new_work_dir(spark, "mart-text"))
    publish_table(built, "dm_sum_operations_text")
    actual = describe(spark, "dm_sum_operations_text")
    return check_schema(contract_frame(spark, MART_TEXT_CONTRACT), actual).select(*VERDICT_COLUMNS)


__all__ = ["EXPORTS", "csv_scan_typed", "csv_scan_operations", "parse_delimited_lines", "csv_malformed_lines",
           "mart_build_from_csv", "mart_csv_roundtrip_reconcile", "mart_schema_check", "build_mart_from_exports",
           "register_exports"]


# --- DuckDB statements over csv_lines stating the same results -------------------------------------

_DUCK_FIELDS = (
    "list_transform(regexp_extract_all(';' || regexp_replace(line, '\\r$', ''), "
    "';((?:\"[^\"]*\"|[^;\"]|\")*)', 1), lambda x: replace(x, '\"', ''))"
)
_DUCK_TYPES = {"IntegerType": "INTEGER", "LongType": "BIGINT"}


def _duck_records(folder: str) -> str:
    return (f"SELECT file_name, line_no, {_DUCK_FIELDS} AS f FROM csv_lines "
            f"WHERE starts_with(file_name, '{folder}') AND line_no <> 1 "
            f"AND regexp_replace(line, '\\r$', '') <> ''")


def _duck_value(i: int, field) -> str:
    raw = f"f[{i + 1}]"
    kind = type(field.dataType).__name__
    if kind in _DUCK_TYPES:
        return f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN TRY_CAST({raw} AS {_DUCK_TYPES[kind]}) END"
    return f"NULLIF({raw}, '')"


def _duck_scan(folder: str, schema, keys: bool = True) -> str:
    cols = ", ".join(f"{_duck_value(i, f)} AS {f.name}" for i, f in enumerate(schema.fields))
    head = "file_name, line_no, " if keys else ""
    return f"SELECT {head}{cols} FROM ({_duck_records(folder)})"


ACCOUNT_FILES_SQL = _duck_scan("Bank.Accounts/", ACCOUNTS_SCHEMA)
OPERATION_FILES_SQL = _duck_scan("Bank.Operations/", OPERATIONS_SCHEMA)
OPERATION_FILES_TEXT_SQL = (
    "SELECT file_name, line_no, " + ", ".join(
        f"NULLIF(f[{i + 1}], '') AS {n}" for i, n in enumerate(OPERATIONS_SCHEMA.names))
    + f" FROM ({_duck_records('Bank.Operations/')})"
)


def _duck_malformed(folder: str, schema) -> str:
    bad = " OR ".join(
        f"(f[{i + 1}] <> '' AND ({_duck_value(i, f)}) IS NULL)"
        for i, f in enumerate(schema.fields) if type(f.dataType).__name__ in _DUCK_TYPES) or "FALSE"
    n = len(schema.fields)
    return (f"SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS fields, "
            f"CASE WHEN len(f) <> {n} THEN 'field_count' WHEN {bad} THEN 'bad_number' END AS problem "
            f"FROM ({_duck_records(folder)})")


MALFORMED_RECORDS_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(_duck_malformed(f, s) for f, s in EXPORTS.items())
    + ") WHERE problem IS NOT NULL"
)

MART_FROM_FILES_SQL = f"""
WITH held AS ({_duck_scan('Bank.Accounts/', ACCOUNTS_SCHEMA, keys=False)}),
     moved AS ({_duck_scan('Bank.Operations/', OPERATIONS_SCHEMA, keys=False)}),
     received AS (SELECT account_num_recipient AS num, SUM(operation_sum) AS total FROM moved GROUP BY ALL),
     sent AS (SELECT account_num AS num, SUM(operation_sum) AS total FROM moved GROUP BY ALL)
SELECT id, account_num, CAST(SUM(COALESCE(received.total, 0)) AS BIGINT) AS income,
       CAST(SUM(COALESCE(sent.total, 0)) AS BIGINT) AS outcome, client_type
FROM held LEFT JOIN received ON received.num = account_num LEFT JOIN sent ON sent.num = account_num
GROUP BY id, account_num, client_type
"""

MART_FROM_FILES_ROUNDTRIP_SQL = f"""
SELECT 'PASS' AS status, CAST(NULL AS VARCHAR) AS code, n AS source_value, n AS target_value,
       CAST(0 AS BIGINT) AS source_only, CAST(0 AS BIGINT) AS target_only
FROM (SELECT COUNT(*) AS n FROM ({MART_FROM_FILES_SQL}))
"""
