"""Delimited text files held as lines, read with fixed schemas.

The input is a table of lines ``(file_name, line_no, line)``; the rows of one ``file_name`` in
``line_no`` order form one file. This is how ``;``-separated exports arrive when they are landed
line by line, and it lets every file be parsed in parallel with built-in expressions only: no
line of a file ever needs another line, except that line 1 is the header.

Rules, applied per line:

* line 1 of every file is its header and is skipped; blank lines are skipped; every other line
  is a record, a header repeated inside the file included;
* a final carriage return is not data;
* fields split on ``;`` outside double quotes, and the quote characters are removed;
* fields bind by position: missing ones are NULL, extra ones are ignored;
* an empty field is NULL; a number field that is not an optional sign and digits within its
  type's range is NULL, without affecting the other fields; other text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The exported tables: folder prefix and fixed schema, in file column order.
USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("last_nm", T.StringType()),
    T.StructField("first_nm", T.StringType()),
    T.StructField("middle_nm", T.StringType()),
    T.StructField("birth_dt", T.StringType()),
])
ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_num", T.IntegerType()),
    T.StructField("account_balance", T.LongType()),
    T.StructField("open_dt", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("client_type", T.StringType()),
])
COMPANIES_SCHEMA = T.StructType([
    T.StructField("company_id", T.IntegerType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("birth_dt", T.StringType()),
])
OPERATIONS_SCHEMA = T.StructType([
    T.StructField("operation_id", T.IntegerType()),
    T.StructField("account_num", T.IntegerType()),
    T.StructField("account_num_recipient", T.IntegerType()),
    T.StructField("operation_sum", T.LongType()),
    T.StructField("operation_date", T.StringType()),
])
EXPORTS = {
    "Bank.Users/": USERS_SCHEMA,
    "Bank.Accounts/": ACCOUNTS_SCHEMA,
    "Bank.Companies/": COMPANIES_SCHEMA,
    "Bank.Operations/": OPERATIONS_SCHEMA,
}

# One field: quoted sections (which may hold ';'), other characters except ';', or a lone quote.
# Possessive repeats keep the matcher from recursing once per character of a long field.
_FIELD = r';((?:"[^"]*+"|[^;"]++|")*+)'
_NUMBER = r"\A[+-]?[0-9]+\z"
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def line_body(line: Column) -> Column:
    """The line without a final carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Fields of a line: split on ``;`` outside double quotes, quote characters removed."""
    tokens = F.regexp_extract_all(F.concat(F.lit(";"), line_body(line)), F.lit(_FIELD), 1)
    return F.transform(tokens, lambda t: F.regexp_replace(t, '"', ""))


def records(lines: DataFrame, folder: str) -> DataFrame:
    """The record lines of the files under ``folder``: ``file_name``, ``line_no``, ``fields``."""
    body = line_body(F.col("line"))
    return lines.where(
        F.col("file_name").startswith(folder) & (F.col("line_no") != 1) & (body != "")
    ).select("file_name", "line_no", split_fields(F.col("line")).alias("fields"))


def _typed_field(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """``raw`` text read as ``dtype``; and whether a non-empty number failed to read."""
    if isinstance(dtype, _NUMERIC):
        value = F.when(raw.rlike(_NUMBER), raw.try_cast(dtype))
        return value, (raw != "") & value.isNull()
    return F.when(raw != "", raw), F.lit(False)


def parse_text(lines: DataFrame, folder: str, names: list[str]) -> DataFrame:
    """Records of ``folder`` as text columns ``names`` by position (empty fields NULL)."""
    recs = records(lines, folder)
    cols = []
    for i, name in enumerate(names):
        raw = F.get(F.col("fields"), i)
        cols.append(F.when(raw != "", raw).alias(name))
    return recs.select("file_name", "line_no", *cols)


def scan_typed(lines: DataFrame, folder: str, schema: T.StructType) -> DataFrame:
    """Records of ``folder`` with the fixed ``schema``, identified by file and line number."""
    recs = records(lines, folder)
    cols = []
    for i, f in enumerate(schema.fields):
        value, _ = _typed_field(F.get(F.col("fields"), i), f.dataType)
        cols.append(value.cast(f.dataType).alias(f.name))
    return recs.select("file_name", "line_no", *cols)


def read_export(lines: DataFrame, folder: str) -> DataFrame:
    """One exported table as a typed DataFrame (the schema of ``EXPORTS[folder]``)."""
    schema = EXPORTS[folder]
    return scan_typed(lines, folder, schema).select(*schema.names)


def malformed_records(lines: DataFrame, exports: dict[str, T.StructType] = EXPORTS) -> DataFrame:
    """Records that do not fit their schema cleanly, kept apart from the parsed rows.

    One row per record with a field count other than its schema's (``field_count``), or else a
    non-empty numeric field that reads as NULL (``bad_number``). Empty fields alone are fine.
    """
    fields = F.size("fields")
    problem = None
    for folder, schema in exports.items():
        bad_number = F.lit(False)
        for i, f in enumerate(schema.fields):
            _, failed = _typed_field(F.get(F.col("fields"), i), f.dataType)
            bad_number = bad_number | F.coalesce(failed, F.lit(False))
        found = F.when(fields != len(schema.fields), F.lit("field_count")).when(bad_number, F.lit("bad_number"))
        in_folder = F.col("file_name").startswith(folder)
        problem = F.when(in_folder, found) if problem is None else problem.when(in_folder, found)
    # No folder's name begins another's, so one scan judges each record by its own schema.
    return records(lines, "").select("file_name", "line_no", fields.cast("int").alias("fields"), problem.alias("problem")).where(
        F.col("problem").isNotNull())
