"""Loading dirty bank text files as clean tables.

What is unambiguous is repaired: white space around fields, words that stand for an empty field, spaces within numbers
and a fraction of ``,00``. A record that still doesn't fit is rejected with the first reason that applies, and goes to a
quarantine table with its original line, so that nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcheck.sources.delimited import EXPORTS, line_body, split_fields
from martcheck.sources.published import publish_table
from martcheck.tables import new_work_dir, read_table

#: Folder of each export and the table its clean records are stored in.
CLEAN_TABLES = {
    "Bank.Users/": "clean_users",
    "Bank.Accounts/": "clean_accounts",
    "Bank.Companies/": "clean_companies",
    "Bank.Operations/": "clean_operations",
}
QUARANTINE_TABLE = "rejected_records"

#: White space within a line: space, tab and the no-break space.
_SPACE = r"[ \t\x{A0}]"
_EMPTY_FIELDS = ["", "null", "NULL", "n/a"]


def _record_lines(lines: DataFrame) -> DataFrame:
    """The lines that hold records: neither blank ones nor headers, which may be repeated within their file."""
    bare = F.regexp_replace(line_body(F.col("line")), r"\A\x{FEFF}", "")
    known = lines.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), "line", bare.alias("bare"))
    headers = known.where("line_no = 1").select("file_name", "bare")
    # Joined by file and text, so the lines of a large file are spread over all tasks.
    return known.where((F.col("line_no") != 1) & ~F.col("bare").rlike(rf"\A{_SPACE}*+\z")).join(
        headers, ["file_name", "bare"], "left_anti").select("file_name", "line_no", "line")


def _repaired(raw: Column) -> Column:
    """``text``, the field without white space around it or NULL if it is empty, and ``number``, if it can be read as one."""
    text = F.regexp_replace(raw, rf"\A{_SPACE}++|{_SPACE}++\z", "")
    digits = F.regexp_replace(F.regexp_replace(text, _SPACE, ""), r",00\z", "")
    return F.struct(F.when(~text.isin(_EMPTY_FIELDS), text).alias("text"),
                    F.when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("bigint")).alias("number"))


def _typed_text(field: Column, dtype: T.DataType) -> Column:
    """The text of a repaired field, numbers in plain decimal and NULL if out of range."""
    return field["text"] if isinstance(dtype, T.StringType) else field["number"].try_cast(dtype).cast("string")


def clean_records(lines: DataFrame, exports: dict[str, T.StructType] = EXPORTS) -> DataFrame:
    """``file_name, line_no, line, folder, reason, values``: every record of ``lines(file_name, line_no, line)``, judged.

    ``reason`` is NULL for loaded records, or else the first that applies: ``field_count``, ``bad_number``, ``no_key`` (the
    first field is empty) and ``repeated`` (an earlier loaded record of the folder has the same first field).
    ``values`` holds the repaired fields of a loaded record. Files outside the folders of ``exports`` are left out.
    """
    spark, folder, problem, values = lines.sparkSession, None, None, None
    for name, schema in exports.items():
        here = F.col("file_name").startswith(name)
        row = F.array(*[_typed_text(F.get("fields", F.lit(i)), f.dataType) for i, f in enumerate(schema.fields)])
        # A field with a text is lost only if it should be a number and is none.
        bad_number = F.exists(F.arrays_zip(F.col("fields.text").alias("text"), row.alias("value")),
                              lambda x: x["text"].isNotNull() & x["value"].isNull())
        found = F.when(F.size("fields") != len(schema), "field_count").when(bad_number, "bad_number").when(
            F.get("fields.text", F.lit(0)).isNull(), "no_key")
        folder = F.when(here, name) if folder is None else folder.when(here, name)
        problem = F.when(here, found) if problem is None else problem.when(here, found)
        values = F.when(here, row) if values is None else values.when(here, row)
    split = _record_lines(lines).withColumn("fields", F.transform(split_fields(F.col("line")), _repaired))
    judged = split.select("file_name", "line_no", "line", folder.alias("folder"), problem.alias("problem"), values.alias("values"))
    # Stored, as it is read twice: for the first record of each key, and for all records.
    judged.where("folder IS NOT NULL").write.parquet(path := new_work_dir(spark, "judged-records"))
    judged = spark.read.parquet(path)
    place = F.struct("file_name", "line_no")
    firsts = judged.where("problem IS NULL").groupBy("folder", F.col("values")[0].alias("key")).agg(
        F.min(place).alias("first")).select("first.*", F.lit(True).alias("is_first"))
    # Joined by place and not by key, as one key may have very many records.
    reason = F.coalesce("problem", F.when(F.col("is_first").isNull(), "repeated"))
    return judged.join(firsts, ["file_name", "line_no"], "left").withColumn("reason", reason).select(
        "file_name", "line_no", "line", "folder", "reason", F.when(F.col("reason").isNull(), F.col("values")).alias("values"))


def load_clean_tables(lines: DataFrame) -> DataFrame:
    """Store the loaded records as four typed tables and the rejected ones as ``rejected_records``; return all of them."""
    spark = lines.sparkSession
    clean_records(lines).write.parquet(path := new_work_dir(spark, "clean-records"))
    found = spark.read.parquet(path)
    for folder, table in CLEAN_TABLES.items():
        columns = [F.col("values")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(EXPORTS[folder].fields)]
        publish_table(found.where((F.col("folder") == folder) & F.col("reason").isNull()).select(*columns), table)
    publish_table(found.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason"), QUARANTINE_TABLE)
    return found


def bank_files_clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all bank text files and tell for every record what became of it."""
    return load_clean_tables(read_table(spark, tables_dir, "csv_lines")).select("file_name", "line_no", "reason", "values")
