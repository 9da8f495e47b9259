"""Finding the blind spots of check suites: damage the mart on purpose and see which checks notice.

The suites run once with the sound mart. Then, for each fault, the checks that passed and read the mart run again in a
session of their own, where a damaged copy stands in for it. The published mart is never touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.operators.verdict import PASS
from martcheck.plans.mart import account_flows, publish_mart
from martcheck.plans.suite import COMMAND_WORDS, run_suite
from martcheck.sources.check_files import suite_folders, suite_manifest
from martcheck.tables import MART_TABLE, new_work_dir, read_table, register_tables


def _with_totals(mart: DataFrame, income: str, outcome: str) -> DataFrame:
    new = {"income": F.expr(income).alias("income"), "outcome": F.expr(outcome).alias("outcome")}
    return mart.select(*[new.get(c, F.col(c)) for c in mart.columns])


#: Typical faults of a mart build.
FAULTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "idle_lost": lambda mart: mart.where("NOT (income = 0 AND outcome = 0)"),
    "null_totals": lambda mart: _with_totals(mart, "nullif(income, 0)", "nullif(outcome, 0)"),
    "swapped": lambda mart: _with_totals(mart, "outcome", "income"),
    "repeated": lambda mart: mart.unionByName(mart),
    "column_lost": lambda mart: mart.drop("outcome"),
}

#: A statement that changes the catalog or the session, after any comments.
_COMMAND = rf"(?is)\A\x{{FEFF}}?(?:\s|--[^\n]*\n|/\*.*?\*/)*+(?:{'|'.join(COMMAND_WORDS)})\b"


def _files_to_repeat(check_files: DataFrame, results: DataFrame) -> DataFrame:
    """The files of passed checks that read the mart, and all files of suites that run commands, which need their order."""
    texts = check_files.select("path", F.lower("content").contains(MART_TABLE).alias("reads"),
                               F.col("content").rlike(_COMMAND).alias("command"))
    sides = suite_manifest(check_files).join(results.where(F.col("status") == PASS).select("suite", "name", F.lit(True).alias("passed")),
                                             ["suite", "name"], "left")
    sides = sides.select("suite", "name", "passed", F.explode(F.array("source_path", "target_path")).alias("path")).join(texts, "path")
    commands = sides.groupBy("suite").agg(F.max("command").alias("commands"))
    wanted = sides.groupBy("suite", "name").agg(F.max("reads").alias("reads"), F.max("passed").alias("passed")).join(
        commands, "suite").where("commands OR (reads AND passed)").select("suite", "name")
    paths = sides.join(wanted, ["suite", "name"], "left_semi").select("path").distinct()
    return check_files.join(paths, "path", "left_semi")


def damage_trial(spark: SparkSession, tables_dir: str, check_files: DataFrame) -> DataFrame:
    """``suite, fault, noticed_by``: for every suite and fault, the sorted names of the checks that pass with the sound mart
    and not with the damaged one."""
    session = spark.newSession()
    check_files.write.parquet(path := new_work_dir(spark, "check-files"))
    check_files = session.read.parquet(path)
    register_tables(session, tables_dir)
    sound = publish_mart(session, account_flows(session.table("bank_accounts"), session.table("bank_operations")),
                         new_work_dir(spark, "sound-mart"))
    run_suite(session, check_files).write.parquet(path := new_work_dir(spark, "sound-results"))
    results = session.read.parquet(path)
    _files_to_repeat(check_files, results).write.parquet(path := new_work_dir(spark, "check-files"))
    repeated = session.read.parquet(path)
    found = new_work_dir(spark, "damage-results")
    for fault, damaged in FAULTS.items():
        damaged(sound).createOrReplaceTempView(MART_TABLE)
        run_suite(session, repeated).withColumn("fault", F.lit(fault)).write.mode("append").parquet(found)
    noticed = session.read.parquet(found).where(F.col("status") != PASS).join(
        results.where(F.col("status") == PASS).select("suite", "name"), ["suite", "name"], "left_semi").groupBy("suite", "fault").agg(
        F.sort_array(F.collect_list("name")).alias("noticed_by"))
    every = suite_folders(check_files).select("suite", F.explode(F.array(*map(F.lit, FAULTS))).alias("fault"))
    every.join(noticed, ["suite", "fault"], "left").select(
        "suite", "fault", F.coalesce("noticed_by", F.array().cast("array<string>")).alias("noticed_by")).write.parquet(
        path := new_work_dir(spark, "damage-trial"))
    return spark.read.parquet(path)


def suite_damage_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Try all stored check suites with a damaged mart."""
    return damage_trial(spark, tables_dir, read_table(spark, tables_dir, "check_files"))
