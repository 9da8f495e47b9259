"""A stored history of suite runs: verdict rows appended per run, and per check when it began
failing.

Each run's results are appended to a Parquet table with the run's time, so the history is a
table any later job can read. :func:`check_history` condenses it per check with grouped
aggregates and one join on the check's name: the group of one check holds one row per run, and
no window ever gathers a whole check's history into one ordered task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.operators.verdict import PASS
from martcheck.plans.suite import prepare_catalog, run_suite
from martcheck.tables import new_work_dir, read_table

CHECK_KEYS = ["suite", "name"]


def append_history(results: DataFrame, history_path: str, run_at: dt.datetime) -> None:
    """Append one run's results (``suite, name, kind, status, code, ...``) to the history at
    ``history_path``, stamped with ``run_at``."""
    (results.select("suite", "name", "kind", "status", "code", F.lit(run_at).cast("timestamp").alias("run_at"))
     .write.mode("append").parquet(history_path))


def check_history(history: DataFrame) -> DataFrame:
    """One row per check ever run: how many runs and passes it has, the status and code of its
    latest run, when it last passed, and ``failing_since`` -- the first run of its current
    streak of runs that did not pass (NULL while it passes)."""
    passed = F.col("status") == PASS
    per_check = history.groupBy(*CHECK_KEYS).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(passed).alias("passed_runs"),
        F.max("run_at").alias("last_run_at"),
        F.max_by(F.struct("status", "code"), "run_at").alias("last"),
        F.max(F.when(passed, F.col("run_at"))).alias("last_passed_at"))
    streak = (history.where(~passed).join(per_check.select(*CHECK_KEYS, "last_passed_at"), CHECK_KEYS)
              .where(F.col("last_passed_at").isNull() | (F.col("run_at") > F.col("last_passed_at")))
              .groupBy(*CHECK_KEYS).agg(F.min("run_at").alias("failing_since")))
    return per_check.join(streak, CHECK_KEYS, "left").select(
        *CHECK_KEYS, "runs", "passed_runs", "last_run_at",
        F.col("last.status").alias("last_status"), F.col("last.code").alias("last_code"),
        "last_passed_at",
        F.when(F.col("last.status") != PASS, F.col("failing_since")).alias("failing_since"))


def suite_results_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stored suite twice -- over the transfers loaded before the day of the latest
    load ("yesterday"), then over all of them ("today") -- append both runs to a new history
    table under the shared folder, and condense it per check."""
    files = read_table(spark, tables_dir, "check_files")
    operations = read_table(spark, tables_dir, "bank_operations")
    limits = operations.agg(F.date_trunc("day", F.max("loaded_at")).alias("cutoff"),
                            F.max("loaded_at").alias("latest")).first()  # two scalars
    history_path = new_work_dir(spark, "suite-history")
    runs = []
    if limits["cutoff"] is not None:
        runs.append((limits["cutoff"], operations.where(F.col("loaded_at") < F.lit(limits["cutoff"]))))
    runs.append((limits["latest"] or dt.datetime(1970, 1, 1), operations))
    for run_at, ops in runs:
        prepare_catalog(spark, tables_dir, ops)
        append_history(run_suite(spark, files), history_path, run_at)
    return check_history(spark.read.parquet(history_path))
