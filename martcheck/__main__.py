"""Command line for the two jobs a data team schedules: building the mart and running suites.

Run it with ``spark-submit`` (or ``python -m martcheck`` where pyspark is installed); the session
takes its cluster settings from the submit command, including ``spark.checkpoint.dir``.

    python -m martcheck mart  --tables /data/bank [--out /data/marts/dm_sum_operations [--delimited]]
    python -m martcheck suite --tables /data/bank --checks /repo/mart-checks 
        [--mart /data/marts/dm_sum_operations | --rebuild] [--results /data/check_results]

``suite`` exits with status 1 when any check did not pass (or none was found), after printing
one summary line per suite; ``--results`` also appends every verdict to a stored table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from martcheck.plans.checks import CheckFailed
from martcheck.plans.mart import account_flows, publish_mart
from martcheck.plans.suite import prepare_catalog, raise_if_failed, run_suite, summarize
from martcheck.sources.check_files import read_check_folder
from martcheck.sources.published import publish_table
from martcheck.sources.sinks import write_delimited
from martcheck.tables import MART_TABLE, read_table, register_tables


def build_mart(spark: SparkSession, tables: str, out: str | None = None, delimited: bool = False) -> None:
    """Build the mart from ``<tables>/bank_accounts`` and ``bank_operations`` and publish it as the catalog's table
    ``dm_sum_operations``, or store it at ``out`` (Parquet, or ``;``-separated text with ``delimited``),
    replacing earlier output."""
    mart = account_flows(read_table(spark, tables, "bank_accounts"), read_table(spark, tables, "bank_operations"))
    if not out:
        publish_table(mart, MART_TABLE)
    elif delimited:
        write_delimited(mart, out, mode="overwrite")
    else:
        publish_mart(spark, mart, out)


def run_suites(spark: SparkSession, tables: str, checks: str, results: str | None = None,
               mart: str | None = None, rebuild: bool = False) -> bool:
    """Run every suite found below ``checks`` against the bank tables and the published mart: the
    catalog's table, or the Parquet folder ``mart``. With ``rebuild``, the mart is built anew instead.
    Prints one line per suite and the reason of each check that did not pass; with ``results``,
    appends the verdicts there. True when all checks passed."""
    if rebuild:
        prepare_catalog(spark, tables)
    else:
        register_tables(spark, tables)
        if mart:
            spark.read.parquet(mart).createOrReplaceTempView(MART_TABLE)
    files = read_check_folder(spark, checks)
    verdicts = run_suite(spark, files)  # evaluated already: one row per check
    if results:
        verdicts.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(results)
    summary = summarize(verdicts, files)
    for row in summary.orderBy("suite").collect():  # one row per suite folder
        print(f"{row['suite']}: {row['passed']}/{row['checks']} passed"
              + (f"; not passed: {', '.join(row['not_passed'])}" if row["not_passed"] else ""))
    for row in verdicts.where("status <> 'PASS'").orderBy("suite", "name").collect():
        print(f"{row['suite']}/{row['name']}: {row['status']} {row['code']}: {row['reason']}")
    try:
        raise_if_failed(summary)
    except CheckFailed as exc:
        print(exc, file=sys.stderr)
        return False
    return True


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martcheck")
    commands = parser.add_subparsers(dest="command", required=True)
    mart = commands.add_parser("mart", help="build and store the account flow mart")
    mart.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    mart.add_argument("--out", help="folder to store the mart in (default: the catalog's table)")
    mart.add_argument("--delimited", action="store_true", help="store ;-separated text instead of Parquet")
    suite = commands.add_parser("suite", help="run every check suite below a folder")
    suite.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    suite.add_argument("--checks", required=True, help="folder holding checks/<suite>/test_* files")
    suite.add_argument("--mart", help="Parquet folder of the published mart (default: the catalog's table)")
    suite.add_argument("--rebuild", action="store_true", help="build the mart from the tables and check that")
    suite.add_argument("--results", help="table to append the verdicts to")
    args = parser.parse_args(argv)

    if args.command == "mart" and args.delimited and not args.out:
        parser.error("--delimited needs --out")
    session = spark or SparkSession.builder.appName(f"martcheck-{args.command}").getOrCreate()
    if args.command == "mart":
        build_mart(session, args.tables, args.out, args.delimited)
        return 0
    return 0 if run_suites(session, args.tables, args.checks, args.results, args.mart, args.rebuild) else 1


if __name__ == "__main__":
    sys.exit(main())
