"""The history of suite runs needs the mart once for each run."""

from __future__ import annotations

from martcheck.plans import history
from martcheck.plans.mart import account_flows
from martcheck.tables import MART_TABLE, read_table


def test_mart_is_built_once_for_each_run(spark, tables_dir, monkeypatch):
    built, prepare = [], history.prepare_catalog
    monkeypatch.setattr(history, "prepare_catalog", lambda *args: built.append(prepare(*args)))
    monkeypatch.setattr(history, "run_suite", lambda session, files: session.createDataFrame(
        [("checks/one", "test_1_counts", "counts", "PASS", None)], "suite string, name string, kind string, status string, code string"))
    rows = history.suite_results_history(spark, tables_dir).collect()
    assert [(r["runs"], r["passed_runs"]) for r in rows] == [(2, 2)]
    assert len(built) == 2
    # What is left in the catalog is the mart of all transfers.
    mart = account_flows(read_table(spark, tables_dir, "bank_accounts"), read_table(spark, tables_dir, "bank_operations"))
    assert spark.table(MART_TABLE).exceptAll(mart).isEmpty()
