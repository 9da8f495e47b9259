"""Suites against the published mart: what differs is named, and nothing passes without a comparison."""

from __future__ import annotations

import pytest

from martcheck.plans import delimited_jobs, samples, statements
from martcheck.plans.checks import CheckFailed
from martcheck.plans.mart import account_flows
from martcheck.streaming.flows import OPERATIONS_SCHEMA

MART = "id bigint, account_num bigint, income bigint, outcome bigint, client_type string"


def _files(spark, checks: dict[str, tuple[str, str | None]]):
    rows = []
    for name, (source, target) in checks.items():
        number, kind = name.split("_")
        rows.append((f"checks/s/test_{number}_source_{kind}.sql", source))
        if target is not None:
            rows.append((f"checks/s/test_{number}_target_{kind}.sql", target))
    return spark.createDataFrame(rows, "path string, content string")


def test_malformed_records_take_one_scan(spark, tables_dir):
    plan = delimited_jobs.csv_malformed_lines(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_a_generated_bank_keeps_what_is_there(spark, tmp_path):
    samples.generate_bank(spark, 20, str(tmp_path / "bank"))
    mart = samples.mart_from_folders(spark, str(tmp_path / "bank"), str(tmp_path / "mart"))
    total = mart.agg({"income": "sum", "outcome": "sum", "*": "count"}).first().asDict()
    assert total["count(1)"] == 40 and total["sum(income)"] == total["sum(outcome)"] > 0
    rows = sorted(mart.collect())
    with pytest.raises(FileExistsError, match="people"):
        samples.generate_bank(spark, 5, str(tmp_path / "bank"))
    assert sorted(samples.mart_from_folders(spark, str(tmp_path / "bank"), str(tmp_path / "mart")).collect()) == rows
    samples.generate_bank(spark.newSession(), 20, str(tmp_path / "again"))
    assert sorted(samples.mart_from_folders(spark, str(tmp_path / "again"), str(tmp_path / "other")).collect()) == rows


def test_statement_and_bridge_by_hand(spark):
    accounts = spark.createDataFrame([(1, 10, "Ф"), (2, 20, "Ю"), (2, 20, "Ю"), (3, None, "Ф")], "id bigint, account_num bigint, client_type string")
    operations = spark.createDataFrame([
        (1, 10, 20, 5, "03.02.2021", None), (2, 10, 10, 7, "01.01.2021", None), (3, 99, 10, 4, "x", None), (4, None, 20, None, "05.02.2021", None),
        (5, 20, None, -3, "09.02.2021", None)], OPERATIONS_SCHEMA)
    found = [(r["account_num"], r["month"] and r["month"].month, *tuple(r)[2:]) for r in statements.turnover_statement(accounts, operations).collect()]
    assert sorted(found, key=str) == [(10, 1, 4, 7, 7, 4), (10, 2, 4, 0, 5, -1), (10, None, 0, 4, 0, 4), (20, 2, 0, 5, -3, 8)]
    bridge = statements.money_bridge(accounts, operations)
    assert {tuple(r) for r in bridge.collect()} == {
        ("income", "feed", 5, 13), ("income", "no_account", 1, -3), ("income", "unknown_account", 0, 0), ("income", "repeated_account", 2, 5),
        ("income", "mart", 6, 21), ("outcome", "feed", 5, 13), ("outcome", "no_account", 1, 0), ("outcome", "unknown_account", 1, 4),
        ("outcome", "repeated_account", 1, -3), ("outcome", "mart", 4, 6)}
    mart = account_flows(accounts, operations)
    assert len(statements.check_bridge(bridge, mart)) == 10
    with pytest.raises(CheckFailed, match="income: the stored mart holds"):
        statements.check_bridge(bridge, mart.where("account_num = 10"))
    with pytest.raises(CheckFailed, match="outcome: transfers"):
        statements.check_bridge(bridge.selectExpr("side", "item", "transfers + int(side = 'outcome' and item = 'mart') as transfers", "amount"), mart)


def test_money_that_belongs_to_no_client_has_its_row(spark):
    users = spark.createDataFrame([(1, "A", "B", None), (4, "A", "B", None)], "user_id bigint, last_nm string, first_nm string, middle_nm string")
    companies = spark.createDataFrame([(1, "C")], "company_id bigint, company_name string")
    mart = spark.createDataFrame([(1, 10, 5, 6, "Ф"), (1, 12, 1, 1, "Ф"), (1, 11, 7, 8, " Ф"), (None, 13, 1, 0, "Ю"), (1, 14, 0, 9, None)], MART)
    assert {tuple(r) for r in statements.client_flows(users, companies, mart).collect()} == {
        ("Ф", 1, "A", "B", None, None, 2, 6, 7), ("Ф", 4, "A", "B", None, None, 0, 0, 0), ("Ю", 1, None, None, None, "C", 0, 0, 0),
        (None, None, None, None, None, None, 3, 8, 17)}
