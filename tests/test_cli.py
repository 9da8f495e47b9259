"""The command line: building the mart and running suites from a folder over the stored tables."""

from __future__ import annotations

from martcheck.__main__ import main
from martcheck.plans.mart import account_flows
from martcheck.sources.sinks import read_delimited
from martcheck.tables import read_table


def test_mart_command_stores_the_mart(spark, tables_dir, tmp_path):
    expected = account_flows(read_table(spark, tables_dir, "bank_accounts"), read_table(spark, tables_dir, "bank_operations"))
    assert main(["mart", "--tables", tables_dir, "--out", str(tmp_path / "mart")], spark) == 0
    stored = spark.read.parquet(str(tmp_path / "mart"))
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    assert main(["mart", "--tables", tables_dir, "--out", str(tmp_path / "text"), "--delimited"], spark) == 0
    text = read_delimited(spark, str(tmp_path / "text"), expected.schema)
    assert text.exceptAll(expected).count() == 0 and expected.exceptAll(text).count() == 0


def test_suite_command_exit_status_and_results(spark, tables_dir, tmp_path, capsys):
    good = tmp_path / "repo" / "checks" / "good"
    good.mkdir(parents=True)
    (good / "test_1_source_counts.sql").write_text("SELECT COUNT(*) FROM dm_sum_operations")
    (good / "test_1_target_counts.sql").write_text(
        "SELECT COUNT(*) FROM (SELECT DISTINCT id, account_num, client_type FROM bank_accounts)")
    results = str(tmp_path / "results")
    assert main(["suite", "--tables", tables_dir, "--checks", str(tmp_path / "repo"), "--rebuild",
                 "--results", results], spark) == 0
    assert "checks/good: 1/1 passed" in capsys.readouterr().out

    bad = tmp_path / "repo" / "checks" / "bad"
    bad.mkdir()
    (bad / "test_1_source_counts.sql").write_text("SELECT COUNT(*) FROM bank_accounts")
    (bad / "test_1_target_counts.sql").write_text("SELECT -1")
    assert main(["suite", "--tables", tables_dir, "--checks", str(tmp_path / "repo"), "--rebuild",
                 "--results", results], spark) == 1
    assert "checks/bad/test_1_counts" in capsys.readouterr().err
    stored = spark.read.parquet(results)
    assert stored.count() == 3 and stored.select("run_at").distinct().count() == 2


def test_suite_command_checks_the_published_mart(spark, tables_dir, tmp_path, capsys):
    spark.catalog.dropTempView("dm_sum_operations")
    checks = tmp_path / "with space" / "checks" / "mart"
    checks.mkdir(parents=True)
    (checks / "test_1_source_counts.sql").write_text("SELECT COUNT(*) FROM dm_sum_operations")
    (checks / "test_1_target_counts.sql").write_text(
        "SELECT COUNT(*) FROM (SELECT DISTINCT id, account_num, client_type FROM bank_accounts)")
    main(["mart", "--tables", tables_dir, "--out", str(tmp_path / "mart")], spark)
    spark.read.parquet(str(tmp_path / "mart")).limit(5).write.parquet(str(tmp_path / "damaged"))
    args = ["suite", "--tables", tables_dir, "--checks", str(tmp_path / "with space"), "--mart"]
    assert main([*args, str(tmp_path / "mart")], spark) == 0
    assert main([*args, str(tmp_path / "damaged")], spark) == 1
    assert "checks/mart/test_1_counts: FAIL" in capsys.readouterr().out
