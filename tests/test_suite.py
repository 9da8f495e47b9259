"""Check suites on check files each test builds: discovery, verdicts, commands run in order,
the per-suite summary and the gate that raises."""

from __future__ import annotations

import pytest

FILES = [
    # a suite whose checks all pass
    ("checks/good/test_1_source_counts.sql", "SELECT COUNT(*) FROM suite_t"),
    ("checks/good/test_1_target_counts.sql", "﻿SELECT 3"),
    ("checks/good/test_2_source_arrays.sql", "SELECT a, b FROM suite_t"),
    ("checks/good/test_2_target_arrays.sql", "SELECT * FROM VALUES (3, NULL), (1, 'x'), (2, 'y') AS v(a, b)"),
    ("checks/good/test_3_source_ddl.sql", "a;int\r\n b ; string ;\n\n"),
    ("checks/good/test_3_target_ddl.sql", "DESCRIBE suite_t"),
    ("checks/good/test_4_source_constants.sql", "SELECT a, b FROM suite_t ORDER BY a"),
    ("checks/good/test_4_target_constants.sql", "1;x\n2;y\n3;null\n"),
    ("checks/good/nested/test_9_source_counts.sql", "SELECT 1"),  # in a sub-folder: ignored
    # a suite with a failing check, an erroring check and a check without its target file
    ("checks/bad/test_1_source_counts.sql", "SELECT COUNT(*) FROM suite_t"),
    ("checks/bad/test_1_target_counts.sql", "SELECT 4"),
    ("checks/bad/test_2_source_arrays.sql", "SELECT * FROM no_such_table"),
    ("checks/bad/test_2_target_arrays.sql", "SELECT 1"),
    ("checks/bad/test_3_source_counts.sql", "SELECT 1"),
    # a suite whose first check creates the view the second one reads
    ("checks/cmd/test_1_source_setup.sql", "CREATE OR REPLACE TEMP VIEW suite_v AS SELECT 7 AS a"),
    ("checks/cmd/test_1_target_setup.sql", "-- nothing to undo\nDROP VIEW IF EXISTS suite_unused"),
    ("checks/cmd/test_2_source_arrays.sql", "SELECT a FROM suite_v"),
    ("checks/cmd/test_2_target_arrays.sql", "SELECT 7"),
    # a suite folder without checks
    ("checks/empty/notes.txt", "nothing here"),
]


@pytest.fixture(scope="module")
def files(spark):
    spark.sql("DROP VIEW IF EXISTS suite_v")
    spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "a int, b string").createOrReplaceTempView("suite_t")
    return spark.createDataFrame(FILES, "path string, content string")


def test_history_marks_when_a_check_began_failing(spark, tmp_path):
    from datetime import datetime

    from martcheck.plans.history import append_history, check_history

    path = str(tmp_path / "history")
    runs = [
        (datetime(2024, 1, 1), [("s", "a", "PASS"), ("s", "b", "PASS"), ("s", "c", "FAIL")]),
        (datetime(2024, 1, 2), [("s", "a", "FAIL"), ("s", "b", "PASS"), ("s", "c", "FAIL")]),
        (datetime(2024, 1, 3), [("s", "a", "ERROR"), ("s", "b", "FAIL"), ("s", "c", "PASS")]),
    ]
    for run_at, rows in runs:
        results = spark.createDataFrame([(s, n, "counts", st, None if st == "PASS" else "X") for s, n, st in rows],
                                        "suite string, name string, kind string, status string, code string")
        append_history(results, path, run_at)
    got = {r["name"]: (r["runs"], r["passed_runs"], r["last_status"], r["failing_since"])
           for r in check_history(spark.read.parquet(path)).collect()}
    assert got == {
        "a": (3, 1, "ERROR", datetime(2024, 1, 2)),
        "b": (3, 2, "FAIL", datetime(2024, 1, 3)),
        "c": (3, 1, "PASS", None),
    }


ALIKE = [
    ("checks/a/test_1_source_constants.sql", "SELECT a FROM suite_t ORDER BY a"),
    ("checks/a/test_1_target_constants.sql", "1\n2\n3"),
    ("checks/b/test_1_source_constants.sql", "﻿SELECT a FROM suite_t ORDER BY a\n"),
    ("checks/b/test_1_target_constants.sql", "1\n2\n3\n"),
]
