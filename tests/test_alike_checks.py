"""Checks that differ only in the numbers they look for are evaluated together, with the verdicts each has on its own."""

from __future__ import annotations

import threading

import pytest
from martcheck.plans.alike import LEAST_ALIKE, lookup_of, shape_of

N = LEAST_ALIKE + 4


def _check_files(i: int) -> list[tuple[str, str]]:
    """Made-up checks that pass, fail, find nothing or find too many rows, depending on ``i``."""
    at = f"checks/alike/test_{i}"
    return [
        (f"{at}_source_counts.sql", f"select count(*) from alike_t where k = {i}"),
        (f"{at}_target_counts.sql", f"select count(*) from alike_t where k = {i + i % 3}"),
        (f"{at}_source_arrays.sql", f"select k, v from alike_t where v <> 'and k = 1' and k between {i} and {i + 2}"),
        (f"{at}_target_arrays.sql", f"select k, v from alike_t where k between {i} and {i + 1 + i % 2}\n"),
        (f"{at}_source_constants.sql", f"select v, k from alike_t where k = {i} order by v"),
        (f"{at}_target_constants.sql", f"{'null' if i % 5 == 0 else 'v'};{i}"),
    ]


@pytest.fixture
def files(spark):
    # Made-up rows: 3 and 4 are there twice, 7 has no value, and from 15 on there are none.
    rows = [(i, None if i == 7 else "v") for i in [*range(15), 3, 4]]
    spark.createDataFrame(rows, "k int, v string").createOrReplaceTempView("alike_t")
    return spark.createDataFrame([f for i in range(N) for f in _check_files(i)], "path string, content string")


def test_lookups_are_recognised_whole():
    lookup, numbers = lookup_of("select a, t.b from t where a in (5, 6) and c = 'x' and b = 7 order by a")
    assert (lookup.fixed, lookup.equal, lookup.least, numbers) == (("c = 'x'",), ("a", "b"), None, [[5, 6], [7]])
    for sql in ("select a from t where a >= 5 order by a", "select a from t where a = 5 or b = 6 order by a",
                "select distinct a from t where a = 5 order by a", "select a from t where a = 5 order by 1",
                "select a from t where a = 5 order by a desc", "select count(*) from t where a = 5 order by a"):
        assert lookup_of(sql) is None


def test_only_numbers_of_conditions_are_taken():
    assert shape_of("select 1 from t where a = 5 and b between 6 and 7 order by 1") == (
        "select 1 from t where a = numbers_sought.n1 and b between numbers_sought.n2 and numbers_sought.n3 order by 1", ["5", "6", "7"])
    for sql in ("select a from t where a >= 5", "select a from t where b = ' where a = 5 and'", "select a from t where a = 5 + b",
                "select a from t where a = 5.5", "select a from t -- where a = 5", "select a from t limit 3"):
        assert shape_of(sql) == (sql, [])
