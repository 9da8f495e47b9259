"""The history of the mart: runs of equal totals, the mart of any day, and loads that are added again."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duck_connection, same_rows
from martcheck.plans import mart_history
from martcheck.plans.mart import account_flow_mart, account_flows
from martcheck.streaming.flows import OPERATIONS_SCHEMA


def _at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2021, 3, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture
def bank(spark):
    accounts = spark.createDataFrame([(1, 10, "Ф"), (2, 20, "Ю"), (2, 20, "Ю"), (3, 30, "Ф"), (4, None, None)],
                                     "id bigint, account_num bigint, client_type string")
    operations = spark.createDataFrame([
        (1, 10, 20, 100, None, _at(1, 23)),
        (2, 10, 20, 50, None, _at(2, 0)),
        (3, 10, 20, -50, None, _at(2, 23)),      # cancels the transfer before it within the day
        (4, 20, 20, 7, None, _at(4)),
        (5, None, 10, 5, None, _at(5)),
        (6, 99, 10, None, None, _at(6)),         # no amount: no change
        (7, None, 10, -5, None, _at(7)),         # back to an earlier value: a new run
    ], OPERATIONS_SCHEMA)
    return accounts, operations


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_runs_of_equal_totals_and_the_mart_of_each_day(spark, bank):
    accounts, operations = bank
    mart_history.start_history(spark)
    for day in (3, 6, 6, 5, 7, 7, 3):            # loads of several days, some added again, one already covered
        mart_history.add_load(operations, dt.date(2021, 3, day))
    assert mart_history.stored_loads(spark) == [dt.date(2021, 3, d) for d in (3, 6, 7)]
    history = mart_history.history_rows(accounts)
    d = lambda day: dt.date(2021, 3, day)
    assert _rows(history) == sorted([
        (1, 10, "Ф", 0, 0, None, dt.date(2021, 2, 28)), (1, 10, "Ф", 0, 100, d(1), d(4)), (1, 10, "Ф", 5, 100, d(5), d(6)),
        (1, 10, "Ф", 0, 100, d(7), None),
        (2, 20, "Ю", 0, 0, None, dt.date(2021, 2, 28)), (2, 20, "Ю", 200, 0, d(1), d(3)), (2, 20, "Ю", 214, 14, d(4), None),
        (3, 30, "Ф", 0, 0, None, None), (4, None, None, 0, 0, None, None)], key=str)
    for day in range(1, 8):
        then = account_flows(accounts, operations.where(operations["loaded_at"] < _at(day, 0) + dt.timedelta(days=1)))
        assert _rows(mart_history.mart_at(accounts, d(day))) == _rows(then)
        runs = history.where(f"coalesce(valid_from <= DATE'{d(day)}', true) AND coalesce(valid_to >= DATE'{d(day)}', true)")
        assert _rows(runs.select(then.columns)) == _rows(then)


def test_history_of_the_stored_bank(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        history = mart_history.mart_history(spark, folder)
        same_rows(history, duck_connection(folder), mart_history.MART_HISTORY_SQL)
        now = account_flow_mart(spark, folder)
        assert _rows(history.where("valid_to IS NULL").select(now.columns)) == _rows(now)
