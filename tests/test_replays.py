"""Replayed transfers and the mart: each day's valid delivery, the corrected mart, and what replays changed."""

from __future__ import annotations

import datetime as dt

import pytest

from martcheck.plans import replays
from martcheck.plans.checks import CheckFailed
from martcheck.plans.mart import account_flows
from martcheck.sources.published import publish_table, published_table, published_version
from martcheck.streaming.flows import OPERATIONS_SCHEMA
from martcheck.tables import MART_TABLE

T0, T1 = dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1)


@pytest.fixture
def bank(spark):
    accounts = spark.createDataFrame([(1, 10, "Ф"), (2, 20, "Ю"), (2, 20, "Ю"), (3, None, "Ф")],
                                     "id bigint, account_num bigint, client_type string")
    first = spark.createDataFrame([
        (1, 10, 20, 100, "01.03.2021", T0),   # before all replays
        (2, 10, 20, 200, "10.03.2021", T0),   # sent again unchanged
        (3, 20, 10, 300, "11.03.2021", T0),   # withdrawn by the first replay
        (4, 20, 10, 400, "20.03.2021", T0),   # changed by the second
        (5, 10, 20, 500, "31.02.2021", T0),   # no real day: stays
        (6, 10, 20, 600, "21.03.2021", T0),   # in the first replay, withdrawn by the second
    ], OPERATIONS_SCHEMA)
    sent_again = spark.createDataFrame([
        (2, 10, 20, 200, "10.03.2021", T1, "10.03.2021"),
        (4, 20, 10, 1, "20.03.2021", T1, "10.03.2021"),       # the second replay covers this day
        (6, 10, 20, 600, "21.03.2021", T1, "10.03.2021"),
        (5, 10, 20, 9999, "31.02.2021", T1, "10.03.2021"),    # no real day: never from a replay
        (8, 10, 20, 7, "09.03.2021", T1, "10.03.2021"),       # before its own replay
        (4, 20, 10, 444, "20.03.2021", T1, "20.03.2021"),
        (7, 10, 20, None, "22.03.2021", T1, "20.03.2021"),    # new
        (9, 10, 20, 9999, "22.03.2021", T1, "a day"),
    ], OPERATIONS_SCHEMA + ", replayed_from string")
    return accounts, first, sent_again


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_day_has_one_valid_delivery(bank):
    _, first, sent_again = bank
    valid = replays.valid_transfers(first, sent_again)
    assert sorted((r["operation_id"], r["operation_sum"]) for r in valid.collect() if r["operation_sum"]) == [
        (1, 100), (2, 200), (4, 444), (5, 500)]
    assert _rows(replays.valid_transfers(first, sent_again.where("replayed_from = 'a day'"))) == _rows(first)


def test_the_corrected_mart_is_published_once(spark, bank):
    accounts, first, sent_again = bank
    replays.store_delivery(accounts, first)
    corrected = replays.correct_mart(accounts, first, sent_again)
    assert _rows(corrected) == [(1, 10, 444, 800, "Ф"), (2, 20, 1600, 888, "Ю"), (3, None, 0, 0, "Ф")]
    location = published_table(spark, MART_TABLE).inputFiles()
    assert _rows(replays.correct_mart(accounts, first, sent_again)) == _rows(corrected)
    assert published_table(spark, MART_TABLE).inputFiles() == location  # the second run changed nothing


def test_a_mart_that_disagrees_is_not_published(spark, bank):
    accounts, first, sent_again = bank
    replays.store_delivery(accounts, first.where("operation_id <> 1"))  # the stored mart lacks a transfer
    before = publish_table(account_flows(accounts, first), MART_TABLE)
    with pytest.raises(CheckFailed, match="corrected mart"):
        replays.correct_mart(accounts, first, sent_again)
    assert _rows(published_table(spark, MART_TABLE)) == _rows(before) and published_version(spark, MART_TABLE)


def test_day_totals_are_read_from_the_first_replay_on(spark, bank):
    accounts, first, sent_again = bank
    replays.store_delivery(accounts, first)
    plan = replays.corrected_mart(accounts, sent_again)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(day,2021-03-10)" in plan


def test_changes_name_their_columns(bank):
    _, first, sent_again = bank
    found = _rows(replays.transfer_changes(first, replays.valid_transfers(first, sent_again)))
    assert found == [(3, "withdrawn", [], 300, None), (4, "changed", ["operation_sum"], 400, 444),
                     (6, "withdrawn", [], 600, None), (7, "added", [], None, None)]
    assert replays.transfer_changes(first, first.withColumn("loaded_at", first.loaded_at + dt.timedelta(days=1))).isEmpty()
    moved = first.where("operation_id = 1").selectExpr("operation_id", "cast(null as bigint) account_num", "account_num as account_num_recipient",
                                                       "operation_sum", "'x' as operation_date", "loaded_at")
    assert replays.transfer_changes(first.where("operation_id = 1"), moved).first()["changed_columns"] == [
        "account_num", "account_num_recipient", "operation_date"]
