"""The stream jobs on a feed each test lands itself, file by file: the stored tables hold the batch computation
over everything landed after every run, a repeated batch changes nothing, and late rows count."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest

from martcheck.plans.mart import account_flows
from martcheck.sources.published import publish_table, published_table, published_version
from martcheck.streaming import flows

T0 = dt.datetime(2024, 1, 1, 0, 0)


def _rows(spark, rows):
    return spark.createDataFrame(rows, flows.OPERATIONS_SCHEMA)


def _land(df, feed):
    df.coalesce(1).write.mode("append").parquet(feed)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _names():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return os.path.join(base, "feed"), f"t_{uuid.uuid4().hex}", os.path.join(base, "checkpoint")


FIRST = [
    (1, 10, 20, 100, "01.03.2024", T0),
    (2, 20, 10, 5, "01.03.2024", T0),
    (3, 10, 10, 7, "02.03.2024", T0),
    (4, 10, 99, None, "02.03.2024", T0),
]
SECOND = [
    (5, 30, 10, 9, "15.01.2024", T0 + dt.timedelta(days=60)),   # arrives two months late
    (1, 10, 20, 150, "01.03.2024", T0 + dt.timedelta(hours=1)),  # a corrected version of id 1
    (6, None, 30, 4, "31.02.2024", T0 + dt.timedelta(hours=1)),  # not a real date
]


ACCOUNTS = [(1, 10, "Ф"), (2, 20, "Ю"), (3, 30, "Ф"), (3, 30, "Ф"), (4, None, "Ф")]


def test_the_mart_is_current_after_every_run(spark):
    feed, table, progress = _names()
    accounts = spark.createDataFrame(ACCOUNTS, "id bigint, account_num bigint, client_type string")
    landed = []
    for rows in (FIRST, SECOND, []):  # the last run finds nothing new
        if rows:
            _land(_rows(spark, rows), feed)
        landed += rows
        flows.stream_account_flows(spark, feed, accounts, progress, table, max_files_per_trigger=1)
        assert _same(published_table(spark.newSession(), table), account_flows(accounts, _rows(spark, landed)))


def test_a_feed_of_many_files_is_merged_in_few_batches(spark):
    feed, table, progress = _names()
    _rows(spark, (FIRST + SECOND) * 4).repartition(12).write.parquet(feed)
    flows.stream_latest_versions(spark, feed, table, progress, max_files_per_trigger=1)
    assert published_version(spark, table).endswith("-1")  # the second batch is the last
    assert published_table(spark, table).count() == 6


def test_latest_versions_whatever_the_order(spark):
    feed, table, progress = _names()
    for rows in (SECOND, FIRST):  # the newer version of id 1 lands first
        _land(_rows(spark, rows), feed)
        flows.stream_latest_versions(spark, feed, table, progress)
    assert {r["operation_id"]: r["operation_sum"] for r in published_table(spark, table).collect()} == {
        1: 150, 2: 5, 3: 7, 4: None, 5: 9, 6: 4}


def test_daily_totals_count_late_rows(spark):
    feed, table, progress = _names()
    for rows in (FIRST, SECOND):
        _land(_rows(spark, rows), feed)
        flows.stream_daily_totals(spark, feed, table, progress)
    assert {r["operation_day"]: (r["transfers"], r["amount"]) for r in published_table(spark, table).collect()} == {
        dt.date(2024, 3, 1): (3, 255), dt.date(2024, 3, 2): (2, 7), dt.date(2024, 1, 15): (1, 9), None: (1, 4)}


def test_a_repeated_batch_counts_once(spark):
    """A batch that was cut short after it was stored is run again with the same number."""
    _, table, _ = _names()
    first, second = (flows.leg_totals(_rows(spark, rows)) for rows in (FIRST, SECOND))
    for batch_id, rows in ((0, first), (0, first), (1, second), (1, second), (0, first)):
        flows.merge_batch(rows, flows.merge_flows, table, "feed", batch_id)
    assert published_version(spark, table) == "feed-1"
    got = {r["account_num"]: (r["income"], r["outcome"]) for r in published_table(spark, table).collect()}
    assert got[10] == (5 + 7 + 9, 100 + 7 + 150)


def test_a_batch_that_fails_leaves_the_table(spark):
    _, table, _ = _names()
    flows.merge_batch(flows.leg_totals(_rows(spark, FIRST)), flows.merge_flows, table, "feed", 0)
    before = published_table(spark, table).collect()
    broken = flows.leg_totals(_rows(spark, SECOND)).selectExpr("account_num", "income + raise_error('cut short') as income", "outcome")
    with pytest.raises(Exception, match="cut short"):
        flows.merge_batch(broken, flows.merge_flows, table, "feed", 1)
    assert sorted(published_table(spark, table).collect()) == sorted(before) and published_version(spark, table) == "feed-0"


def test_a_table_belongs_to_one_stream(spark):
    _, table, _ = _names()
    rows = flows.leg_totals(_rows(spark, FIRST))
    flows.merge_batch(rows, flows.merge_flows, table, "feed", 0)
    with pytest.raises(ValueError, match="another stream"):
        flows.merge_batch(rows, flows.merge_flows, table, "other", 0)


def test_published_tables_switch_as_a_whole(spark):
    name = f"t_{uuid.uuid4().hex}"
    first = publish_table(spark.range(3), name)
    publish_table(spark.range(5), name)
    spark.range(9).createOrReplaceTempView(name)  # a view of the same name does not hide the table
    assert published_table(spark, name).count() == 5 and first.count() == 3
    assert published_table(spark.newSession(), name).count() == 5
    with pytest.raises(ValueError, match="columns"):
        publish_table(spark.range(2).withColumnRenamed("id", "other"), name)
