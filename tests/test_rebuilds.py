"""Rebuild reviews on rows each test builds: the keyed build diff, the mart over latest
versions, late transfers and pair flows."""

from __future__ import annotations

import datetime as dt

from martcheck.plans.rebuilds import diff_builds, late_transfers, mart_over_latest_versions, pair_flows

MART = "id bigint, account_num bigint, income bigint, outcome bigint, client_type string"
OPS = ("operation_id bigint, account_num bigint, account_num_recipient bigint, operation_sum bigint, "
       "operation_date string, loaded_at timestamp")


def test_diff_builds_matches_null_keys_and_labels_changes(spark):
    before = spark.createDataFrame([
        (1, 10, 5, 0, "Ф"), (2, 20, 0, 0, "Ю"), (None, 30, 1, 1, None), (4, 40, 3, 3, "Ф"),
    ], MART)
    after = spark.createDataFrame([
        (1, 10, 7, 0, "Ф"), (2, 20, 0, 0, "Ю"), (None, 30, 1, 1, None), (5, 50, 2, 0, "Ю"),
    ], MART)
    got = {(r["id"], r["account_num"]): (r["income_change"], r["outcome_change"], r["change"])
           for r in diff_builds(before, after).collect()}
    assert got == {(1, 10): (2, 0, "changed"), (4, 40): (-3, -3, "removed"), (5, 50): (2, 0, "added")}


def test_latest_versions_late_rows_and_pairs(spark):
    t = dt.datetime(2024, 3, 5, 12, 0)
    ops = spark.createDataFrame([
        (1, 10, 20, 100, "01.03.2024", t),
        (1, 10, 20, 90, "01.03.2024", t + dt.timedelta(days=1)),  # corrected re-delivery
        (2, 20, 10, 5, "05.03.2024", t),
        (3, 10, 20, 1, "04.03.2024", t),                          # one day late: on time
        (4, None, 10, None, "xx.03.2024", t),                     # no real day: no lag
    ], OPS)
    accounts = spark.createDataFrame([(1, 10, "Ф"), (2, 20, "Ю")], "id bigint, account_num bigint, client_type string")
    mart = {r["account_num"]: (r["income"], r["outcome"]) for r in mart_over_latest_versions(accounts, ops).collect()}
    assert mart == {10: (5, 91), 20: (91, 5)}

    late = {r["account_num"]: tuple(r)[1:] for r in late_transfers(ops).collect()}
    assert late == {10: (2, 190, 5)}

    pairs = {(r[0], r[1]): (r[2], r[3]) for r in pair_flows(ops).collect()}
    assert pairs == {(10, 20): (3, 191), (20, 10): (1, 5), (None, 10): (1, 0)}
