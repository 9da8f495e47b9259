"""The seeded generators: values depend on (seed, field, key) only, never on partitioning, and
follow the rules of each stand-in table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martcheck.functions.seeded import random_choice, random_date, random_int
from martcheck.plans import samples


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_draws_do_not_depend_on_partitioning(spark):
    keys = spark.range(0, 2000).withColumnRenamed("id", "k")

    def draws(df):
        return df.select("k", random_int(5, "n", "k", 10, 20).alias("n"),
                         random_date(5, "d", "k", 2015, 2022).alias("d"),
                         random_choice(5, "c", "k", ["a", "b", "b"]).alias("c"))

    one, many = draws(keys.repartition(1)), draws(keys.repartition(13, "k"))
    assert _same(one, many)
    rows = one.collect()
    assert all(10 <= r["n"] < 20 for r in rows)
    days = [dt.datetime.strptime(r["d"], "%d.%m.%Y").date() for r in rows]
    assert min(days) >= dt.date(2015, 1, 1) and max(days) <= dt.date(2021, 12, 31)
    share_b = sum(r["c"] == "b" for r in rows) / len(rows)
    assert 0.6 < share_b < 0.73  # 'b' listed twice of three
    assert not _same(one, draws(keys).withColumn("n", F.col("n") + 1))


def test_operations_draw_from_the_given_accounts(spark):
    accounts = spark.createDataFrame([(n,) for n in (3, 8, 15, 16, 42)], "account_num bigint")
    ops_keys = spark.range(1, 501).withColumnRenamed("id", "operation_id")
    a = samples.operations(ops_keys, accounts, seed=9)
    b = samples.operations(ops_keys.repartition(7), accounts.repartition(3), seed=9)
    assert _same(a, b)
    rows = a.collect()
    assert len(rows) == 500 and len({r["operation_id"] for r in rows}) == 500
    assert {r["account_num"] for r in rows} == {3, 8, 15, 16, 42}
    assert {r["account_num_recipient"] for r in rows} == {3, 8, 15, 16, 42}
    assert all(1000 <= r["operation_sum"] < 100000 for r in rows)


def test_account_rules(spark):
    keys = spark.createDataFrame([(n,) for n in range(1, 11)], "account_num bigint")
    got = {r["account_num"]: (r["id"], r["client_type"]) for r in samples.accounts(keys).collect()}
    assert got[1] == (1, "Ф") and got[2] == (1, "Ю") and got[9] == (5, "Ф") and got[10] == (5, "Ю")
