"""Global positions of a sorted DataFrame, and the outer join that keeps a hot key splittable,
against brute-force results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martcheck.operators import with_positions


def test_positions_are_a_gapless_numbering_in_sort_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, *range(50)]), rng.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "k bigint, g bigint, x double").repartition(13)
    got = with_positions(df, [F.col("g").asc_nulls_last(), F.col("x").desc()]).collect()
    assert sorted(r["pos"] for r in got) == list(range(1, len(rows) + 1))
    by_pos = [r["k"] for r in sorted(got, key=lambda r: r["pos"])]
    expected = [k for k, _, _ in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, -r[2]))]
    assert by_pos == expected


def test_empty_input_has_no_positions(spark):
    df = spark.createDataFrame([], "k bigint")
    assert with_positions(df, [F.col("k")]).count() == 0


def test_split_left_join_equals_the_plain_left_join(spark):
    from martcheck.operators import left_join_split

    rng = random.Random(5)
    # one key holds a third of the right side; NULL keys on both sides; left keys without partners
    right = [(i, 7 if i % 3 == 0 else rng.choice([None, *range(20)]), rng.randint(1, 9)) for i in range(900)]
    left = [(j, rng.choice([None, 7, 7, *range(30)])) for j in range(200)] + [(200, 7), (201, 7)]
    r = spark.createDataFrame(right, "rid bigint, rk bigint, v bigint")
    l_df = spark.createDataFrame(left, "lid bigint, lk bigint")
    got = left_join_split(l_df, r, "lk", "rk", ["rid", "v"])
    plain = l_df.join(r, l_df["lk"] == r["rk"], "left").select("lid", "lk", "rid", "v")
    assert got.columns == ["lid", "lk", "rid", "v"]
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
