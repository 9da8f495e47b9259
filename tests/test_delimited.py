"""Delimited files held as lines, on lines each test builds, and the delimited writers."""

from __future__ import annotations

import os
import tempfile

from martcheck.plans.mart import account_flows
from martcheck.sources.delimited import (
    OPERATIONS_SCHEMA, malformed_records, parse_text, read_export, split_fields,
)
from martcheck.sources.sinks import data_files, read_delimited, write_delimited

LINES = "file_name string, line_no int, line string"
OPS = "Bank.Operations/part-0.csv"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_fields_split_outside_quotes(spark):
    df = spark.createDataFrame([('a;"b;c";;d"e\r',), ("",), (";",)], "line string")
    got = [r[0] for r in df.select(split_fields(df["line"])).collect()]
    assert got == [["a", "b;c", "", "de"], [""], ["", ""]]


def test_typed_operations_with_odd_lines(spark):
    lines = _lines(spark, [
        (OPS, 1, "﻿operation_id;account_num;account_num_recipient;operation_sum;operation_date"),
        (OPS, 2, "1;10;20;500;01.02.2020\r"),
        (OPS, 3, ""),                                                  # blank: skipped
        (OPS, 4, "2;10;20;12 500;02.02.2020"),                         # spaced number: NULL sum
        (OPS, 5, "operation_id;account_num;account_num_recipient;operation_sum;operation_date"),
        (OPS, 6, '3;"30";40;;"03.02.2020"'),                           # quotes removed, empty sum
        (OPS, 7, "4;10"),                                              # short record: NULL rest
        (OPS, 8, "5;10;20;7;04.02.2020;extra"),                        # extra field ignored
        (OPS, 9, "99999999999;10;20;1;05.02.2020"),                    # id out of int range
        ("Bank.Accounts/part-0.csv", 1, "account_num;account_balance;open_dt;id;client_type"),
        ("Bank.Accounts/part-0.csv", 2, "10;1000;01.01.2019;1;Ф"),
    ])
    got = [tuple(r) for r in read_export(lines, "Bank.Operations/").collect()]
    key = lambda r: tuple((v is None, v if v is not None else 0) for v in r)
    assert sorted(got, key=key) == sorted([
        (1, 10, 20, 500, "01.02.2020"),
        (2, 10, 20, None, "02.02.2020"),
        (None, None, None, None, "operation_date"),
        (3, 30, 40, None, "03.02.2020"),
        (4, 10, None, None, None),
        (5, 10, 20, 7, "04.02.2020"),
        (None, 10, 20, 1, "05.02.2020"),
    ], key=key)
    assert [f.name for f in read_export(lines, "Bank.Operations/").schema] == OPERATIONS_SCHEMA.names

    bad = {(r["line_no"], r["problem"]) for r in malformed_records(lines).collect()}
    assert bad == {(4, "bad_number"), (5, "bad_number"), (7, "field_count"), (8, "field_count"),
                   (9, "bad_number")}

    text = parse_text(lines, "Bank.Operations/", ["a", "b"]).where("line_no = 6").collect()[0]
    assert (text["a"], text["b"]) == ("3", "30")


def test_mart_round_trip_through_delimited_text(spark):
    accounts = spark.createDataFrame(
        [(1, 10, "Ф"), (2, 20, "Ю"), (3, None, "Ф"), (None, 30, "a;b")],
        "id bigint, account_num bigint, client_type string")
    operations = spark.createDataFrame(
        [(1, 10, 20, 5), (2, 20, 10, 3), (3, 30, 10, None)],
        "operation_id bigint, account_num bigint, account_num_recipient bigint, operation_sum bigint")
    mart = account_flows(accounts, operations)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "mart")
    write_delimited(mart, out, single_file=True)
    assert len(data_files(spark, out)) == 1
    back = read_delimited(spark, out, mart.schema)
    assert back.exceptAll(mart).count() == 0 and mart.exceptAll(back).count() == 0

    try:
        write_delimited(mart, out)  # the folder exists: creating it again must fail
        raised = False
    except Exception:
        raised = True
    assert raised
    write_delimited(mart.limit(0), out, mode="overwrite")
    assert read_delimited(spark, out, mart.schema).count() == 0


def test_long_fields_and_a_carriage_return_inside_a_number(spark):
    long = "x" * 300_000
    lines = spark.createDataFrame([("Bank.Operations/a.csv", 2, f"1\r;2;3;4;{long}"), ("Bank.Operations/a.csv", 3, "5;2;3;4;d")],
                                  "file_name string, line_no long, line string")
    rows = read_export(lines, "Bank.Operations/").orderBy("operation_id").collect()
    assert [r["operation_id"] for r in rows] == [None, 5] and rows[0]["operation_date"] == long
