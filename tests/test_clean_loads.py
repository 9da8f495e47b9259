"""Clean loads of dirty text files: what is repaired, what is rejected and why. All lines are made up for the test."""

from __future__ import annotations

from martcheck.plans import clean_loads
from martcheck.plans.delimited_jobs import csv_malformed_lines
from martcheck.sources.published import published_table

A, B, OPS = "Bank.Accounts/part-0.csv", "Bank.Accounts/part-1.csv", "Bank.Operations/part-0.csv"
HEADER = "account_num;account_balance;open_dt;id;client_type"


def test_records_are_repaired_or_rejected_with_a_reason(spark):
    cases = [
        (B, 1, HEADER, "header"),
        (B, 2, "10;1;01.01.2020;1;Ф", "repeated"),                     # its key is loaded from the file before
        (A, 1, "﻿" + HEADER + "\r", "header"),
        (A, 2, " 10 ;12 500,00; 01.01.2020\t;+7; Ф\r", ["10", "12500", "01.01.2020", "7", "Ф"]),
        (A, 3, HEADER, "header"),
        (A, 4, " \t \r", "header"),                               # blank
        (A, 5, "11;;n/a;NULL;null", ["11", None, None, None, None]),
        (A, 6, "12;1,50;;1;Ф", "bad_number"),
        (A, 7, "12;1;;99999999999;Ф", "bad_number"),                   # beyond 32 bits
        (A, 8, "12;x", "field_count"),
        (A, 9, " ;1;;1;Ф", "no_key"),
        (A, 10, "012;-1 000;\"a;b\";1;N/A", ["12", "-1000", "a;b", "1", "N/A"]),
        (A, 11, "12;1;;1;Ф", "repeated"),
        (A, 12, ";;;;", "no_key"),
        (A, 13, "13;,00;;1;Ф", "bad_number"),
        (OPS, 1, "operation_id", "header"),
        (OPS, 2, "10;1;2;3;", ["10", "1", "2", "3", None]),            # keys are told apart by folder
        ("Other/part-0.csv", 2, "1;2", "header"),                      # no folder of the bank
    ]
    lines = spark.createDataFrame([c[:3] for c in cases], "file_name string, line_no int, line string")
    found = {(r["file_name"], r["line_no"]): r["values"] or r["reason"] for r in clean_loads.load_clean_tables(lines).collect()}
    assert found == {(name, no): want for name, no, _, want in cases if want != "header"}
    assert sorted(map(tuple, published_table(spark, "clean_accounts").collect())) == [
        (10, 12500, "01.01.2020", 7, "Ф"), (11, None, None, None, None), (12, -1000, "a;b", 1, "N/A")]
    kept = {(r["file_name"], r["line_no"]): r["line"] for r in published_table(spark, "rejected_records").collect()}
    assert kept == {(name, no): line for name, no, line, want in cases if isinstance(want, str) and want != "header"}


def test_stored_files_load_apart_from_what_is_rejected(spark, tables_dir):
    found = clean_loads.bank_files_clean_load(spark, tables_dir)
    loaded = sum(published_table(spark, t).count() for t in clean_loads.CLEAN_TABLES.values())
    assert loaded == found.where("reason IS NULL").count() > 0
    assert found.select("file_name", "line_no").distinct().count() == found.count()
    # A record with the wrong number of fields can't be repaired.
    wrong = csv_malformed_lines(spark, tables_dir).where("problem = 'field_count'").select("file_name", "line_no")
    rejected = found.where("reason = 'field_count'").select("file_name", "line_no")
    assert rejected.subtract(wrong).isEmpty()
