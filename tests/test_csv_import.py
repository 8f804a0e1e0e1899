"""CSV deliveries with line breaks inside quotes, cut into small blocks; all rows are made up."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import types as T

from lacuna.sources import csv_import

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                       T.StructField("at", T.TimestampNTZType()), T.StructField("flag", T.BooleanType()),
                       T.StructField("last", T.StringType())])


def write_file(path, rows, ending):
    def quoted(text):
        return "" if text is None else '"' + text.replace('"', '""') + '"'
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(",".join(SCHEMA.fieldNames()) + ending)
        for k, (i, note, at, flag, last) in enumerate(rows):
            f.write(",".join(["" if i is None else str(i), quoted(note), "" if at is None else at.isoformat(" "),
                              "" if flag is None else str(flag).lower(), quoted(last)]) + ending)
            if k == len(rows) // 2:
                f.write("unreadable" + ending + "x,a,,," + ending + ending)


@pytest.mark.parametrize("batch_rows", ["10000", "7"])
def test_rows_equal_the_delivery_however_it_is_cut(spark, tmp_path, batch_rows):
    random.seed(8)
    notes = [None, "", " ", "a", ' "quoted", ', "two\nlines", "\n\n", 'odd " quote\r\nand, more\n"', "é\t日本", "null", "1,2", "\\", '\\"',
             "unreadable", "\n" * 30 + '"'] + ["long " * 200]
    rows = [(k if k % 17 else None, random.choice(notes), datetime.datetime(2150, 3, 4, 5, 6, 7, k) if k % 5 else None,
             random.choice([True, False, None]), random.choice(notes)) for k in range(1500)]
    rows += rows[:20]
    (tmp_path / "in").mkdir()
    write_file(tmp_path / "in" / "a.csv", rows[:700], "\n")
    write_file(tmp_path / "in" / "b.csv", rows[700:], "\r\n")
    write_file(tmp_path / "in" / "empty.csv", [], "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert csv_import.csv_lines(spark, str(tmp_path / "in")).select("file", "block").distinct().count() > 20
        table, bad = csv_import.load_csv(spark, str(tmp_path / "in"), SCHEMA, str(tmp_path / "out"))
        got, lines = [tuple(r) for r in table.collect()], bad.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(repr, got)) == sorted(map(repr, rows))
    assert sorted((r["file"][-5:], r["line"]) for r in lines) == [
        ("a.csv", "unreadable"), ("a.csv", "x,a,,,"), ("b.csv", "unreadable"), ("b.csv", "x,a,,,")]


@pytest.mark.parametrize("batch_rows", ["10000", "1", "2", "3"])
def test_headers_with_line_breaks_blank_lines_and_open_quotes(spark, tmp_path, batch_rows):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('id,"no\nte",at,flag,last\n\n1,"\n\n",,true,"x"\n\n\n2,"a\n\nb",,,""\n', newline="")
    (tmp_path / "in" / "b.csv").write_text('id,note,at,flag,last\r\n3,,,,\r\n\r\n4,"open\r\n5,c,,,\r\n\r\n', newline="")
    (tmp_path / "in" / "c.csv").write_text("", newline="")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        table, bad = csv_import.load_csv(spark, str(tmp_path / "in"), SCHEMA, str(tmp_path / "out"))
        got, lines = sorted((tuple(r) for r in table.collect()), key=repr), bad.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == [(1, "\n\n", None, True, "x"), (2, "a\n\nb", None, None, ""), (3, None, None, None, None)]
    assert sorted((r["file"][-5:], r["line"]) for r in lines) == [
        ("a.csv", 'te",at,flag,last'), ("b.csv", '4,"open\r\n5,c,,,')]


def test_one_scan_gives_all_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_file(tmp_path / "in" / "a.csv", [(1, "two\nlines", None, True, "")], "\n")
    plan = csv_import.csv_records(spark, str(tmp_path / "in"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1
