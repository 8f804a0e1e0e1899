"""Round trips of the file sources and sinks on small tables built here (rows are made up for the tests)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lacuna.sources import sinks

ROWS = [(1, "a", 1.5), (2, None, None), (3, "b, quoted", -0.25), (3, "b, quoted", -0.25)]
SCHEMA = "id long, name string, value double"


def test_csv_round_trip_keeps_rows_nulls_and_repeats(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "table.csv")
    sinks.write_table(df, path, fmt="csv")
    back = sinks.csv_scan(spark, path, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = sinks.csv_scan(spark, path, columns=["id", "value"])
    assert inferred.columns == ["id", "value"]
    assert sorted((r.id, r.value) for r in inferred.collect()) == sorted((r[0], r[2]) for r in ROWS)


def test_csv_empty_field_is_null(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text("id,name,value\n1,,2.0\n2,x,\n")
    got = {r.id: (r.name, r.value) for r in sinks.csv_scan(spark, str(path), schema=None).collect()}
    assert got == {1: (None, 2.0), 2: ("x", None)}


def test_directory_scan_tags_stems_and_skips_excluded(spark, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    (folder / "heart_rate.csv").write_text("subject_id,value\n1,80\n2,90\n")
    (folder / "sodium.csv").write_text("subject_id,value\n1,140\n")
    (folder / "skip_me.csv").write_text("subject_id,value\n9,9\n")
    (folder / "notes.txt").write_text("not a table\n")
    df = sinks.directory_scan(spark, str(folder), exclude=["skip_me"],
                              schema=None).select("source", "subject_id", "value")
    got = sorted((r.source, r.subject_id, r.value) for r in df.collect())
    assert got == [("heart_rate", 1, 80), ("heart_rate", 2, 90), ("sodium", 1, 140)]


def test_parquet_table_sink_overwrites(spark, tmp_path):
    path = str(tmp_path / "wide")
    sinks.write_table(spark.createDataFrame(ROWS, SCHEMA), path)
    sinks.write_table(spark.createDataFrame(ROWS[:1], SCHEMA), path)
    assert spark.read.parquet(path).count() == 1


def test_variants_replace_only_what_is_written_and_prune_on_read(spark, tmp_path):
    path = str(tmp_path / "variants")
    first = spark.createDataFrame(
        [("mcar", 0.2, 1, 1.0), ("mcar", 0.5, 1, 2.0), ("mnar_lower", 0.2, 1, 3.0)],
        "mechanism string, level double, subject_id long, value double")
    sinks.write_variants(first, path, ["mechanism", "level"])
    rerun = spark.createDataFrame([("mcar", 0.5, 1, 20.0), ("mcar", 0.5, 2, 21.0)], first.schema)
    sinks.write_variants(rerun, path, ["mechanism", "level"])

    one = sinks.read_variant(spark, path, mechanism="mcar", level=0.5)
    assert sorted(r.value for r in one.collect()) == [20.0, 21.0]
    untouched = sinks.read_variant(spark, path, mechanism="mnar_lower", level=0.2)
    assert [r.value for r in untouched.collect()] == [3.0]
    assert sinks.read_variant(spark, path, mechanism="mcar", level=0.2).count() == 1

    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "mechanism" in plan
    leaves = {os.path.basename(p) for p, _, files in os.walk(path) if any(
        f.endswith(".parquet") for f in files)}
    assert leaves == {"level=0.2", "level=0.5"}


def test_ledger_append_skips_recorded_rows(spark, tmp_path):
    from lacuna.sources.tables import SCHEMAS

    ledger = sinks.Ledger(spark, str(tmp_path / "ledger"))
    assert ledger.read().count() == 0
    cols = SCHEMAS["trial_scores"].fieldNames()
    row = {c: None for c in cols}
    row.update(trial_id="00000000000000aa", study="reconstruction", mechanism="mcar", level=0.2,
               imputer="mean", metric="nmae", value=0.7)
    df = spark.createDataFrame([tuple(row[c] for c in cols)] * 2, SCHEMAS["trial_scores"]).withColumn(
        "run_at", F.to_timestamp(F.lit("2150-01-01 00:00:00")).cast("timestamp_ntz"))
    assert ledger.append(df) == 1
    assert ledger.append(df) == 0
    assert ledger.trials().count() == 1
