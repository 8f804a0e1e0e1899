"""Scores and streams, on rows built here (all made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lacuna.functions.values import hour_floor
from lacuna.operators import metrics
from lacuna.plans import jobs
from lacuna.sources.sinks import Ledger
from lacuna.streaming import readings as stream


def test_reconstruction_errors(spark):
    masks = spark.createDataFrame(
        [("mcar", 0.2, i, "heart_rate", float(i), i > 2) for i in range(1, 6)],
        "mechanism string, level double, subject_id long, feature string, true_value double, "
        "observed boolean")
    imputed = spark.createDataFrame(
        [("mcar", 0.2, "mean", None, i, "heart_rate", 4.0 if i <= 2 else float(i))
         for i in range(1, 6)],
        "mechanism string, level double, imputer string, param string, subject_id long, "
        "feature string, value double")
    aligned = metrics.align_truth(masks, imputed)
    mae = metrics.masked_mae(aligned).first()
    assert (mae.masked, mae.mae) == (2, 2.5)
    truth = masks.select("subject_id", "feature", F.col("true_value").alias("value"))
    n = {r.feature: r.nmae for r in metrics.nmae(metrics.masked_mae(aligned), truth).collect()}
    assert n["heart_rate"] == pytest.approx(1.25) and n["average"] == pytest.approx(1.25)
    m = {r.feature: r.nmae for r in metrics.nmae_masked_iqr(aligned).collect()}
    assert m["heart_rate"] == pytest.approx(5.0)


def scores(spark, labels, values):
    return spark.createDataFrame([("DIED" if y else "SURVIVED", float(s))
                                  for y, s in zip(labels, values)], "outcome string, s double")


def test_auc_ties_count_half_and_curve_area(spark):
    df = scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8])
    assert metrics.roc_auc(df, score="s").first().auc == pytest.approx(0.875)
    rng = np.random.default_rng(2)
    y, s = rng.random(300) < 0.3, rng.integers(0, 40, 300)
    df = scores(spark, y, s)
    auc = metrics.roc_auc(df, score="s").first().auc
    pts = sorted((r.fpr, r.tpr) for r in metrics.roc_curve(df, score="s").collect())
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    pos, neg = s[y], s[~y]
    brute = ((pos[:, None] > neg[None]).sum() + 0.5 * (pos[:, None] == neg[None]).sum()) / (
        len(pos) * len(neg))
    assert auc == pytest.approx(brute) and area == pytest.approx(brute)
    flipped = spark.createDataFrame([("SURVIVED" if yy else "DIED", float(v)) for yy, v in zip(y, s)],
                                    "outcome string, s double")
    assert metrics.roc_auc(flipped, score="s").first().auc == pytest.approx(1 - brute)


def test_fold_metrics_and_confusion(spark):
    rows = [(0, "DIED", "DIED"), (0, "SURVIVED", "DIED"), (0, "SURVIVED", "SURVIVED"),
            (1, "DIED", "SURVIVED"), (1, "SURVIVED", "SURVIVED")]
    df = spark.createDataFrame(rows, "fold int, outcome string, predicted string")
    out = {r.fold: r for r in metrics.classification_metrics(df).collect()}
    assert out[0].precision == 0.5 and out[0].recall == 1.0 and out[0].accuracy == pytest.approx(2 / 3)
    assert out[1].precision is None and out[1].recall == 0.0 and out[1].f1 is None
    assert out[None].accuracy == pytest.approx((2 / 3 + 0.5) / 2)
    conf = {(r.true_class, r.predicted_class): (r["count"], r.share)
            for r in metrics.confusion_matrix(df).collect()}
    assert conf[("DIED", "DIED")] == (1, 0.5) and conf[("SURVIVED", "DIED")] == (1, pytest.approx(1 / 3))


def test_stream_restart_does_not_double_count(spark, sf001, tmp_path):
    folder = str(tmp_path / "stream")
    first = jobs.stream_worst_reading(spark, sf001, folder).collect()
    again = jobs.stream_worst_reading(spark, sf001, folder).collect()
    assert sorted(first) == sorted(again)
    batch = jobs.worst_reading(spark, sf001)
    total = batch.agg(F.sum("readings")).first()[0]
    assert total <= sum(r.readings for r in first)


def test_ledger_append_is_idempotent(spark, sf001, tmp_path):
    store = Ledger(spark, str(tmp_path / "ledger"))
    rows = spark.read.parquet(f"{sf001}/trial_scores.parquet")
    added = store.append(rows)
    assert store.append(rows) == 0
    assert store.read().count() == added == rows.distinct().count()


@pytest.fixture
def time_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("time_zone", ["Asia/Kolkata", "America/New_York"], indirect=True)
def test_streams_read_folders_in_any_time_zone_and_go_on_with_new_files(spark, sf001, tmp_path, time_zone):
    events = spark.read.parquet(f"{sf001}/chartevents.parquet")
    folder = tmp_path / "tables"
    for name in ("measurement_items",):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first, second = events.where("subject_id % 3 > 0"), events.where("subject_id % 3 = 0")
    first.repartition(3).write.parquet(f"{folder}/chartevents.parquet")
    jobs.stream_hourly_mean(spark, str(folder), str(tmp_path / "out")).count()
    second.write.mode("append").parquet(f"{folder}/chartevents.parquet")
    got = jobs.stream_hourly_mean(spark, str(folder), str(tmp_path / "out")).toPandas()
    want = (stream.parsed_stream(events, spark.read.parquet(f"{sf001}/measurement_items.parquet"))
            .select("subject_id", "measurement", "charttime").toPandas())
    want["window_start"] = want["charttime"].dt.floor("h")
    want = want.groupby(["subject_id", "measurement", "window_start"]).size()
    assert got.set_index(["subject_id", "measurement", "window_start"])["readings"].sort_index().equals(
        want.sort_index().rename("readings"))


@pytest.mark.parametrize("time_zone", ["America/New_York"], indirect=True)
def test_clock_hours_ignore_clock_changes(spark, time_zone):
    hour = hour_floor(F.lit("2150-03-08 02:15:30.5").cast("timestamp_ntz"))
    assert str(spark.range(1).select(hour.cast("string")).first()[0]) == "2150-03-08 02:00:00"
