"""Hand-worked edge cases on small tables built here (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.functions.severity import band_points, coma_points, oxygenation, oxygenation_points
from lacuna.functions.values import parse_number
from lacuna.operators import cleaning, cohort, profiling, readings
from lacuna.sources.tables import SCHEMAS

T0 = dt.datetime(2150, 1, 1, 10, 0)


def table(spark, name, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_adult_and_stay_length_bounds(spark):
    pats = spark.createDataFrame([(1, 18), (2, 19), (3, None)], "subject_id long, anchor_age int")
    assert [r.subject_id for r in cohort.adult_filter(pats).collect()] == [2]
    stays = spark.createDataFrame([(1, 0.49), (2, 0.5), (3, 10.0), (4, 10.01), (5, None)],
                                  "stay_id long, los double")
    kept = sorted(r.stay_id for r in cohort.stay_length_filter(stays).collect())
    assert kept == [2, 3]


def test_short_first_stay_drops_the_subject(spark):
    pats = table(spark, "patients", [{"subject_id": 1, "anchor_age": 40}])
    adm = table(spark, "admissions", [
        {"subject_id": 1, "hadm_id": 10, "admittime": T0, "discharge_location": "HOME"},
        {"subject_id": 1, "hadm_id": 11, "admittime": T0 + dt.timedelta(days=30),
         "discharge_location": "DIED"},
        {"subject_id": 1, "hadm_id": 11, "admittime": T0 + dt.timedelta(days=30),
         "discharge_location": "DIED"}])
    stays = table(spark, "icustays", [{"subject_id": 1, "hadm_id": 10, "stay_id": 100, "los": 0.2},
                                      {"subject_id": 1, "hadm_id": 11, "stay_id": 101, "los": 3.0}])
    assert cohort.build_cohort(pats, adm, stays).count() == 0
    steps = {r.step: (r.rows, r.dropped) for r in cohort.cohort_attrition(pats, adm, stays).collect()}
    assert steps == {"joined": (2, 0), "adult": (2, 0), "first_stay": (1, 1), "stay_length": (0, 1)}


def test_outcome_labels(spark):
    adm = table(spark, "admissions", [{"hadm_id": 1, "discharge_location": "DIED"},
                                      {"hadm_id": 2, "discharge_location": "HOME"},
                                      {"hadm_id": 3, "discharge_location": None},
                                      {"hadm_id": 4, "discharge_location": "died"}])
    got = {r.hadm_id: (r.outcome, r.outcome_encoded) for r in cohort.outcome_label(adm).collect()}
    assert got == {1: ("DIED", 0), 2: ("SURVIVED", 1), 3: ("SURVIVED", 1), 4: ("SURVIVED", 1)}


def test_window_bound_rounds_half_to_even(spark):
    adm = table(spark, "admissions", [{"subject_id": 1, "hadm_id": 10, "admittime": T0}])
    offsets = [-dt.timedelta(hours=3), dt.timedelta(hours=24, minutes=30),
               dt.timedelta(hours=24, minutes=31)]
    ev = table(spark, "chartevents", [{"subject_id": 1, "hadm_id": 10, "itemid": 7, "value": "1",
                                       "charttime": T0 + o} for o in offsets])
    kept = sorted(r.time_diff for r in readings.observation_window(ev, adm).collect())
    assert kept == [-3.0, 24.0]


def test_parse_values(spark):
    vals = ["80", " 7.4  ", "-1", "1,2", "<0.1", "ERROR", "", ".", "9 9", None, "1e3"]
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    got = [r.v for r in df.select(parse_number(F.col("value")).alias("v")).collect()]
    assert got == [80.0, 7.4, -1.0, None, None, None, None, None, None, None, 1000.0]


def _events(spark, rows):
    return spark.createDataFrame(
        [(1, T0 + dt.timedelta(minutes=m), meas, v, T0, 50, "SURVIVED") for m, meas, v in rows],
        "subject_id long, charttime timestamp_ntz, measurement string, value string, "
        "admittime timestamp_ntz, anchor_age int, outcome string")


def test_worst_is_taken_before_cleaning(spark):
    ev = _events(spark, [(5, "heart rate", "80"), (6, "heart rate", "junk"),
                         (7, "heart rate", "9999")])
    wide = readings.worst_feature_table(ev)
    assert wide.first().heart_rate == 9999.0
    assert cleaning.clean_feature_table(wide).first().heart_rate is None


def test_hourly_mean_and_panel_first_value(spark):
    ev = _events(spark, [(5, "heart rate", "80"), (20, "heart rate", "100")])
    hourly = readings.hourly_mean(ev.withColumn("value_number", parse_number(F.col("value")))
                                  .withColumn("storetime", F.col("charttime")))
    assert {r.value_avg for r in hourly.collect()} == {90.0}
    panel = readings.hourly_panel(ev).collect()
    assert len(panel) == 1 and panel[0].heart_rate == 80.0


def test_cleaning_limits(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0.09, 0.1, 999.0, 999.5, 250.0,
                                                               250.5])],
                               "subject_id long, heart_rate double")
    got = [r.heart_rate for r in cleaning.clean_feature_table(df, ["heart_rate"])
           .orderBy("subject_id").collect()]
    assert got == [None, 0.1, None, None, 250.0, None]
    again = cleaning.clean_feature_table(cleaning.clean_feature_table(df, ["heart_rate"]),
                                         ["heart_rate"])
    assert [r.heart_rate for r in again.orderBy("subject_id").collect()] == got
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0.0, 0.09, 999.5, 1000.0])],
                               "subject_id long, sodium double")
    got = [r.sodium for r in cleaning.null_out_of_range(df, ["sodium"]).orderBy("subject_id").collect()]
    assert got == [None, 0.09, 999.5, None]


def test_null_budget(spark):
    cols = presets.IMPUTED_COLUMNS
    rows = []
    for key, nulls in ((1, 2), (2, 3)):
        rows.append((key, dt.datetime(2150, 1, 1), 50 if nulls < 14 else None, "DIED",
                     dt.datetime(2150, 1, 1), *[None if i < nulls else 5.0
                                                for i in range(len(presets.FEATURE_COLUMNS))]))
    schema = ("subject_id long, admittime timestamp_ntz, anchor_age int, outcome string, "
              "charttime timestamp_ntz, " + ", ".join(f"{c} double" for c in presets.FEATURE_COLUMNS))
    df = spark.createDataFrame(rows, schema)
    assert [r.subject_id for r in cleaning.missing_budget(df, 2).collect()] == [1]
    tiers = {(r.tier, r.subject_id) for r in cleaning.missingness_tiers(df).collect()}
    assert tiers == {(2, 1), (5, 1), (10, 1), (12, 1), (5, 2), (10, 2), (12, 2)}
    assert len(cols) == 14


def test_outcome_odds_and_rate(spark):
    df = spark.createDataFrame([("DIED",)] + [("SURVIVED",)] * 4, "outcome string")
    r = profiling.outcome_stats(df).first()
    assert (r.died, r.survived, r.odds_pct, r.rate_pct) == (1, 4, 25.0, 20.0)


def test_band_points_first_match_and_gaps(spark):
    df = spark.createDataFrame([(v,) for v in [42.0, 47.0, 52.0, 109.5, 110.0, None]], "v double")
    got = [r.p for r in df.select(band_points(F.col("v"), presets.SEVERITY_BANDS["heart rate"])
                                  .alias("p")).collect()]
    assert got == [3, 4, None, None, 2, None]
    one = spark.createDataFrame([(2.2, 7.15, 0.6)], "k double, ph double, cr double").select(
        band_points(F.col("k"), presets.SEVERITY_BANDS["potassium"]).alias("k"),
        band_points(F.col("ph"), presets.SEVERITY_BANDS["arterial pH"]).alias("ph"),
        band_points(F.col("cr"), presets.SEVERITY_BANDS["creatinine"]).alias("cr")).first()
    assert (one.k, one.ph, one.cr) == (None, 3, 0)


def test_oxygenation_choice(spark):
    df = spark.createDataFrame([(50.0, 40.0, 100.0), (21.0, 40.0, 100.0), (None, 40.0, 100.0)],
                               "f double, c double, o double")
    ox = df.select(oxygenation(F.col("f"), F.col("c"), F.col("o")).alias("x"),
                   oxygenation_points(F.col("f"), F.col("c"), F.col("o")).alias("p")).collect()
    assert ox[0].x.metric == "A-aDO2" and ox[0].x.value == pytest.approx(206.5) and ox[0].p == 2
    for r in ox[1:]:
        assert r.x.metric == "PaO2" and r.x.value == pytest.approx(13.3) and r.p == 4


def test_coma_answers_match_exactly(spark):
    df = spark.createDataFrame([("gcs eye", "To Pain"), ("gcs eye", "None"), ("gcs eye", "other"),
                                ("gcs eye", "To Speech "), ("gcs eye", None), ("gcs motor", "none")],
                               "a string, v string")
    got = [r.p for r in df.select(coma_points(F.col("a"), F.col("v")).alias("p")).collect()]
    assert got == [2, 1, None, None, None, None]
