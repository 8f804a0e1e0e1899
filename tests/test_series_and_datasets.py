"""Quantiles, hourly series, gap dependence and prediction datasets against NumPy and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.operators import cleaning, quantiles, readings
from lacuna.plans import jobs, prediction
from lacuna.session import materialize

FEATURES = presets.FEATURE_COLUMNS


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return materialize(jobs.clean_table(spark, sf001))


def test_quantiles_equal_percentiles(spark):
    rng = np.random.default_rng(1)
    groups = {"one": [3.5], "same": [2.0] * 50, "skewed": np.exp(rng.normal(size=3000) * 3).tolist() + [0.0] * 900,
              "few": [1.0, 2.0, 4.0, 8.0], "signs": rng.normal(size=777).tolist()}
    rows = [(g, x) for g, values in groups.items() for x in values] + [("none", None), ("few", None)]
    wanted = {"low": 0.0, "q1": 0.25, "mid": 0.5, "p90": 0.9, "high": 1.0}
    got = quantiles.exact_quantiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", wanted).collect()
    assert {r["g"] for r in got} == set(groups)
    for r in got:
        np.testing.assert_allclose([r[n] for n in wanted], np.quantile(groups[r["g"]], list(wanted.values())), rtol=1e-12)


def test_hourly_series_carries_clean_values_forward(spark):
    rows = [(1, 0, 2.0, 80.0), (1, 0, 5.0, 90.0), (1, 0, 7.0, 9999.0), (2, 0, -3.0, 60.0), (2, 0, 24.0, 70.0), (3, 0, 4.0, None)]
    panel = spark.createDataFrame(rows, "subject_id long, anchor_age int, time_diff double, heart_rate double")
    got = readings.hourly_series(panel, ["heart_rate"]).toPandas().sort_values(["subject_id", "hour"])
    assert got.groupby("subject_id").hour.apply(list).tolist() == [list(range(25))] * 3
    series = [[None if np.isnan(x) else x for x in g.heart_rate] for _, g in got.groupby("subject_id")]
    assert series == [[None, None, 80, 80, 80] + [90] * 20, [60] * 24 + [70], [None] * 25]
    assert got[got.measured == 1][["subject_id", "hour"]].values.tolist() == [[1, 2], [1, 5], [2, 24]]


def test_missingness_dependence_equals_pandas(clean):
    got = cleaning.missingness_dependence(clean).toPandas().set_index(["feature", "other"])
    table = clean.toPandas()
    table["died"] = (table.outcome == "DIED").astype(float)
    assert len(got) == 182
    for (feature, other), row in got.iterrows():
        gap, values = table[feature].isna(), table[other].astype(float)
        constant = gap.nunique() == 1 or values.isna().nunique() == 1
        a, b = values[gap].mean(), values[~gap].mean()
        want = [gap.sum(), (gap & values.isna()).sum(), np.nan if constant else gap.astype(float).corr(values.isna().astype(float)),
                a, b, (a - b) / values.std() if values.std() else np.nan]
        np.testing.assert_allclose(row.astype(float), want, atol=1e-9)


def test_prediction_and_rebalanced_datasets(spark, sf001, clean, tmp_path):
    tiers = materialize(cleaning.missingness_tiers(clean))
    specs = [("mean", None), ("knn", "3"), ("mice_linear", "20")]
    got = prediction.prediction_datasets(tiers, str(tmp_path / "a"), specs=specs).toPandas()
    table = tiers.toPandas()
    for (tier, balanced), part in got.groupby(["tier", "balanced"]):
        source = table[table.tier == tier].set_index("subject_id")
        smaller = source.outcome.value_counts().min()
        for _, rows in part.groupby("imputer"):
            classes = source.outcome[rows.subject_id].value_counts()
            assert rows.subject_id.is_unique
            assert (classes == smaller).all() if balanced else len(rows) == len(source)
            held = rows[rows.held_out].outcome_encoded.value_counts()
            assert all(held.get(code, 0) == int(0.2 * classes[name]) for code, name in enumerate(presets.OUTCOMES))
            before = source.loc[rows.subject_id, FEATURES].to_numpy(float)
            after = rows[FEATURES].to_numpy(float)
            assert (after == before)[~np.isnan(before)].all()
            assert not np.isnan(after[:, ~np.isnan(source[FEATURES].to_numpy(float)).all(0)]).any()
    assert set(got.tier) == {5, 10} | ({2} & set(table.tier))

    got = prediction.rebalanced_datasets(tiers, str(tmp_path / "b")).toPandas()
    for (tier, how), rows in got.groupby(["tier", "sampling"]):
        sizes = table[table.tier == tier].outcome.value_counts()
        assert rows.outcome.value_counts().tolist() == [sizes.min() if how == "downsample" else sizes.max()] * 2
        assert sorted(rows.position) == list(range(len(rows)))
        assert how == "oversample" or rows.subject_id.is_unique
    both = table.groupby("tier").outcome.nunique()
    assert set(got.tier) == set(both[both == 2].index)
