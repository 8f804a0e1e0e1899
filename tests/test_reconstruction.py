"""Reconstruction studies against NumPy and pandas, and a study that goes on after a stop."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lacuna import presets
from lacuna.imputers import registry
from lacuna.operators import completed, metrics
from lacuna.plans import jobs, reconstruction

RUN = ["mechanism", "level", "imputer", "param"]


@pytest.fixture(scope="module")
def study(spark, sf001, tmp_path_factory):
    return jobs.reconstruction_study(spark, sf001, str(tmp_path_factory.mktemp("study")))


@pytest.fixture(scope="module")
def cells(study):
    return study.cells().toPandas()


def nearest_mean(x: np.ndarray, k: int) -> np.ndarray:
    """Fills by the k nearest rows, one cell at a time."""
    low, span = np.nanmin(x, 0), np.nanmax(x, 0) - np.nanmin(x, 0)
    scaled, out = (x - low) / np.where(span > 0, span, 1), x.copy()
    for i, j in zip(*np.nonzero(np.isnan(x))):
        found = []
        for r in np.flatnonzero(~np.isnan(x[:, j])):
            gaps = (scaled[i] - scaled[r])[~np.isnan(scaled[i] - scaled[r])]
            if len(gaps):
                found.append((np.sqrt(x.shape[1] / len(gaps) * (gaps ** 2).sum()).round(12), r))
        out[i, j] = x[[r for _, r in sorted(found)[:k]], j].mean() if found else np.nanmean(x[:, j])
    return out


def test_every_setting_fills_the_same_cells(study, cells):
    assert len(cells) and study.truth.count() == 19
    per_run = cells.groupby(RUN, dropna=False).size().unstack(["imputer", "param"])
    assert per_run.shape[1] == len(registry.DEFAULT_SPECS)
    assert (per_run.nunique(axis=1) == 1).all()
    assert cells.duplicated([*RUN, "subject_id", "feature"]).sum() == 0
    truth = study.truth.toPandas()
    for feature, part in cells.groupby("feature"):
        q1, q3 = np.percentile(truth[feature].astype(float), [25, 75])
        want = (part.imputed_value - part.true_value).abs() / (q3 - q1)
        assert part.scaled_error.isna().all() if feature == presets.AGE else np.allclose(part.scaled_error, want, equal_nan=True)


def test_neighbours_equal_brute_force(study, cells):
    masks = study.masks.where("mechanism = 'mcar' and level = 0.5").toPandas()
    masks["value"] = masks.true_value.where(masks.observed)
    wide = masks.pivot(index="subject_id", columns="feature", values="value").sort_index()
    for k in ("3", "30"):
        want = pd.DataFrame(nearest_mean(wide.to_numpy(float), int(k)), wide.index, wide.columns)
        got = cells[(cells.mechanism == "mcar") & (cells.level == 0.5) & (cells.param == k) & (cells.imputer == "knn")]
        np.testing.assert_allclose(got.imputed_value, [want.at[s, f] for s, f in zip(got.subject_id, got.feature)])


def test_agreement_equals_pandas(spark, study, cells):
    specs = [("mean", None), ("knn", "3"), ("knn", "10"), ("mice_linear", "20")]
    got = metrics.imputer_agreement(study.cells(), specs).toPandas()
    chosen = {s: cells[(cells.imputer == s[0]) & ((cells.param == s[1]) | (s[1] is None))] for s in specs}
    count = 0
    for i, a in enumerate(specs):
        for b in specs[i + 1:]:
            both = chosen[a].merge(chosen[b], on=["mechanism", "level", "subject_id", "feature", "true_value"])
            for (mechanism, level, feature), g in both.groupby(["mechanism", "level", "feature"]):
                x, y, t = g.imputed_value_x, g.imputed_value_y, g.true_value
                row = got[(got.mechanism == mechanism) & (got.level == level) & (got.feature == feature)
                          & (got.imputer_a == a[0]) & (got.imputer_b == b[0]) & (got.param_b == b[1])
                          & ((got.param_a == a[1]) | (a[1] is None))].iloc[0]
                assert row.cells == len(g)
                assert row.mean_abs_difference == pytest.approx((x - y).abs().mean())
                assert row.error_gap == pytest.approx((x - t).abs().mean() - (y - t).abs().mean(), abs=1e-9)
                constant = x.nunique() == 1 or y.nunique() == 1
                assert pd.isna(row.rank_correlation) if constant else row.rank_correlation == pytest.approx(
                    x.rank().corr(y.rank()), abs=1e-9)
                count += 1
    assert count == len(got)


def test_a_stopped_study_goes_on(spark, study, tmp_path, monkeypatch):
    asked, fill = [], reconstruction.impute_scenarios

    def stop_at_neighbours(masks, specs, **more):
        asked.append(specs)
        if specs[0][0] == "knn" and len(asked) < 5:
            raise RuntimeError("stopped")
        return fill(masks, specs, **more)

    monkeypatch.setattr(reconstruction, "impute_scenarios", stop_at_neighbours)
    specs = [("mean", None), ("median", None), ("knn", "3")]
    with pytest.raises(RuntimeError):
        reconstruction.run_study(study.truth, str(tmp_path), specs)
    asked += [None] * 5
    before = len(asked)
    first = reconstruction.run_study(study.truth, str(tmp_path), specs)
    assert asked[before:] == [[("knn", "3")]]
    ledger = spark.read.parquet(f"{tmp_path}/ledger")
    rows = ledger.count()
    assert ledger.select("trial_id").distinct().count() == 12 * 3
    assert ledger.groupBy("trial_id", "feature", "metric").count().where("count > 1").isEmpty()
    again = reconstruction.run_study(study.truth, str(tmp_path), specs)
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == rows
    assert again.errors.exceptAll(first.errors).isEmpty() and again.errors.count() == 12 * 3 * 13


def test_covariances_equal_numpy(study):
    got = completed.imputed_covariance(study.truth, study.filled).toPandas()
    truth, filled = study.truth.toPandas().set_index("subject_id").astype(float), study.filled.toPandas()
    assert len(got) == 12 * len(registry.DEFAULT_SPECS) * 91
    for run, rows in filled.groupby(RUN, dropna=False):
        wide = rows.pivot(index="subject_id", columns="feature", values="value")[truth.columns]
        assert len(wide) == len(truth)
        own = got[(got[RUN].fillna("-") == pd.Series(run, RUN).fillna("-")).all(axis=1)]
        for kind, table in (("true", truth), ("filled", wide)):
            covariance = table.cov(min_periods=len(truth))
            np.testing.assert_allclose(own[f"{kind}_covariance"], [covariance.at[p] for p in zip(own.feature, own.other)], atol=1e-7)
            varies = table.nunique() > 1
            want = table.corr(min_periods=len(truth))
            want = [want.at[a, b] if varies[a] and varies[b] else np.nan for a, b in zip(own.feature, own.other)]
            np.testing.assert_allclose(own[f"{kind}_correlation"], want, atol=1e-7)


def test_constant_single_and_missing_values_have_no_correlation(spark):
    rows = spark.createDataFrame([("a", 1.0, 5.0, None), ("a", 2.0, 5.0, 1.0), ("b", 3.0, 1.0, 2.0)],
                                 "run string, x double, y double, z double")
    got = {(r.run, r.feature, r.other): (r.covariance, r.correlation)
           for r in completed.covariances(rows, ["run"], ["x", "y", "z"]).collect()}
    assert got["a", "x", "x"] == (0.5, pytest.approx(1)) and got["a", "x", "y"] == (0, None)
    assert got["a", "x", "z"] == got["b", "x", "x"] == (None, None)
    assert completed.covariances(rows.limit(0), ["run"], ["x", "y"]).isEmpty()


def points_of(row) -> int:
    """A subject's severity points, band by band."""
    def first(name, value):
        return next((p for low, high, p in presets.SEVERITY_BANDS[name] if low <= value <= high), 0)

    if row.fio2 >= 50:
        total = first("A-aDO2", row.fio2 / 100 * 713 - row.pco2_arterial / 0.8 - row.po2_arterial)
    else:
        total = first("PaO2", row.po2_arterial * 0.133)
    names = ["mean arterial pressure", "heart rate", "respiratory rate", "arterial pH", "sodium", "potassium",
             "creatinine", "white blood cell", "anchor_age"]
    return total + sum(first(name, row[presets.column_name(name)]) for name in names)


def test_severity_equals_band_by_band(study):
    points = completed.filled_severity_points(study.truth, study.filled)
    got = completed.imputed_severity(study.truth, points).toPandas()
    truth = study.truth.toPandas().set_index("subject_id").apply(points_of, axis=1)
    wide = study.filled.toPandas().pivot(index=[*RUN, "subject_id"], columns="feature", values="value")
    want = wide.apply(points_of, axis=1).rename("want").reset_index()
    assert len(got) == len(want) == 12 * len(registry.DEFAULT_SPECS) * len(truth)
    both = got.fillna({"param": "-"}).merge(want.fillna({"param": "-"}), on=[*RUN, "subject_id"])
    assert len(both) == len(want) and (both.filled_points == both.want).all()
    assert (got.true_points == got.subject_id.map(truth)).all()
