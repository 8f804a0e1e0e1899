"""Downstream sweep, refit diagnostics and importance matrix on made-up tier rows."""

from __future__ import annotations

import numpy as np

from lacuna import presets
from lacuna.models import classifier
from lacuna.plans import downstream

ONE_POINT = {"gamma": [0.01], "learning_rate": [0.3], "max_depth": [2], "n_trees": [3]}


def made_up_tiers(spark):
    # Made-up rows of tier 2: death follows heart rate; a few cells are missing to be imputed.
    rng = np.random.default_rng(21)
    cols = presets.IMPUTED_COLUMNS
    rows = []
    for i in range(60):
        heart = float(rng.uniform(50, 150))
        values = {c: float(rng.uniform(1, 100)) for c in cols}
        values.update(heart_rate=heart, anchor_age=int(rng.integers(19, 90)))
        if i % 7 == 0:
            values["sodium"] = None
        rows.append((2, i + 1, "DIED" if heart > 120 else "SURVIVED", *[values[c] for c in cols]))
    schema = "tier int, subject_id long, outcome string, " + ", ".join(
        f"{c} {'int' if c == presets.AGE else 'double'}" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_every_point_once_after_resume_and_rerun(spark, tmp_path):
    tiers = made_up_tiers(spark)
    path = str(tmp_path / "sweep")
    keys = ["tier", "imputer", "param", "undersampled"]

    def run(imputers):
        return downstream.downstream_sweep(tiers, path, tier_limits=[2], imputers=imputers,
                                           trials=1, folds=2, grid=ONE_POINT)

    first = run([("mean", None)]).collect()
    assert sorted((r.imputer, r.undersampled) for r in first) == [("mean", False), ("mean", True)]

    resumed = run([("mean", None), ("median", None)])
    assert resumed.count() == 4 and resumed.select(*keys).distinct().count() == 4
    stored = spark.read.schema(downstream.SCORE_SCHEMA).parquet(path)
    assert stored.count() == 4
    before = {(r.imputer, r.undersampled): r.mean_auc for r in first}
    for r in resumed.where("imputer = 'mean'").collect():
        assert r.mean_auc == before[(r.imputer, r.undersampled)]

    run([("mean", None), ("median", None)])
    assert spark.read.schema(downstream.SCORE_SCHEMA).parquet(path).count() == 4
    for r in resumed.collect():
        assert (r.gamma, r.learning_rate, r.max_depth, r.n_trees) == (0.01, 0.3, 2, 3)
        for m in ("accuracy", "precision", "recall", "f1", "auc"):
            assert 0.0 <= r[f"mean_{m}"] <= 1.0


def test_refit_diagnostics_hold_their_laws(spark):
    settings = classifier.BoostedSettings(n_trees=3, max_depth=2, learning_rate=0.3)
    diag = downstream.refit_diagnostics(made_up_tiers(spark), "mean", 2, None, settings,
                                        folds=2).toPandas()
    assert set(diag["kind"]) == {"fold_metric", "confusion", "roc", "importance"}
    folds = diag[diag["kind"] == "fold_metric"]
    assert sorted(set(folds["x"])) == [0.0, 1.0] and folds["y"].between(0, 1).all()
    conf = diag[diag["kind"] == "confusion"]
    assert conf["x"].sum() == 60
    shares = conf.assign(true=conf["item"].str.split("->").str[0]).groupby("true")["y"].sum()
    assert np.allclose(shares, 1.0)
    roc = diag[diag["kind"] == "roc"]
    assert roc["x"].between(0, 1).all() and roc["y"].between(0, 1).all()
    assert roc["x"].max() == 1.0 and roc["y"].max() == 1.0
    imp = diag[diag["kind"] == "importance"]
    assert abs(imp["y"].sum() - 1.0) < 1e-9


def test_importance_matrix_has_one_column_per_imputer(spark):
    rows = [("mean", 2, "heart_rate", 0.7), ("mean", 2, "sodium", 0.3),
            ("knn", 2, "heart_rate", 0.6), ("knn", 5, "sodium", 1.0)]
    imp = spark.createDataFrame(rows, "imputer string, tier int, feature string, importance double")
    out = downstream.importance_matrix(imp)
    assert out.columns == ["tier", "feature", "knn", "mean"]
    got = {(r.tier, r.feature): (r.knn, r.mean) for r in out.collect()}
    assert got == {(2, "heart_rate"): (0.6, 0.7), (2, "sodium"): (None, 0.3),
                   (5, "sodium"): (1.0, None)}
