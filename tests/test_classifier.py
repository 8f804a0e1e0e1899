"""Boosted-tree classifier, cross-validation, tuning and importances on a separable made-up table."""

from __future__ import annotations

import numpy as np
import pytest

from lacuna import presets
from lacuna.models import classifier

SMALL = classifier.BoostedSettings(n_trees=5, max_depth=2, learning_rate=0.3)


@pytest.fixture(scope="module")
def separable(spark):
    # Made-up rows: death is decided by heart rate alone; sodium is noise; other features null.
    rng = np.random.default_rng(11)
    heart = rng.uniform(50, 150, 80)
    sodium = rng.uniform(130, 150, 80)
    cols = presets.IMPUTED_COLUMNS
    rows = []
    for i in range(80):
        values = {c: None for c in cols}
        values.update(heart_rate=float(heart[i]), sodium=float(sodium[i]))
        rows.append((i + 1, "DIED" if heart[i] > 110 else "SURVIVED", *[values[c] for c in cols]))
    schema = "subject_id long, outcome string, " + ", ".join(
        f"{c} {'int' if c == presets.AGE else 'double'}" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_cross_validated_scores_are_high_on_held_out_folds(separable):
    row = classifier.cross_validate(separable, SMALL, folds=4).first()
    assert row.mean_accuracy >= 0.9 and row.mean_auc >= 0.95
    for m in classifier.METRICS:
        assert 0.0 <= row[f"mean_{m}"] <= 1.0 and row[f"std_{m}"] >= 0.0


def test_fit_predicts_every_row_with_a_probability(separable):
    out = classifier.boosted_classifier(separable, SMALL).collect()
    assert len(out) == 80
    assert all(0.0 <= r.probability <= 1.0 for r in out)
    assert sum(r.predicted == r.outcome for r in out) >= 76


def test_importance_ranks_the_deciding_feature_first(separable):
    imp = {r.feature: r.importance for r in classifier.feature_importance(separable, SMALL).collect()}
    assert set(imp) == {"heart_rate", "sodium"}
    assert abs(sum(imp.values()) - 1.0) < 1e-9 and imp["heart_rate"] > imp["sodium"]


def test_tuning_ranks_trials_by_mean_auc(separable):
    grid = {"gamma": [0.01], "learning_rate": [0.1, 0.3], "max_depth": [2], "n_trees": [3, 5]}
    out = classifier.tune_classifier(separable, trials=3, folds=2, grid=grid).collect()
    assert len(out) == 3 and len({(r.learning_rate, r.n_trees) for r in out}) == 3
    aucs = [r.mean_auc for r in out]
    assert aucs == sorted(aucs, reverse=True)
