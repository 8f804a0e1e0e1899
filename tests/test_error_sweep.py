"""Masking suite -> imputed datasets -> error table, against a brute-force pandas computation.

The ground truth is made up for the test: 40 complete rows of the 13 measurements and age.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lacuna import presets
from lacuna.imputers import registry
from lacuna.operators import masking, metrics, reshape


def made_up_truth(spark):
    rng = np.random.default_rng(5)
    cols = presets.IMPUTED_COLUMNS
    rows = []
    for i in range(40):
        vals = [float(np.round(rng.normal(50 + 10 * j, 5 + j), 3)) for j in range(len(cols) - 1)]
        rows.append((i + 1, *vals, int(rng.integers(19, 90))))
    schema = "subject_id long, " + ", ".join(
        f"{c} {'int' if c == presets.AGE else 'double'}" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_mean_and_median_sweep_matches_brute_force(spark):
    truth = made_up_truth(spark)
    masks = masking.mask_suite(truth)
    imputed = registry.impute_scenarios(masks, [("mean", None), ("median", None)])
    runs = imputed.select(*metrics.RUN).distinct()
    table = metrics.error_table(metrics.align_truth(masks, imputed),
                                reshape.to_long(truth, ["subject_id"], presets.IMPUTED_COLUMNS),
                                runs).toPandas()

    cells = imputed.toPandas().merge(masks.toPandas(), on=["mechanism", "level", "subject_id", "feature"])
    assert cells["value"].notna().all()
    kept = cells[cells["observed"]]
    assert (kept["value"] == kept["true_value"]).all()
    assert len(cells) == 2 * 12 * 40 * len(presets.IMPUTED_COLUMNS)

    t = truth.toPandas()
    iqr = {f: np.percentile(t[f], 75) - np.percentile(t[f], 25) for f in presets.SCORED_COLUMNS}
    m = masks.toPandas()
    want = {}
    for (mech, level), g in m.groupby(["mechanism", "level"]):
        for imputer, stat in [("mean", pd.Series.mean), ("median", pd.Series.median)]:
            nmaes = []
            for f in presets.SCORED_COLUMNS:
                cf = g[g["feature"] == f]
                fill = stat(cf.loc[cf["observed"], "true_value"])
                masked = cf.loc[~cf["observed"], "true_value"]
                mae = float((masked - fill).abs().mean()) if len(masked) else None
                want[(mech, level, imputer, f)] = mae
                if mae is not None:
                    nmaes.append(mae / iqr[f])
            want[(mech, level, imputer, None)] = float(np.mean(nmaes)) if nmaes else None

    assert len(table) == 2 * 12 * (len(presets.SCORED_COLUMNS) + 1)
    for r in table.itertuples():
        feature = None if pd.isna(r.feature) else r.feature
        expected = want[(r.mechanism, r.level, r.imputer, feature)]
        got = r.avg_nmae if feature is None else r.mae
        if expected is None:
            assert pd.isna(got)
        else:
            assert abs(got - expected) < 1e-9, (r, expected)
            if feature is not None:
                assert abs(r.nmae * iqr[feature] - r.mae) < 1e-9


def test_imputing_the_ground_truth_or_an_unknown_imputer_fails(spark):
    truth = made_up_truth(spark)
    with pytest.raises(ValueError):
        registry.impute_table(truth, "mean", dataset=registry.GROUND_TRUTH)
    with pytest.raises(ValueError):
        registry.impute_table(truth, "no_such_imputer")
