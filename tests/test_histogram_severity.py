"""Histogram densities against NumPy and a hand-worked severity table (rows are made up for the tests)."""

from __future__ import annotations

import numpy as np

from lacuna import presets
from lacuna.operators import profiling, scoring


def test_density_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    series = {("sodium", "original"): rng.normal(140, 5, 300).tolist(),
              ("sodium", "imputed"): rng.uniform(120, 160, 57).tolist() + [None, None],
              ("potassium", "original"): [4.0] * 5,
              ("potassium", "imputed"): [3.0, 3.0, 5.0]}
    rows = [(f, s, v) for (f, s), vals in series.items() for v in vals]
    got = profiling.density_histogram(
        spark.createDataFrame(rows, "feature string, series string, value double")).toPandas()
    assert len(got) == 10 * len(series)
    for (f, s), vals in series.items():
        x = np.array([v for v in vals if v is not None])
        lo, hi = (x.min(), x.max()) if x.min() < x.max() else (x.min() - 0.5, x.max() + 0.5)
        counts, edges = np.histogram(x, bins=10, range=(lo, hi))
        dens, _ = np.histogram(x, bins=10, range=(lo, hi), density=True)
        part = got[(got.feature == f) & (got.series == s)].sort_values("bin")
        assert part["bin"].tolist() == list(range(10))
        assert part["count"].tolist() == counts.tolist()
        np.testing.assert_allclose(part["edge_low"], edges[:-1], rtol=1e-12, atol=1e-12)
        np.testing.assert_allclose(part["edge_high"], edges[1:], rtol=1e-12, atol=1e-12)
        np.testing.assert_allclose(part["density"], dens, rtol=1e-9)
        assert abs(float((part["density"] * (part["edge_high"] - part["edge_low"])).sum()) - 1) < 1e-9


def test_severity_table_hand_worked(spark):
    cols = presets.FEATURE_COLUMNS
    base = dict(mean_arterial_pressure=75.0, heart_rate=145.0, respiratory_rate=8.0,
                pco2_arterial=40.0, po2_arterial=100.0, fio2=60.0, arterial_ph=7.4, sodium=125.0,
                potassium=3.2, creatinine=2.5, hematocrit=47.0, white_blood_cell=0.5,
                hco3_serum=24.0)
    # FiO2 missing: PaO2 = 500 * 0.133 = 66.5 -> 1 point; heart rate 50 falls in no band.
    second = dict(base, fio2=None, po2_arterial=500.0, heart_rate=50.0)
    rows = [(1, "DIED", 60, *[base[c] for c in cols]), (2, "SURVIVED", 80, *[second[c] for c in cols])]
    schema = "subject_id long, outcome string, anchor_age int, " + ", ".join(f"{c} double" for c in cols)
    out = scoring.severity_table(spark.createDataFrame(rows, schema))
    assert "pco2_arterial" not in out.columns and "po2_arterial" not in out.columns
    got = {r.subject_id: r.asDict() for r in out.collect()}
    # FiO2 60 >= 50: A-aDO2 = 0.6 * 713 - 40 / 0.8 - 100 = 277.8 -> 2 points.
    want1 = dict(subject_id=1, outcome="DIED", mean_arterial_pressure=0, heart_rate=3,
                 respiratory_rate=2, fio2=2, arterial_ph=0, sodium=2, potassium=1, creatinine=3,
                 hematocrit=1, white_blood_cell=4, hco3_serum=None, anchor_age=3)
    assert got[1] == want1
    assert got[2] == dict(want1, subject_id=2, outcome="SURVIVED", heart_rate=None, fio2=1,
                          anchor_age=6)


def test_histogram_counts_a_value_on_an_edge_in_the_bin_it_opens(spark):
    rows = [("x", "s", v) for v in (0.0, 3.9, 6.5)]
    got = profiling.density_histogram(spark.createDataFrame(rows, "feature string, series string, value double"))
    for r in got.collect():
        inside = sum(r["edge_low"] <= v < r["edge_high"] or r["bin"] == 9 and v == 6.5 for _, _, v in rows)
        assert r["count"] == inside
