"""The experiment-data writer on the sf0.01 tables: manifest counts, empty variants, identical reruns."""

from __future__ import annotations

from lacuna import presets
from lacuna.plans import experiment, jobs


def test_manifest_matches_component_queries_and_reruns_identically(spark, sf001, tmp_path):
    out = str(tmp_path / "experiment")
    first = {r.dataset: (r.rows, r.null_cells)
             for r in experiment.prepare_experiment_data(spark, sf001, out).collect()}
    scenarios = [f"{m}_{float(r)}" for m in presets.MECHANISMS for r in presets.RATES]
    tiers = [f"tier_{n}" for n in presets.TIER_LIMITS]
    assert set(first) == {"cohort", "wide", "hourly", *tiers, *scenarios}

    assert first["cohort"][0] == jobs.build_cohort(spark, sf001).count()
    assert first["wide"][0] == jobs.worst_feature_table(spark, sf001).count()
    assert first["hourly"][0] == jobs.hourly_panel(spark, sf001).count()
    by_tier = {r.tier: r["count"] for r in jobs.missingness_tiers(spark, sf001).groupBy("tier").count().collect()}
    for n in presets.TIER_LIMITS:
        assert first[f"tier_{n}"][0] == by_tier.get(n, 0)
    truth_rows, truth_nulls = first["tier_0"]
    assert truth_nulls == 0
    for s in scenarios:
        assert first[s][0] == truth_rows and first[s][1] >= truth_nulls

    again = {r.dataset: (r.rows, r.null_cells)
             for r in experiment.prepare_experiment_data(spark, sf001, out).collect()}
    assert again == first
