"""Imputers against hand-worked values and independent NumPy brute force (made-up rows)."""

from __future__ import annotations

from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from lacuna.imputers import knn, mice, simple, store, trees
from lacuna.operators import neighbours
from lacuna.session import materialize


def frame(spark, arr):
    cols = [f"c{j}" for j in range(arr.shape[1])]
    rows = [(i + 1, *[None if np.isnan(v) else float(v) for v in r]) for i, r in enumerate(arr)]
    return spark.createDataFrame(rows, "subject_id long, " + ", ".join(f"{c} double" for c in cols)), cols


def values(df, cols):
    return np.array([[np.nan if r[c] is None else r[c] for c in cols]
                     for r in df.orderBy("subject_id").collect()])


def test_mean_and_median(spark):
    df, cols = frame(spark, np.array([[1.0], [2.0], [4.0], [9.0], [np.nan]]))
    assert values(simple.impute_mean(df, cols), cols)[-1, 0] == 4.0
    assert values(simple.impute_median(df, cols), cols)[-1, 0] == 3.0


def test_knn_hand_worked(spark):
    df, cols = frame(spark, np.array([[0, 0], [1, 10], [10, 100], [2, np.nan]], dtype=float))
    assert values(knn.impute_knn(df, 2, cols), cols)[-1, 1] == pytest.approx(5.0)


def brute_knn(x, k):
    lo, hi = np.nanmin(x, 0), np.nanmax(x, 0)
    span = np.where(hi > lo, hi - lo, 1.0)
    s = (x - lo) / span
    out = x.copy()
    d = x.shape[1]
    for i in range(len(x)):
        for j in np.flatnonzero(np.isnan(x[i])):
            cand = []
            for r in range(len(x)):
                if r == i or np.isnan(x[r, j]):
                    continue
                both = ~np.isnan(s[i]) & ~np.isnan(s[r])
                if not both.any():
                    continue
                dist = np.sqrt(d / both.sum() * ((s[i, both] - s[r, both]) ** 2).sum())
                cand.append((dist, r + 1, x[r, j]))
            cand.sort()
            out[i, j] = np.mean([c[2] for c in cand[:k]]) if cand else np.nanmean(x[:, j])
    return out


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 4)).round(3)
    x[rng.random(x.shape) < 0.25] = np.nan
    df, cols = frame(spark, x)
    got = values(knn.impute_knn(df, 3, cols, block_rows=16), cols)
    np.testing.assert_allclose(got, brute_knn(x, 3), rtol=1e-9, atol=1e-9)


def test_near_donors_are_found_beyond_the_shortlist_and_across_blocks(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(150, 4)).round(1)
    x[rng.random(x.shape) < 0.3] = np.nan
    x[rng.random(150) < 0.8, 2] = np.nan
    keys = rng.permutation(150)
    unit = (x - np.nanmin(x, 0)) / (np.nanmax(x, 0) - np.nanmin(x, 0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neighbours, "SHORTLIST", 7)
        patch.setattr(neighbours, "MATRIX_CELLS", 3000)
        found = {(r, j): [*zip(np.split(d, np.cumsum(n))[i], np.split(key, np.cumsum(n))[i])]
                 for rows, column, n, d, key, _ in neighbours._search(unit, unit, x, keys, 5)
                 for i, (r, j) in enumerate(zip(rows, column))}
    for r, j in zip(*np.nonzero(np.isnan(x))):
        every = neighbours.distances(np.repeat(unit[r:r + 1], 150, 0), unit)
        want = sorted((d, k) for d, k, v in zip(every, keys, x[:, j]) if np.isfinite(d) and not np.isnan(v))[:5]
        assert found.get((r, j), []) == want
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neighbours, "DONORS_PER_RECEIVER", 1)
        df, cols = frame(spark, x[:60])
        got = values(knn.impute_knn(df, 3, cols, block_rows=16), cols)
    np.testing.assert_allclose(got, brute_knn(x[:60], 3), rtol=1e-9, atol=1e-9)


def test_donors_are_prepared_once_for_all_receivers(monkeypatch):
    x, calls, prepare = np.random.default_rng(4).random((90, 3)), [], neighbours.donor_factors
    x[::2, 0] = np.nan
    monkeypatch.setattr(neighbours, "MATRIX_CELLS", 900)
    monkeypatch.setattr(neighbours, "donor_factors", lambda donors: calls.append(1) or prepare(donors))
    found = list(neighbours._search(x, x, x, np.arange(90), 2))
    assert sum(len(rows) for rows, *_ in found) == 45 and len(found) > 1
    assert len(calls) == 1


def test_mice_hand_worked(spark):
    df, cols = frame(spark, np.array([[1, 3], [2, 5], [3, 7], [4, np.nan]], dtype=float))
    assert values(mice.impute_mice_linear(df, cols), cols)[-1, 1] == pytest.approx(9.0)


def brute_mice(x, max_iter, tol=1e-3):
    miss = np.isnan(x)
    cur = np.where(miss, np.nanmean(x, 0), x)
    order = np.argsort(miss.sum(0), kind="mergesort")
    limit = tol * np.nanmax(np.abs(x))
    for _ in range(max_iter):
        prev = cur.copy()
        for j in order:
            if not miss[:, j].any():
                continue
            others = [c for c in range(x.shape[1]) if c != j]
            obs = ~miss[:, j]
            a = np.hstack([cur[obs][:, others], np.ones((obs.sum(), 1))])
            beta = np.linalg.lstsq(a, cur[obs, j], rcond=None)[0]
            cur[miss[:, j], j] = np.hstack([cur[miss[:, j]][:, others],
                                            np.ones((miss[:, j].sum(), 1))]) @ beta
        if np.abs(cur - prev).sum(1).max() < limit:
            break
    return cur


def test_mice_matches_row_level_chain(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 1))
    x = np.hstack([base * (j + 1) + rng.normal(scale=0.3, size=(60, 1)) for j in range(4)])
    x[rng.random(x.shape) < 0.2] = np.nan
    df, cols = frame(spark, x)
    got = values(mice.impute_mice_linear(df, cols, max_iter=20), cols)
    np.testing.assert_allclose(got, brute_mice(x, 20), rtol=1e-6, atol=1e-6)


def test_more_rounds_of_linear_chains_take_no_more_jobs(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(40, 4)) @ rng.normal(size=(4, 4))
    x[rng.random(x.shape) < 0.3] = np.nan
    df, cols = frame(spark, x)
    df, context, jobs = materialize(df), spark.sparkContext, []
    for rounds in (20, 60):
        context.setJobGroup(f"chain of {rounds} rounds", "")
        model = mice.fit_mice_linear_groups(df, [], cols, [5, rounds], tol=0.0)
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"chain of {rounds} rounds")))
        assert (model[5][()].rounds, model[rounds][()].rounds) == (5, rounds)
        np.testing.assert_allclose(model[rounds][()].fill(x)[0], brute_mice(x, rounds, 0.0), rtol=1e-6, atol=1e-6)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_observed_cells_unchanged_and_no_nulls(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(30, 3))
    x[rng.random(x.shape) < 0.2] = np.nan
    df, cols = frame(spark, x)
    for out in (simple.impute_mean(df, cols), knn.impute_knn(df, 5, cols),
                mice.impute_mice_linear(df, cols)):
        v = values(out, cols)
        assert not np.isnan(v).any()
        np.testing.assert_allclose(v[~np.isnan(x)], x[~np.isnan(x)])


def test_forest_and_matching_laws(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(25, 3))
    x[rng.random(x.shape) < 0.2] = np.nan
    df, cols = frame(spark, x)
    forest = values(trees.impute_mice_forest(df, cols, max_iter=1, n_trees=5), cols)
    match = values(trees.impute_mice_matching(df, cols, max_iter=1, datasets=1, n_trees=5), cols)
    for v in (forest, match):
        assert not np.isnan(v).any()
        np.testing.assert_allclose(v[~np.isnan(x)], x[~np.isnan(x)])
        for j in range(3):
            col = x[:, j][~np.isnan(x[:, j])]
            assert v[:, j].min() >= col.min() - 1e-9 and v[:, j].max() <= col.max() + 1e-9
    for j in range(3):
        observed = set(np.round(x[:, j][~np.isnan(x[:, j])], 9))
        assert set(np.round(match[np.isnan(x[:, j]), j], 9)) <= observed


def test_forest_chain_stops_when_a_round_changes_nothing(spark, monkeypatch):
    rng = np.random.default_rng(14)
    x = rng.normal(size=(20, 2))
    x[:4, 1] = np.nan
    df, cols = frame(spark, x)
    written = []
    monkeypatch.setattr(trees, "materialize", lambda table: written.append(1) or materialize(table))
    # Only one column has gaps, so its second forest has the same inputs as its first.
    filled = values(trees.impute_mice_forest(df, cols, max_iter=6, n_trees=3), cols)
    assert len(written) == 2 + 2
    np.testing.assert_allclose(filled[~np.isnan(x)], x[~np.isnan(x)])


def test_matching_chains_run_side_by_side(spark, monkeypatch):
    df, cols = frame(spark, np.array([[1.0, 2.0], [3.0, 4.0]]))
    both, chain = Barrier(2, timeout=60), trees._chain

    def meet(*args):
        both.wait()
        return chain(*args)

    monkeypatch.setattr(trees, "_chain", meet)
    filled = trees.impute_mice_matching(df, cols, datasets=2)
    np.testing.assert_array_equal(values(filled, cols), [[1, 2], [3, 4]])


def test_tree_chains_leave_empty_columns_null(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(20, 3))
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 1] = np.nan
    df, cols = frame(spark, x)
    for out in (trees.impute_mice_forest(df, cols, max_iter=2, n_trees=3),
                trees.impute_mice_matching(df, cols, max_iter=2, datasets=1, n_trees=3)):
        v = values(out, cols)
        assert np.isnan(v[:, 1]).all() and not np.isnan(v[:, [0, 2]]).any()
        np.testing.assert_allclose(v[~np.isnan(x)], x[~np.isnan(x)])


def test_stored_model_fills_identically(spark, tmp_path):
    rng = np.random.default_rng(13)
    x = rng.normal(size=(20, 3))
    x[rng.random(x.shape) < 0.2] = np.nan
    df, cols = frame(spark, x)
    for model in (simple.fit_fill(df, "median", cols), mice.fit_mice_linear(df, cols)):
        out = store.reload_and_compare(spark, model, df, str(tmp_path / type(model).__name__))
        assert out.where(~F.col("same")).count() == 0


def test_minmax_round_trip(spark):
    df, cols = frame(spark, np.array([[1.0, 5.0], [3.0, 5.0], [np.nan, 5.0]]))
    model = simple.fit_minmax(df, cols)
    scaled = values(model.transform(df), cols)
    assert scaled[0, 0] == 0.0 and scaled[1, 0] == 1.0 and np.isnan(scaled[2, 0])
    assert (scaled[:, 1] == 0.0).all()
    np.testing.assert_allclose(values(model.inverse(model.transform(df)), cols),
                               values(df, cols))
