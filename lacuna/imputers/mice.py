"""Chained-equation (MICE) imputation.

Linear chains. Each round visits the columns from fewest to most nulls; each column is
regressed, with an intercept, on all other columns (current values) over the rows where it
is observed, and its missing cells are overwritten with the predictions at once. Of equally
good fits the one with the smallest slopes is taken. Start values are column means. It stops
when no row's absolute changes in a round add up to ``tol`` x the largest absolute observed
value, or at the limit of rounds. Chains with different limits are one chain, read earlier.

A regression needs no rows, only the second moments of the filled table where its column is
observed. One aggregate gives them for each missingness pattern (at most 2^d of (d+1)^2 numbers,
however many rows there are). A filled column is a sum of the others, so its moments are the same
sum of theirs. So one task for each dataset solves all rounds of its chain. The regressions, a few
numbers for each round, are then repeated on blocks of rows: once to find the round where the chain
stops, and once to fill the rows.

Tree chains (forest, predictive mean matching) have no such shortcut: they fit one MLlib
model per column and round on the current table, checkpointing the table every round.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.session import materialize, ship_package

# Directions with less than this share of the largest variance count as constant in a regression.
LEAST_VARIANCE = 1e-12
# Partitions that the chains of several datasets are dealt to, so that few share a task.
CHAIN_TASKS = 64


def pattern_column(features: list[str]):
    """Bit j set when column j is null."""
    bits = F.lit(0).cast("long")
    for j, c in enumerate(features):
        bits = bits + F.when(F.col(c).isNull(), F.lit(1 << j)).otherwise(F.lit(0)).cast("long")
    return bits


@dataclass
class LinearChainModel:
    """The regressions of a chain, in the order in which they fill the columns.

    Columns are taken less ``center``, their means, where missing cells start. ``weights`` has for each
    round and each column in ``order`` the weights of all columns, with 0 for itself, and an intercept.
    """

    features: list[str]
    center: np.ndarray
    order: np.ndarray
    weights: np.ndarray

    @property
    def rounds(self) -> int:
        return len(self.weights)

    def fill(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The filled rows, and for each round the most that a row's absolute changes add up to."""
        missing = np.isnan(x).T
        now = np.vstack([np.where(missing, 0.0, x.T - self.center[:, None]), np.ones((1, len(x)))])
        most = np.zeros(self.rounds)
        for t, regressions in enumerate(self.weights):
            change = np.zeros(len(x))
            for j, weights in zip(self.order, regressions):
                new = np.where(missing[j], weights @ now, now[j])
                change += np.abs(new - now[j])
                now[j] = new
            most[t] = change.max(initial=0.0)
        return np.where(missing, now[:-1] + self.center[:, None], x.T).T, most

    def transform(self, df: DataFrame) -> DataFrame:
        return transform_groups(df, [], {(): self}, self.features)


def solve_chain(patterns: np.ndarray, moments: np.ndarray, rounds: int) -> tuple[np.ndarray, ...]:
    """The columns with observed values, their means, the order of regressions and all weights.

    ``moments`` has the sums of products of the columns, with 0 for gaps, and a last column of ones.
    A column without any observed value cannot be regressed or filled: the chain runs over the others.
    """
    d = moments.shape[1] - 1
    observed = ((patterns[:, None] >> np.arange(d)) & 1) == 0
    active = np.flatnonzero((moments[:, d, d, None] * observed).sum(axis=0) > 0)
    keep, observed, d = np.append(active, d), observed[:, active], len(active)
    moments = moments[:, keep][:, :, keep]
    counts = moments[:, d, d] @ observed
    center = moments[:, :d, d].sum(axis=0) / counts
    # Less their means, so that gaps start with 0.
    less = np.tile(np.eye(d + 1), (len(patterns), 1, 1))
    less[:, :d, d] = -center * observed
    filled = np.ascontiguousarray(less @ moments @ less.transpose(0, 2, 1))
    order = np.argsort(-counts, kind="stable")
    order = order[~observed.all(axis=0)[order]]
    gaps, weights = [np.flatnonzero(~observed[:, j]) for j in order], np.zeros((rounds, len(order), d + 1))
    seen = observed.T.astype(np.float64)
    for t in range(rounds):
        for k, j in enumerate(order):
            g = (seen[j] @ filled.reshape(len(patterns), -1)).reshape(d + 1, d + 1)
            mean = g[:d, d] / g[d, d]
            cov = g[:d, :d] / g[d, d] - np.outer(mean, mean)
            if not np.isfinite(cov).all():
                return active, center, order, weights[:t]
            others, beta = np.delete(np.arange(d), j), weights[t, k]
            beta[others] = np.linalg.lstsq(cov[np.ix_(others, others)], cov[others, j], rcond=LEAST_VARIANCE)[0]
            beta[d] = mean[j] - beta[:d] @ mean
            products = (filled[gaps[k]].reshape(-1, d + 1) @ beta).reshape(-1, d + 1)
            products[:, j] = products @ beta
            filled[gaps[k], j, :] = filled[gaps[k], :, j] = products
    return active, center, order, weights


def _by_group(pdf: pd.DataFrame, groups: list[str]):
    for key, part in pdf.groupby(groups, dropna=False, sort=False) if groups else [((), pdf)]:
        yield key if isinstance(key, tuple) else (key,), part


def _largest_changes(data: DataFrame, groups: list[str], models: dict) -> dict:
    """For each group and round, the most that a row's absolute changes add up to."""
    shared, types = data.sparkSession.sparkContext.broadcast(models), dict(data.dtypes)

    def changes(batches):
        for pdf in batches:
            rows = [(*key, t, float(change)) for key, part in _by_group(pdf, groups) if key in shared.value
                    for t, change in enumerate(shared.value[key].fill(
                        part[shared.value[key].features].to_numpy(dtype=np.float64))[1])]
            if rows:
                yield pd.DataFrame(rows, columns=[*groups, "round", "change"])

    schema = ", ".join([*[f"`{g}` {types[g]}" for g in groups], "round long", "change double"])
    found = data.mapInPandas(changes, schema).groupBy(*groups, "round").agg(F.max("change").alias("change"))
    return {(tuple(r[g] for g in groups), r["round"]): r["change"] for r in found.collect()}


def fit_mice_linear_groups(df: DataFrame, groups: list[str], features: list[str] = presets.IMPUTED_COLUMNS,
                           limits: list[int] = [20], tol: float = 1e-3) -> dict[int, dict]:
    """For each limit of rounds, one linear chain per group (e.g. dataset variant).

    All are fitted from one moments aggregate.
    """
    ship_package(df.sparkSession)
    d, types = len(features), dict(df.dtypes)
    data = df.select(*groups, *[F.col(c).cast("double").alias(c) for c in features])
    # Sums of centred squares keep their digits where a mean is large beside its deviation.
    shift = np.array([m or 0.0 for m in data.agg(*[F.avg(c) for c in features]).first()])
    z = [F.coalesce(F.col(c) - float(m), F.lit(0.0)) for c, m in zip(features, shift)] + [F.lit(1.0)]
    upper = np.triu_indices(d + 1)
    moments = data.groupBy(*groups, pattern_column(features).alias("pattern")).agg(
        F.array(*[F.sum(z[i] * z[j]) for i, j in zip(*upper)]).alias("moments"),
        F.max(F.greatest(*[F.abs(c) for c in features])).alias("scale"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((len(pdf), d + 1, d + 1))
        sums[:, upper[0], upper[1]] = sums[:, upper[1], upper[0]] = np.stack(pdf["moments"])
        active, center, order, weights = solve_chain(pdf["pattern"].to_numpy(), sums, max(limits))
        return pd.DataFrame([[*pdf[groups].iloc[0], active, center + shift[active], order, weights.ravel(), len(weights),
                              pdf["scale"].max()]],
                            columns=[*groups, "active", "center", "turns", "weights", "rounds", "scale"])

    schema = ", ".join([*[f"`{g}` {types[g]}" for g in groups], "active array<int>", "center array<double>",
                        "turns array<int>", "weights array<double>", "rounds int", "scale double"])
    dealt = moments.repartition(CHAIN_TASKS, *groups) if groups else moments
    models, thresholds = {}, {}
    for r in dealt.groupBy(*groups).applyInPandas(solve, schema).collect():  # one row for each group
        key = tuple(r[g] for g in groups)
        models[key] = LinearChainModel(
            [features[j] for j in r["active"]], np.array(r["center"], np.float64), np.array(r["turns"], np.int64),
            np.array(r["weights"], np.float64).reshape(r["rounds"], len(r["turns"]), len(r["active"]) + 1))
        thresholds[key] = tol * (r["scale"] or 0.0)
    changes = _largest_changes(data, groups, models)
    rounds = {key: next((t + 1 for t in range(m.rounds) if changes.get((key, t), 0.0) < thresholds[key]), m.rounds)
              for key, m in models.items()}
    return {limit: {key: replace(m, weights=m.weights[:min(limit, rounds[key])]) for key, m in models.items()}
            for limit in limits}


def fit_mice_linear(df: DataFrame, features: list[str] = presets.IMPUTED_COLUMNS,
                    max_iter: int = 20, tol: float = 1e-3) -> LinearChainModel:
    models = fit_mice_linear_groups(df, [], features, [max_iter], tol)[max_iter]
    return models.get((), LinearChainModel([], np.zeros(0), np.zeros(0, np.int64), np.zeros((0, 0, 1))))


def transform_groups(df: DataFrame, groups: list[str], models: dict,
                     features: list[str] = presets.IMPUTED_COLUMNS) -> DataFrame:
    """Fill each group's rows with its chain in one pass; columns a chain lacks stay null."""
    ship_package(df.sparkSession)
    shared, cols = df.sparkSession.sparkContext.broadcast(models), df.columns
    schema = ", ".join(f"`{c}` double" if c in features else f"`{c}` {t}" for c, t in df.dtypes)

    def fill(batches):
        for pdf in batches:
            pdf = pdf.reset_index(drop=True)
            values = pdf[features].to_numpy(dtype=np.float64, copy=True)
            for key, part in _by_group(pdf, groups):
                if key in shared.value:
                    at = np.ix_(part.index, [features.index(c) for c in shared.value[key].features])
                    values[at] = shared.value[key].fill(values[at])[0]
            pdf[features] = values
            yield pdf[cols]

    return df.mapInPandas(fill, schema)


def impute_mice_linear(df: DataFrame, features: list[str] = presets.IMPUTED_COLUMNS,
                       max_iter: int = 20, tol: float = 1e-3) -> DataFrame:
    if df.isEmpty():
        return df.select(*[F.col(c).cast("double").alias(c) if c in features else F.col(c)
                           for c in df.columns])
    data = materialize(df)
    return transform_groups(data, [], fit_mice_linear_groups(data, [], features, [max_iter], tol)[max_iter],
                            features)
