"""Chained imputation with MLlib random forests, optionally with predictive mean matching.

Every round visits the columns from fewest to most nulls. A forest is fitted on the rows
where the column is observed (all other columns as inputs, current values) and predicts the
missing cells. All forests of a chain have the same seed, so rounds change less and less and
the chain can stop; with new seeds chance would move the values in every round. With matching,
a missing cell instead copies the real value of one of the ``candidates`` observed rows whose
predictions are closest to its own, picked by a keyed draw. These are found by their place in
sorted order. ``datasets`` chains with different seeds are averaged per cell. A column without
observed values stays null and is no input to the others. The table is written to the shared
scratch folder after every column, so no forest repeats the predictions before it and a lost
executor recomputes at most one column.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.functions.values import keyed_draw
from lacuna.imputers.simple import fit_fill
from lacuna.operators.nearest_values import nearest_donors
from lacuna.session import materialize


class _ForestModel(RandomForestRegressionModel):
    """A fitted forest that does not list its trees: a wrapper for each takes longer than a small fit."""

    trees = ()


class _Forest(RandomForestRegressor):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


def _order(df: DataFrame, features: list[str]) -> tuple[list[str], list[str]]:
    """Columns with an observed value, and those of them to fill, fewest nulls first."""
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in features]).first()
    observed = [c for c in features if row[c] < row["_n"]]
    return observed, [c for c in sorted(observed, key=lambda c: (row[c], features.index(c))) if row[c]]


def _chain(df: DataFrame, features: list[str], key: str, max_iter: int, tol: float,
           n_trees: int, seed: int, matching: bool, candidates: int) -> DataFrame:
    base = materialize(df.select(key, *[F.col(c).cast("double").alias(c) for c in features]))
    observed, order = _order(base, features)
    miss = {c: f"_m_{i}" for i, c in enumerate(features)}
    current = fit_fill(base, "mean", features).transform(
        base.select(key, *features, *[F.col(c).isNull().alias(miss[c]) for c in features]))
    if not order or len(observed) == 1:
        return current.select(key, *features)
    scale = base.agg(F.greatest(*[F.max(F.abs(c)) for c in features]).alias("m")).first()["m"] or 0.0
    current = materialize(current)
    for rnd in range(max_iter):
        prev = current
        for c in order:
            others = [o for o in observed if o != c]
            assembled = VectorAssembler(inputCols=others, outputCol="_x").transform(current)
            # Trees draw their rows by place, so equal tables must come in equal order.
            known = assembled.where(~F.col(miss[c])).repartition(key).sortWithinPartitions(key)
            model = _Forest(featuresCol="_x", labelCol=c, numTrees=n_trees, seed=seed).fit(known)
            pred = model.transform(assembled).drop("_x")
            if matching:
                donors = pred.where(~F.col(miss[c])).select(
                    F.col(key).alias("key"), F.col("prediction").alias("pred"), F.col(c).alias("value"))
                near = nearest_donors(pred.where(miss[c]).select(F.col("prediction").alias("pred")), donors, candidates)
                draws = F.transform("near", lambda d: F.struct(
                    keyed_draw(seed, f"match:{rnd}:{c}", F.col(key), d["key"]), d["value"].alias("value")))
                pred = pred.join(near.withColumnRenamed("pred", "prediction"), "prediction", "left").withColumn(
                    "_fill", F.array_min(draws)["value"])
                fill = F.coalesce(F.col("_fill"), F.col(c))
            else:
                fill = F.col("prediction")
            current = materialize(pred.withColumn(c, F.when(F.col(miss[c]), fill).otherwise(F.col(c))).select(
                key, *features, *miss.values()))
        delta = current.alias("a").join(prev.alias("b"), key).agg(
            F.array_max(F.array(*[F.max(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}"))) for c in order])).alias("d")
        ).first()["d"] or 0.0
        if delta < tol * scale:
            break
    return current.select(key, *features)


def impute_mice_forest(df: DataFrame, features: list[str] = presets.IMPUTED_COLUMNS,
                       key: str = "subject_id", max_iter: int = 20, tol: float = 1e-3,
                       n_trees: int = 100, seed: int = presets.MICE_SEED) -> DataFrame:
    """Chained random-forest imputation; fills stay within each column's observed range."""
    filled = _chain(df, features, key, max_iter, tol, n_trees, seed, False, 5)
    return _reattach(df, filled, features, key)


def impute_mice_matching(df: DataFrame, features: list[str] = presets.IMPUTED_COLUMNS,
                         key: str = "subject_id", max_iter: int = 20, datasets: int = 2,
                         candidates: int = 5, tol: float = 1e-3, n_trees: int = 100,
                         seed: int = presets.MICE_SEED) -> DataFrame:
    """Predictive mean matching chains, run side by side; the mean over ``datasets`` chains per cell."""
    def one(m: int) -> DataFrame:
        return _chain(df, features, key, max_iter, tol, n_trees, seed + 1000 * m, True, candidates).withColumn(
            "_set", F.lit(m))

    with ThreadPoolExecutor(max_workers=datasets) as pool:
        runs = list(pool.map(one, range(datasets)))
    stacked = runs[0]
    for r in runs[1:]:
        stacked = stacked.unionByName(r)
    pooled = stacked.groupBy(key).agg(*[F.avg(c).alias(c) for c in features])
    return _reattach(df, pooled, features, key)


def _reattach(df: DataFrame, filled: DataFrame, features: list[str], key: str) -> DataFrame:
    others = [c for c in df.columns if c not in features and c != key]
    if not others:
        return filled.select(*[c for c in df.columns])
    return df.select(key, *others).join(filled, key, "inner").select(*df.columns)
