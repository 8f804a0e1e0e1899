"""Mortality classifier: MLlib boosted trees, stratified cross-validation and seeded tuning.

Settings map from the study's boosted-tree search space: learning_rate -> stepSize,
max_depth -> maxDepth, n_trees -> maxIter; gamma has no exact MLlib counterpart (its scale
differs from minInfoGain), so it is recorded but only passed on when ``gamma_as_gain``.
Each fit is a set of distributed Spark jobs. Independent fits (folds, trials) are submitted
from a thread pool so the scheduler runs them concurrently. Scores are computed from the
held-out predictions with ``operators.metrics``, with an explicit positive class.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.operators import metrics, sampling
from lacuna.session import materialize

CLASSIFIER_FEATURES = presets.IMPUTED_COLUMNS
METRICS = ["accuracy", "precision", "recall", "f1", "auc"]


@dataclass(frozen=True)
class BoostedSettings:
    gamma: float = 0.01
    learning_rate: float = 0.1
    max_depth: int = 3
    n_trees: int = 100


def settings_grid(grid: dict = presets.CLASSIFIER_GRID) -> list[BoostedSettings]:
    keys = ["gamma", "learning_rate", "max_depth", "n_trees"]
    return [BoostedSettings(*vals) for vals in product(*[grid[k] for k in keys])]


def sample_settings(trials: int, seed: int = presets.SPLIT_SEED,
                    grid: dict = presets.CLASSIFIER_GRID) -> list[BoostedSettings]:
    """A seeded subset of ``trials`` distinct grid points (the search is configuration only)."""
    points = settings_grid(grid)
    return random.Random(seed).sample(points, min(trials, len(points)))


def usable_features(df: DataFrame, features: list[str] = CLASSIFIER_FEATURES) -> list[str]:
    """Features with at least one value; a column that is null throughout carries nothing."""
    row = df.agg(*[F.count(c).alias(c) for c in features]).first()
    return [c for c in features if row[c]]


def with_label(df: DataFrame, label: str = "outcome", positive: str = "DIED",
               features: list[str] | None = None) -> DataFrame:
    """Adds the 0/1 label (1 = positive class) and the vector of the usable features.

    Rows must be complete in those features (impute first): trees reject missing values.
    """
    features = usable_features(df, features or CLASSIFIER_FEATURES)
    labelled = df.withColumn("_label", (F.col(label) == F.lit(positive)).cast("double"))
    cast = labelled.select(*[F.col(c).cast("double").alias(c) if c in features else F.col(c)
                             for c in labelled.columns])
    return VectorAssembler(inputCols=features, outputCol="_features").transform(cast)


def fit_boosted(train: DataFrame, settings: BoostedSettings, seed: int = presets.SPLIT_SEED,
                gamma_as_gain: bool = False):
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", stepSize=settings.learning_rate,
                        maxDepth=settings.max_depth, maxIter=settings.n_trees, seed=seed,
                        minInfoGain=settings.gamma if gamma_as_gain else 0.0)
    return gbt.fit(train)


def predict(model, df: DataFrame, positive: str = "DIED", negative: str = "SURVIVED") -> DataFrame:
    out = model.transform(df)
    return out.withColumn("probability", vector_to_array("probability")[1]).withColumn(
        "predicted", F.when(F.col("prediction") == 1.0, F.lit(positive)).otherwise(F.lit(negative))
    ).drop("rawPrediction", "prediction", "_features")


def boosted_classifier(df: DataFrame, settings: BoostedSettings = BoostedSettings(),
                       key: str = "subject_id", label: str = "outcome",
                       positive: str = "DIED") -> DataFrame:
    """Fit on all rows and return (key, outcome, predicted, probability of the positive class)."""
    data = materialize(with_label(df, label, positive))
    model = fit_boosted(data, settings)
    return predict(model, data, positive).select(key, label, "predicted", "probability")


def fold_predictions(df: DataFrame, settings: BoostedSettings, folds: int = 5,
                     key: str = "subject_id", label: str = "outcome", positive: str = "DIED",
                     seed: int = presets.SPLIT_SEED, parallelism: int = 4) -> DataFrame:
    """Held-out predictions of each stratified fold, fitted on the other folds."""
    data = materialize(with_label(sampling.stratified_folds(df, folds, label, key, seed),
                                  label, positive))

    def one(k: int) -> DataFrame:
        model = fit_boosted(data.where(F.col("fold") != k), settings, seed)
        return materialize(predict(model, data.where(F.col("fold") == k), positive).select(
            key, label, "fold", "predicted", "probability"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(one, range(folds)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_scores(preds: DataFrame, folds: int, label: str = "outcome",
                positive: str = "DIED") -> DataFrame:
    """Per-fold accuracy, precision, recall, f1 and auc of held-out predictions."""
    per = metrics.classification_metrics(preds, label, "predicted", "fold", positive).where(
        F.col("fold").isNotNull()).select("fold", *metrics.METRIC_NAMES)
    aucs = None
    for k in range(folds):
        a = metrics.roc_auc(preds.where(F.col("fold") == k), label, "probability", positive).select(
            F.lit(k).cast("int").alias("fold"), "auc")
        aucs = a if aucs is None else aucs.unionByName(a)
    return per.join(aucs, "fold", "left")


def summarise(scores: DataFrame) -> DataFrame:
    """Mean and sample std over folds of each metric (one row)."""
    return scores.agg(*[F.avg(m).alias(f"mean_{m}") for m in METRICS],
                      *[F.stddev_samp(m).alias(f"std_{m}") for m in METRICS]).select(
        *[c for m in METRICS for c in (f"mean_{m}", f"std_{m}")])


def cross_validate(df: DataFrame, settings: BoostedSettings = BoostedSettings(), folds: int = 5,
                   key: str = "subject_id", label: str = "outcome", positive: str = "DIED",
                   seed: int = presets.SPLIT_SEED) -> DataFrame:
    preds = fold_predictions(df, settings, folds, key, label, positive, seed)
    return summarise(fold_scores(preds, folds, label, positive))


def tune_classifier(df: DataFrame, trials: int = 20, folds: int = 10, key: str = "subject_id",
                    label: str = "outcome", positive: str = "DIED",
                    seed: int = presets.SPLIT_SEED, grid: dict = presets.CLASSIFIER_GRID,
                    parallelism: int = 4) -> DataFrame:
    """Every trial's settings and fold summary, ranked by mean AUC (first trial wins ties)."""
    spark = df.sparkSession
    data = materialize(df)
    chosen = sample_settings(trials, seed, grid)

    def one(item):
        i, s = item
        summary = cross_validate(data, s, folds, key, label, positive, seed).first().asDict()
        return {"trial": i, **asdict(s), **summary}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(one, enumerate(chosen)))
    schema = ("trial int, gamma double, learning_rate double, max_depth int, n_trees int, "
              + ", ".join(f"mean_{m} double, std_{m} double" for m in METRICS))
    cols = ["trial", "gamma", "learning_rate", "max_depth", "n_trees"] + [
        c for m in METRICS for c in (f"mean_{m}", f"std_{m}")]
    out = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    return out.orderBy(F.desc_nulls_last("mean_auc"), "trial")


def feature_importance(df: DataFrame, settings: BoostedSettings = BoostedSettings(),
                       label: str = "outcome", positive: str = "DIED",
                       features: list[str] = CLASSIFIER_FEATURES) -> DataFrame:
    """(feature, importance) of a fit on all rows; importances sum to 1."""
    used = usable_features(df, features)
    data = materialize(with_label(df, label, positive, used))
    model = fit_boosted(data, settings)
    imp = model.featureImportances.toArray().tolist()
    return df.sparkSession.createDataFrame(list(zip(used, [float(v) for v in imp])),
                                           "feature string, importance double")
