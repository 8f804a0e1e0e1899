"""Imputers scored by downstream mortality prediction.

``downstream_score`` imputes one tier, optionally undersamples the majority class, tunes
boosted trees by stratified cross-validation and returns the best trial. ``downstream_sweep``
runs it over tiers x imputer settings x sampling modes and records each point in a results
table as it finishes, so a rerun after a stop skips finished points and every point appears
once. ``refit_best`` reruns the ledger's winning configurations with full diagnostics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.imputers import registry
from lacuna.models import classifier
from lacuna.operators import cleaning, ledger, metrics, sampling
from lacuna.session import materialize

SCORE_COLUMNS = ["tier", "imputer", "param", "undersampled", "gamma", "learning_rate",
                 "max_depth", "n_trees"] + [c for m in classifier.METRICS
                                            for c in (f"mean_{m}", f"std_{m}")]
SCORE_SCHEMA = ("tier int, imputer string, param string, undersampled boolean, gamma double, "
                "learning_rate double, max_depth int, n_trees int, "
                + ", ".join(f"mean_{m} double, std_{m} double" for m in classifier.METRICS))

SWEEP_IMPUTERS = ([("mean", None), ("median", None)] + [("knn", str(k)) for k in presets.KNN_K]
                  + [("mice_linear", str(r)) for r in presets.MICE_LINEAR_ROUNDS])


def imputed_tier(tiers: DataFrame, tier: int, imputer: str, param: str | None) -> DataFrame:
    rows = cleaning.tier(tiers, tier).select("subject_id", "outcome", *presets.IMPUTED_COLUMNS)
    return registry.impute_table(materialize(rows), imputer, param)


def downstream_score(tiers: DataFrame, tier: int, imputer: str, param: str | None = None,
                     undersampled: bool = False, trials: int = 20, folds: int = 10,
                     grid: dict = presets.CLASSIFIER_GRID,
                     seed: int = presets.SPLIT_SEED) -> DataFrame:
    data = imputed_tier(tiers, tier, imputer, param)
    if undersampled:
        data = sampling.undersample(data, seed=seed)
    trials_table = classifier.tune_classifier(data, trials, folds, seed=seed, grid=grid)
    best = trials_table.first()
    spark = tiers.sparkSession
    row = (int(tier), imputer, param, bool(undersampled), best["gamma"], best["learning_rate"],
           best["max_depth"], best["n_trees"],
           *[best[c] for m in classifier.METRICS for c in (f"mean_{m}", f"std_{m}")])
    return spark.createDataFrame([row], SCORE_SCHEMA)


def _point_key(tier, imputer, param, undersampled):
    return (int(tier), imputer, param, bool(undersampled))


def downstream_sweep(tiers: DataFrame, results_path: str, tier_limits=presets.DOWNSTREAM_TIERS,
                     imputers=SWEEP_IMPUTERS, trials: int = 20, folds: int = 10,
                     grid: dict = presets.CLASSIFIER_GRID,
                     seed: int = presets.SPLIT_SEED) -> DataFrame:
    """One row per grid point; points already in ``results_path`` are not run again."""
    spark = tiers.sparkSession
    tiers = materialize(tiers)
    done = set()
    try:
        prior = spark.read.schema(SCORE_SCHEMA).parquet(results_path)
        done = {_point_key(r["tier"], r["imputer"], r["param"], r["undersampled"])
                for r in prior.select("tier", "imputer", "param", "undersampled").collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    for tier in tier_limits:
        for imputer, param in imputers:
            for under in (False, True):
                if _point_key(tier, imputer, param, under) in done:
                    continue
                row = downstream_score(tiers, tier, imputer, param, under, trials, folds, grid,
                                       seed)
                row.write.mode("append").parquet(results_path)
    out = spark.read.schema(SCORE_SCHEMA).parquet(results_path)
    return out.dropDuplicates(["tier", "imputer", "param", "undersampled"])


def best_configurations(trials: DataFrame, available=tuple(registry.IMPUTERS)) -> list[tuple]:
    """(imputer, tier, param) of the best-AUC downstream trial per imputer and tier."""
    board = ledger.downstream_leaderboard(trials).where(F.col("imputer").isin(list(available)))
    return [(r["imputer"], int(r["level"]), r["param_value"]) for r in
            board.select("imputer", "level", "param_value").orderBy("imputer", "level").collect()]


DIAGNOSTIC_SCHEMA = ("imputer string, tier int, param string, kind string, item string, "
                     "x double, y double")


def refit_diagnostics(tiers: DataFrame, imputer: str, tier: int, param: str | None,
                      settings: classifier.BoostedSettings, folds: int = 5) -> DataFrame:
    """Fold metrics, pooled confusion shares, ROC points and importances of one refit."""
    data = imputed_tier(tiers, tier, imputer, param)
    preds = classifier.fold_predictions(data, settings, folds)
    per = classifier.fold_scores(preds, folds)
    tag = [F.lit(imputer).alias("imputer"), F.lit(tier).cast("int").alias("tier"),
           F.lit(param).cast("string").alias("param")]
    fold_rows = per.select(*tag, F.lit("fold_metric").alias("kind"),
                           F.explode(F.array(*[F.struct(F.lit(m).alias("item"),
                                                        F.col("fold").cast("double").alias("x"),
                                                        F.col(m).cast("double").alias("y"))
                                               for m in classifier.METRICS])).alias("s")
                           ).select(*[c for c in ["imputer", "tier", "param", "kind"]], "s.*")
    conf = metrics.confusion_matrix(preds).select(
        *tag, F.lit("confusion").alias("kind"),
        F.concat_ws("->", "true_class", "predicted_class").alias("item"),
        F.col("count").cast("double").alias("x"), F.col("share").alias("y"))
    roc = metrics.roc_curve(preds, score="probability").select(
        *tag, F.lit("roc").alias("kind"), F.col("threshold").cast("string").alias("item"),
        F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    imp = classifier.feature_importance(data, settings).select(
        *tag, F.lit("importance").alias("kind"), F.col("feature").alias("item"),
        F.lit(None).cast("double").alias("x"), F.col("importance").alias("y"))
    return fold_rows.unionByName(conf).unionByName(roc).unionByName(imp)


def refit_best(tiers: DataFrame, trials: DataFrame,
               settings: classifier.BoostedSettings = classifier.BoostedSettings(),
               folds: int = 5) -> DataFrame:
    tiers = materialize(tiers)
    out = None
    for imputer, tier, param in best_configurations(trials):
        part = materialize(refit_diagnostics(tiers, imputer, tier, param, settings, folds))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return tiers.sparkSession.createDataFrame([], DIAGNOSTIC_SCHEMA)
    return out


def refit_importances(tiers: DataFrame, trials: DataFrame,
                      settings: classifier.BoostedSettings = classifier.BoostedSettings()
                      ) -> DataFrame:
    """(imputer, tier, feature, importance) of a fit on each winning imputed tier."""
    tiers = materialize(tiers)
    out = None
    for imputer, tier, param in best_configurations(trials):
        data = imputed_tier(tiers, tier, imputer, param)
        part = materialize(classifier.feature_importance(data, settings).select(
            F.lit(imputer).alias("imputer"), F.lit(tier).cast("int").alias("tier"), "feature",
            "importance"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return tiers.sparkSession.createDataFrame(
            [], "imputer string, tier int, feature string, importance double")
    return out


def importance_matrix(importances: DataFrame) -> DataFrame:
    """Feature x imputer table of importances per tier (one column per imputer)."""
    imputers = sorted(r["imputer"] for r in importances.select("imputer").distinct().collect())
    return importances.groupBy("tier", "feature").pivot("imputer", imputers).agg(
        F.first("importance"))


def sweep_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(path)
