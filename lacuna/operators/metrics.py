"""Scoring imputers and classifiers: masked errors, normalised errors, ROC, fold metrics.

Reconstruction scores pair true and imputed values by (row key, feature), never by position.
Classifier scores work on any table of (label, score) or (label, prediction), so a score
computed anywhere can be evaluated the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.operators.prefix import running_sums
from lacuna.operators.quantiles import exact_quantiles

SCENARIO = ["mechanism", "level"]
RUN = ["mechanism", "level", "imputer", "param"]


def align_truth(masks: DataFrame, imputed: DataFrame, key: str = "subject_id") -> DataFrame:
    """True and imputed value at every masked cell, per (mechanism, level, imputer, param)."""
    masked = masks.where(~F.col("observed")).select(*SCENARIO, key, "feature", "true_value")
    filled = imputed.select(*RUN, key, "feature", F.col("value").alias("imputed_value"))
    out = masked.join(filled, [*SCENARIO, key, "feature"], "inner")
    return out.select(*RUN, key, "feature", "true_value", "imputed_value",
                      F.abs(F.col("imputed_value") - F.col("true_value")).alias("abs_error"))


def masked_mae(aligned: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean absolute error and masked-cell count per feature (and ``by`` columns)."""
    by = by or []
    return aligned.groupBy(*by, "feature").agg(F.count(F.lit(1)).alias("masked"),
                                               F.avg("abs_error").alias("mae"))


def feature_iqr(long: DataFrame, value: str = "value", by: list[str] | None = None) -> DataFrame:
    """Linear-interpolated interquartile range per feature (and ``by`` columns)."""
    by = [*(by or []), "feature"]
    return exact_quantiles(long, by, value, {"q1": 0.25, "q3": 0.75}).select(*by, (F.col("q3") - F.col("q1")).alias("iqr"))


def nmae(mae: DataFrame, truth_long: DataFrame,
         scored: list[str] = presets.SCORED_COLUMNS) -> DataFrame:
    """MAE over the IQR of the whole true column, plus an 'average' row over scored features."""
    iqr = feature_iqr(truth_long)
    per = mae.where(F.col("feature").isin(scored)).join(iqr, "feature", "left").select(
        "feature", "mae", "iqr", F.try_divide("mae", "iqr").alias("nmae"))
    avg = per.agg(F.avg("nmae").alias("nmae")).select(
        F.lit("average").alias("feature"), F.lit(None).cast("double").alias("mae"),
        F.lit(None).cast("double").alias("iqr"), "nmae")
    return per.unionByName(avg)


def nmae_masked_iqr(aligned: DataFrame, scored: list[str] = presets.SCORED_COLUMNS) -> DataFrame:
    """MAE over the IQR of the masked true values of each feature; zero IQR gives null."""
    scored_cells = aligned.where(F.col("feature").isin(scored))
    per = scored_cells.groupBy("feature").agg(F.avg("abs_error").alias("mae")).join(
        feature_iqr(scored_cells, "true_value"), "feature", "left").select("feature", "mae", "iqr",
                     F.when(F.col("iqr") != 0, F.col("mae") / F.col("iqr")).alias("nmae"))
    avg = per.agg(F.avg("nmae").alias("nmae")).select(
        F.lit("average").alias("feature"), F.lit(None).cast("double").alias("mae"),
        F.lit(None).cast("double").alias("iqr"), "nmae")
    return per.unionByName(avg)


def error_table(aligned: DataFrame, truth_long: DataFrame, runs: DataFrame,
                scored: list[str] = presets.SCORED_COLUMNS) -> DataFrame:
    """mae and nmae per (run, scored feature) and an avg_nmae row with feature null per run.

    ``runs`` lists the (mechanism, level, imputer, param) runs; features without masked
    cells get null mae. The IQR is that of the whole true column.
    """
    iqr = feature_iqr(truth_long)
    mae = masked_mae(aligned.where(F.col("feature").isin(scored)), RUN).drop("masked")
    grid = runs.select(*RUN).distinct().select(
        *RUN, F.explode(F.array(*[F.lit(f) for f in scored])).alias("feature"))
    # Null-safe keys: mean and median runs have no parameter (param is null).
    g, m = grid.alias("g"), mae.alias("m")
    keys = [F.col(f"g.{c}").eqNullSafe(F.col(f"m.{c}")) for c in [*RUN, "feature"]]
    per = (g.join(m, keys, "left").select(*[F.col(f"g.{c}") for c in [*RUN, "feature"]],
                                          F.col("m.mae"))
           .join(F.broadcast(iqr), "feature", "left")
           .select(*RUN, "feature", "mae", F.try_divide("mae", "iqr").alias("nmae")))
    avg = per.groupBy(*RUN).agg(F.avg("nmae").alias("avg_nmae")).select(
        *RUN, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("mae"),
        F.lit(None).cast("double").alias("nmae"), "avg_nmae")
    return per.withColumn("avg_nmae", F.lit(None).cast("double")).unionByName(avg)


def mean_ranks(cells: DataFrame, by: list[str], value: str) -> DataFrame:
    """``by, value, rank``: the rank of each distinct value, equal values sharing their mean rank.

    Ranks come from running counts of distinct values, so repeated values are one row.
    """
    counts = cells.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy(*by).orderBy(value)
    return counts.select(*by, value, (F.sum("n").over(upto) - (F.col("n") - 1) / 2).alias("rank"))


def imputer_agreement(cells: DataFrame, settings: list[tuple[str, str | None]]) -> DataFrame:
    """How far two settings' fills of the same masked cells differ, per dataset, feature and pair.

    ``cells`` has true and imputed values per run. ``a`` comes before ``b`` in ``settings``.
    ``error_gap`` is a's mean error less b's; ``rank_correlation`` is null for constant fills.
    """
    place = reduce(lambda rest, k: F.when((F.col("imputer") == settings[k][0]) & F.col("param").eqNullSafe(
        F.lit(settings[k][1])), k).otherwise(rest), range(len(settings)), F.lit(None).cast("int"))
    cells = cells.where("imputed_value is not null").withColumn("setting", place).where("setting is not null")
    cell = [*SCENARIO, "feature", "subject_id"]
    by = [*SCENARIO, "feature", "setting"]
    ranked = cells.join(mean_ranks(cells, by, "imputed_value"), [*by, "imputed_value"])
    fills = F.sort_array(F.collect_list(F.struct("setting", "imputer", "param", F.col("imputed_value").alias("value"),
                                                 "rank", F.abs(F.col("imputed_value") - F.col("true_value")).alias("error"))))
    # A cell has one fill per setting, so its list and its pairs are bounded by the settings.
    pairs = ranked.groupBy(*cell).agg(fills.alias("fills")).select(*cell, "fills", F.explode("fills").alias("a")).select(
        *cell, "a", F.explode(F.filter("fills", lambda b: b["setting"] > F.col("a.setting"))).alias("b"))
    run = [F.col("a.imputer").alias("imputer_a"), F.col("a.param").alias("param_a"),
           F.col("b.imputer").alias("imputer_b"), F.col("b.param").alias("param_b")]
    constant = (F.min("a.value") == F.max("a.value")) | (F.min("b.value") == F.max("b.value"))
    return pairs.groupBy(*SCENARIO, "feature", *run).agg(
        F.count(F.lit(1)).alias("cells"), F.avg(F.abs(F.col("a.value") - F.col("b.value"))).alias("mean_abs_difference"),
        F.when(~constant, F.try_divide(F.covar_pop("a.rank", "b.rank"), F.stddev_pop("a.rank") * F.stddev_pop("b.rank")))
        .alias("rank_correlation"),
        (F.avg("a.error") - F.avg("b.error")).alias("error_gap"))


# ---- classifier scores ---------------------------------------------------------------------

def score_counts(df: DataFrame, label: str, score: str, positive) -> DataFrame:
    """(score, pos, neg) per distinct score; rows with null score are dropped."""
    pos = (F.col(label) == F.lit(positive)).cast("long")
    return df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("score")).agg(
        F.sum(pos).alias("pos"), F.sum(1 - pos).alias("neg"))


def roc_auc(df: DataFrame, label: str = "outcome", score: str = "heart_rate",
            positive="DIED") -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half."""
    counts = running_sums(score_counts(df, label, score, positive), "score", ["neg"])
    part = counts.select("pos", "neg",
                         (F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + 0.5 * F.col("neg")))
                         .alias("w"))
    one = part.agg(F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
                   F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
                   F.sum("w").alias("w"))
    return one.select("positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("w") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def roc_curve(df: DataFrame, label: str = "outcome", score: str = "heart_rate",
              positive="DIED") -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, plus (+inf, 0, 0); shares with score >= t."""
    counts = score_counts(df, label, score, positive)
    tot = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = (tot["P"] or 0), (tot["N"] or 0)
    sums = running_sums(counts, "score", ["pos", "neg"])
    pts = sums.select(
        F.col("score").alias("threshold"),
        F.try_divide(F.lit(N) - (F.col("cum_neg") - F.col("neg")), F.lit(N)).alias("fpr"),
        F.try_divide(F.lit(P) - (F.col("cum_pos") - F.col("pos")), F.lit(P)).alias("tpr"))
    start = df.sparkSession.createDataFrame(
        [(float("inf"), 0.0 if N else None, 0.0 if P else None)],
        "threshold double, fpr double, tpr double")
    return start.unionByName(pts.select(F.col("threshold").cast("double"),
                                        F.col("fpr").cast("double"), F.col("tpr").cast("double")))


def _fold_scores(tp, fp, fn, tn):
    n = tp + fp + fn + tn
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall))
    return (tp + tn) / n, precision, recall, f1


METRIC_NAMES = ["accuracy", "precision", "recall", "f1"]


def classification_metrics(df: DataFrame, label: str = "outcome", predicted: str = "predicted",
                           fold: str = "fold", positive="DIED") -> DataFrame:
    """Accuracy, precision, recall and F1 per fold; a fold-null row with mean and sample std."""
    t = F.col(label) == F.lit(positive)
    p = F.col(predicted) == F.lit(positive)
    counts = df.groupBy(fold).agg(
        F.count_if(t & p).cast("double").alias("tp"), F.count_if(~t & p).cast("double").alias("fp"),
        F.count_if(t & ~p).cast("double").alias("fn"), F.count_if(~t & ~p).cast("double").alias("tn"))
    acc, prec, rec, f1 = _fold_scores(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    per = counts.select(F.col(fold).cast("int").alias("fold"), acc.alias("accuracy"),
                        prec.alias("precision"), rec.alias("recall"), f1.alias("f1"))
    summary = per.agg(*[F.avg(m).alias(m) for m in METRIC_NAMES],
                      *[F.stddev_samp(m).alias(f"std_{m}") for m in METRIC_NAMES]).select(
        F.lit(None).cast("int").alias("fold"), *METRIC_NAMES, *[f"std_{m}" for m in METRIC_NAMES])
    per = per.select("fold", *METRIC_NAMES,
                     *[F.lit(None).cast("double").alias(f"std_{m}") for m in METRIC_NAMES])
    return per.unionByName(summary)


def confusion_matrix(df: DataFrame, label: str = "outcome", predicted: str = "predicted",
                     classes: tuple = presets.OUTCOMES) -> DataFrame:
    """Counts per (true, predicted) class pair, and shares within each true class."""
    spark = df.sparkSession
    pairs = spark.createDataFrame([(a, b) for a in classes for b in classes],
                                  "true_class string, predicted_class string")
    counts = df.groupBy(F.col(label).alias("true_class"),
                        F.col(predicted).alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("count"))
    out = pairs.join(counts, ["true_class", "predicted_class"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("long"))
    totals = out.groupBy("true_class").agg(F.sum("count").alias("_n"))
    return out.join(totals, "true_class").select(
        "true_class", "predicted_class", "count",
        F.when(F.col("_n") > 0, F.col("count") / F.col("_n")).alias("share"))
