"""Named imputers and the scenario-wide imputation of masked datasets.

``impute_scenarios`` fills every (mechanism, level) dataset of a mask table with every named
imputer. Mean and median are computed for all scenarios in one grouped aggregate over the
long table; the fitted imputers (k-NN, chained equations) run per scenario on its wide form.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.imputers.knn import impute_knn, impute_knn_long
from lacuna.imputers.mice import fit_mice_linear_groups, impute_mice_linear, transform_groups
from lacuna.imputers.simple import impute_mean, impute_median
from lacuna.imputers.trees import impute_mice_forest, impute_mice_matching
from lacuna.operators.masking import masked_wide
from lacuna.operators.quantiles import exact_quantiles
from lacuna.operators.reshape import to_long, to_wide
from lacuna.session import materialize

GROUND_TRUTH = "tier_0"

WideImputer = Callable[[DataFrame, str | None], DataFrame]

IMPUTERS: dict[str, WideImputer] = {
    "mean": lambda df, p: impute_mean(df),
    "median": lambda df, p: impute_median(df),
    "knn": lambda df, p: impute_knn(df, k=int(p)),
    "mice_linear": lambda df, p: impute_mice_linear(df, max_iter=int(p)),
    "mice_forest": lambda df, p: impute_mice_forest(df, max_iter=int(p)),
    "mice_matching": lambda df, p: impute_mice_matching(df, max_iter=int(p)),
}

# Settings without trees: each family of them is filled by one search or one chain.
DEFAULT_SPECS = ([("mean", None), ("median", None)]
                 + [("knn", str(k)) for k in presets.KNN_K]
                 + [("mice_linear", str(r)) for r in presets.MICE_LINEAR_ROUNDS])

# The full reconstruction grid; a tree chain fits one forest per column and round.
GRID_SPECS = (DEFAULT_SPECS
              + [("mice_forest", str(r)) for r in presets.MICE_FOREST_ROUNDS]
              + [("mice_matching", str(r)) for r in presets.MICE_MATCHING_ROUNDS])


def impute_table(df: DataFrame, imputer: str, param: str | None = None,
                 dataset: str | None = None) -> DataFrame:
    """Fill one wide table with a named imputer; the complete ground truth is refused."""
    if dataset == GROUND_TRUTH:
        raise ValueError("the ground-truth dataset has no missing cells to impute")
    if imputer not in IMPUTERS:
        raise ValueError(f"unknown imputer {imputer!r}")
    return IMPUTERS[imputer](df, param)


def imputed_long(original: DataFrame, filled: DataFrame, key: str = "subject_id",
                 features: list[str] = presets.IMPUTED_COLUMNS) -> DataFrame:
    """(key, feature, value, imputed) rows: imputed marks cells that were null before."""
    before = to_long(original, [key], features, "before")
    after = to_long(filled, [key], features, "value")
    return before.join(after, [key, "feature"]).select(
        key, "feature", "value", F.col("before").isNull().alias("imputed"))


def _stat_fill(masks: DataFrame, strategy: str, key: str) -> DataFrame:
    observed, cell = masks.where(F.col("observed")), ["mechanism", "level", "feature"]
    # One row per (scenario, feature): bounded by scenarios x features.
    fills = observed.groupBy(*cell).agg(F.avg("true_value").alias("_fill")) if strategy == "mean" else \
        exact_quantiles(observed, cell, "true_value", {"_fill": 0.5})
    out = masks.join(F.broadcast(fills), ["mechanism", "level", "feature"], "left")
    return out.select("mechanism", "level", F.lit(strategy).alias("imputer"),
                      F.lit(None).cast("string").alias("param"), key, "feature",
                      F.when(F.col("observed"), F.col("true_value")).otherwise(F.col("_fill"))
                      .alias("value"))


SCENARIO = ["mechanism", "level"]


def _labelled(long: DataFrame, name: str, param, key: str) -> DataFrame:
    return long.select("mechanism", F.col("level").cast("double").alias("level"),
                       F.lit(name).alias("imputer"), param.cast("string").alias("param"),
                       key, "feature", "value")


def impute_scenarios(masks: DataFrame, specs: list[tuple[str, str | None]] = DEFAULT_SPECS,
                     key: str = "subject_id",
                     features: list[str] = presets.IMPUTED_COLUMNS) -> DataFrame:
    """(mechanism, level, imputer, param, key, feature, value) for every cell of every run.

    The dataset variant is a grouping column: mean and median are one grouped aggregate, k-NN
    is one blocked search for all variants and k, and linear chains are one moments aggregate
    for all variants and limits. Tree chains have no grouped form and run per variant. The mask
    table and every finished family are written once to the checkpoint folder.
    """
    masks = materialize(masks)
    parts = [_stat_fill(masks, name, key) for name, _ in specs if name in ("mean", "median")]
    params = {name: [int(p) for n, p in specs if n == name] for name, _ in specs if name not in ("mean", "median")}
    if params:
        long = masks.select(*SCENARIO, key, "feature",
                            F.when(F.col("observed"), F.col("true_value")).alias("value"))
        wide = materialize(to_wide(long, [*SCENARIO, key], features))
    for name, values in params.items():
        if name == "knn":
            filled = impute_knn_long(wide, values, features, key, groups=SCENARIO)
            parts.append(materialize(_labelled(filled, name, F.col("k"), key)))
        elif name == "mice_linear":
            for limit, models in fit_mice_linear_groups(wide, SCENARIO, features, values).items():
                filled = to_long(transform_groups(wide, SCENARIO, models, features), [*SCENARIO, key], features)
                parts.append(materialize(_labelled(filled, name, F.lit(limit), key)))
        else:
            for mech, level in wide.select(*SCENARIO).distinct().orderBy(*SCENARIO).collect():
                one = masked_wide(masks, mech, level, features, key)
                for value in values:
                    filled = to_long(impute_table(one, name, str(value)), [key], features).select(
                        F.lit(mech).alias("mechanism"), F.lit(level).alias("level"), key, "feature", "value")
                    parts.append(materialize(_labelled(filled, name, F.lit(value), key)))
    if not parts:  # tree chains over an empty mask table
        return _labelled(masks.select("*", F.col("true_value").alias("value")), "", F.lit(None), key).limit(0)
    return reduce(DataFrame.unionByName, parts)
