"""Datasets for mortality prediction from the tiers with real gaps: filled, balanced, shuffled, split.

Every dataset is written under a given folder, one partition each, and replaces its last version.
All choices of rows are keyed draws, so the same seed gives the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.imputers.registry import DEFAULT_SPECS, impute_scenarios
from lacuna.operators import cleaning, sampling
from lacuna.operators.reshape import to_long, to_wide
from lacuna.session import materialize
from lacuna.sources import sinks

Setting = tuple[str, str | None]


def fill_tiers(tiers: DataFrame, limits: list[int], specs: list[Setting] = DEFAULT_SPECS) -> DataFrame:
    """``tier, imputer, param, subject_id`` and the features of every tier, filled by every setting.

    Observed values stay; a feature without any in a tier stays null.
    """
    cells = to_long(tiers.where(F.col("tier").isin(limits)), ["tier", "subject_id"], presets.IMPUTED_COLUMNS, "true_value")
    cells = cells.select(F.lit("real").alias("mechanism"), F.col("tier").cast("double").alias("level"), "subject_id",
                         "feature", "true_value", F.col("true_value").isNotNull().alias("observed"))
    filled = impute_scenarios(cells, specs)
    return to_wide(filled, ["level", "imputer", "param", "subject_id"], presets.IMPUTED_COLUMNS).withColumn(
        "tier", F.col("level").cast("int")).drop("level")


def _has_both_classes(rows: DataFrame) -> bool:
    return len(sampling.class_counts(rows, "outcome")) == 2


def split_tiers(tiers: DataFrame, limits: list[int], seed: int = presets.SPLIT_SEED) -> DataFrame:
    """``tier, balanced, subject_id, outcome_encoded, held_out``: each tier whole and with equal classes."""
    parts = []
    for limit in limits:
        whole = cleaning.tier(tiers, limit).select("subject_id", "outcome")
        datasets = [(False, whole)]
        if _has_both_classes(whole):
            datasets.append((True, sampling.undersample(whole, seed=seed)))
        for balanced, rows in datasets:
            split = sampling.stratified_split(rows, seed=seed)
            parts.append(split.select(
                F.lit(limit).alias("tier"), F.lit(balanced).alias("balanced"), "subject_id",
                (F.col("outcome") != presets.OUTCOMES[0]).cast("int").alias("outcome_encoded"),
                (F.col("split") == "test").alias("held_out")))
    return reduce(DataFrame.unionByName, parts)


def prediction_datasets(tiers: DataFrame, out: str, limits: list[int] = presets.DOWNSTREAM_TIERS,
                        specs: list[Setting] = DEFAULT_SPECS, seed: int = presets.SPLIT_SEED) -> DataFrame:
    """One dataset per tier, imputer setting and balancing, ready for training and testing."""
    tiers = materialize(tiers)
    rows = fill_tiers(tiers, limits, specs).join(split_tiers(tiers, limits, seed), ["tier", "subject_id"]).select(
        "tier", "imputer", "param", "balanced", "subject_id", "outcome_encoded", "held_out", presets.AGE,
        *presets.FEATURE_COLUMNS)
    sinks.write_variants(rows, out, ["tier", "imputer", "param", "balanced"])
    return sinks.read_written(tiers.sparkSession, out, rows)


def rebalanced_datasets(tiers: DataFrame, out: str, limits: list[int] = presets.TIER_LIMITS,
                        seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Each tier with its larger class cut and with its smaller class redrawn, both shuffled.

    A tier that lacks one of the classes has no datasets.
    """
    tiers, columns = materialize(tiers), ["subject_id", "outcome", presets.AGE, *presets.FEATURE_COLUMNS]
    parts = [tiers.limit(0).select("tier", F.lit("").alias("sampling"), F.lit(0).cast("long").alias("position"), *columns)]
    for limit in limits:
        rows = cleaning.tier(tiers, limit).select(*columns)
        if _has_both_classes(rows):
            parts += [sampling.rebalance(rows, mode, seed=seed).select(
                F.lit(limit).alias("tier"), F.lit(mode).alias("sampling"), "position", *columns)
                for mode in ("downsample", "oversample")]
    rows = reduce(DataFrame.unionByName, parts)
    sinks.write_variants(rows, out, ["tier", "sampling"])
    return sinks.read_written(tiers.sparkSession, out, rows)
