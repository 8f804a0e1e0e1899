"""Wide/long reshaping and per-column statistics computed in one aggregate."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, keys: list[str], features: list[str], value_name: str = "value",
            feature_name: str = "feature") -> DataFrame:
    """Unpivot ``features`` into (``keys``..., feature, value) rows, values as doubles."""
    wide = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in features])
    return wide.unpivot(keys, features, feature_name, value_name)


def to_wide(long: DataFrame, keys: list[str], features: list[str], value_name: str = "value",
            feature_name: str = "feature") -> DataFrame:
    """Pivot (keys, feature, value) rows back into one column per feature (values given)."""
    aggs = [F.max(F.when(F.col(feature_name) == f, F.col(value_name))).alias(f) for f in features]
    return long.groupBy(*keys).agg(*aggs)


def column_stats(df: DataFrame, features: list[str],
                 stats: dict[str, Callable[[Column], Column]],
                 feature_name: str = "feature") -> DataFrame:
    """One row per feature with each named statistic, from a single aggregate over ``df``.

    All statistics of all columns are computed in one pass with partial aggregation; the
    one-row result is then turned into rows with ``explode`` (no second scan).
    """
    aggs = [fn(F.col(f)).alias(f"{i}__{s}") for i, f in enumerate(features)
            for s, fn in stats.items()]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias(feature_name),
                              *[F.col(f"{i}__{s}").alias(s) for s in stats])
                     for i, f in enumerate(features)])
    return one.select(F.explode(rows).alias("_r")).select("_r.*")
