"""Column-statistic imputers and the min-max scaler.

Fitting is one aggregate over all columns; the fitted model holds one or two numbers per
column (never rows) and transforms with a single projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.operators.quantiles import column_quantiles


def _one_row(df: DataFrame, aggs: dict) -> dict:
    row = df.agg(*[e.alias(n) for n, e in aggs.items()]).first()
    return row.asDict() if row is not None else {n: None for n in aggs}


@dataclass
class FillModel:
    """Fills each column's nulls with a constant (its mean or median)."""

    strategy: str
    values: dict[str, float | None]
    features: list[str] = field(default_factory=list)

    def transform(self, df: DataFrame) -> DataFrame:
        fill = {c: v for c, v in self.values.items() if v is not None}
        return df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(fill[c])).alias(c)
                           if c in fill else
                           (F.col(c).cast("double").alias(c) if c in self.features else F.col(c))
                           for c in df.columns])

    def parameters(self) -> list[tuple[str, list[float]]]:
        return [(c, [self.values[c]] if self.values[c] is not None else []) for c in self.features]


def fit_fill(df: DataFrame, strategy: str = "mean",
             features: list[str] = presets.IMPUTED_COLUMNS) -> FillModel:
    """Mean, or exact (interpolated) median, of each column's observed values."""
    if strategy == "mean":
        values = _one_row(df, {c: F.avg(F.col(c).cast("double")) for c in features})
    elif strategy == "median":
        values = dict.fromkeys(features) | dict(column_quantiles(df, features, {"median": 0.5}).collect())
    else:
        raise ValueError(f"unknown fill strategy {strategy!r}")
    return FillModel(strategy, values, list(features))


def impute_mean(df: DataFrame, features: list[str] = presets.IMPUTED_COLUMNS) -> DataFrame:
    return fit_fill(df, "mean", features).transform(df)


def impute_median(df: DataFrame, features: list[str] = presets.IMPUTED_COLUMNS) -> DataFrame:
    return fit_fill(df, "median", features).transform(df)


@dataclass
class MinMaxModel:
    """Scales each column to [0, 1] by its observed min and max; a constant column maps to 0."""

    mins: dict[str, float | None]
    maxs: dict[str, float | None]

    def _span(self, c: str) -> float:
        lo, hi = self.mins[c], self.maxs[c]
        return (hi - lo) if (lo is not None and hi is not None and hi != lo) else 1.0

    def scale_column(self, c: str, value=None):
        value = F.col(c) if value is None else value
        if self.mins[c] is None:
            return value.cast("double")
        return (value - F.lit(self.mins[c])) / F.lit(self._span(c))

    def restore_column(self, c: str, value=None):
        value = F.col(c) if value is None else value
        if self.mins[c] is None:
            return value
        return value * F.lit(self._span(c)) + F.lit(self.mins[c])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[self.scale_column(c).alias(c) if c in self.mins else F.col(c)
                           for c in df.columns])

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.select(*[self.restore_column(c).alias(c) if c in self.mins else F.col(c)
                           for c in df.columns])

    def as_arrays(self, features: list[str]):
        import numpy as np
        lo = np.array([self.mins[c] if self.mins[c] is not None else 0.0 for c in features])
        span = np.array([self._span(c) for c in features])
        return lo, span


def fit_minmax(df: DataFrame, features: list[str] = presets.IMPUTED_COLUMNS) -> MinMaxModel:
    aggs = {}
    for i, c in enumerate(features):
        aggs[f"lo{i}"] = F.min(F.col(c).cast("double"))
        aggs[f"hi{i}"] = F.max(F.col(c).cast("double"))
    row = _one_row(df, aggs)
    return MinMaxModel({c: row[f"lo{i}"] for i, c in enumerate(features)},
                       {c: row[f"hi{i}"] for i, c in enumerate(features)})
