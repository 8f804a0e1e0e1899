"""k-nearest-neighbour imputation with null-aware distances on min-max scaled columns.

For a missing cell of column j, donors are the other rows observing j that share at least
one observed column with the receiver. Distance is sqrt(d / c * sum of squared differences)
over the c shared columns (d = number of columns). The fill is the plain mean of the k
nearest donors' values (all if fewer; ties at the k-th distance go to the smaller key);
a cell without any comparable donor gets the column mean. Scaling only shapes distances,
so the mean is taken over raw values.

The search is exact and runs as a blocked receiver x donor join (``operators.neighbours``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.operators.neighbours import BLOCK_ROWS, nearest_candidates
from lacuna.operators.reshape import to_long, to_wide
from lacuna.session import materialize


def _scaled(df: DataFrame, features: list[str], groups: list[str]) -> DataFrame:
    """Adds s<i> (min-max scaled per group) and v<i> (raw) columns for every feature."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.min(F.col(c).cast("double")).alias(f"_lo{i}"),
                 F.max(F.col(c).cast("double")).alias(f"_hi{i}")]
    if groups:
        # One row per group: bounded by the number of dataset variants.
        joined = df.join(F.broadcast(df.groupBy(*groups).agg(*aggs)), groups)
        bound = {n: F.col(n) for i in range(len(features)) for n in (f"_lo{i}", f"_hi{i}")}
    else:
        row = df.agg(*aggs).first()
        joined = df
        bound = {n: F.lit(row[n]).cast("double") for n in row.asDict()}
    cols = []
    for i, c in enumerate(features):
        lo, hi = bound[f"_lo{i}"], bound[f"_hi{i}"]
        span = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
        cols += [((F.col(c).cast("double") - lo) / span).alias(f"s{i}"),
                 F.col(c).cast("double").alias(f"v{i}")]
    return joined.select(*[c for c in df.columns if c not in features], *cols)


def knn_fills(df: DataFrame, ks: list[int], features: list[str] = presets.IMPUTED_COLUMNS,
              key: str = "subject_id", block_rows: int = BLOCK_ROWS,
              groups: list[str] | None = None) -> DataFrame:
    """(groups, key, feature, fills) for every missing cell that has a comparable donor.

    ``fills`` has a ``k`` and a ``fill`` for each of ``ks``.
    Donors are searched once, for the largest k; smaller ones average the nearest of them.
    """
    groups = groups or []
    # Written once: receivers and donors both read it, and a fresh lineage keeps the two
    # sides of the block join distinct.
    table = materialize(_scaled(df.select(*groups, F.col(key).cast("long").alias(key), *features),
                                features, groups))
    any_null = F.lit(False)
    for i in range(len(features)):
        any_null = any_null | F.col(f"v{i}").isNull()
    scols = [f"s{i}" for i in range(len(features))]
    vcols = [f"v{i}" for i in range(len(features))]
    receivers = table.where(any_null).select(*groups, key, *scols)
    donors = table.select(*groups, key, *scols, *vcols)
    near = nearest_candidates(receivers, donors, key, features, max(ks), block_rows, groups)

    def mean(k: int) -> Column:
        nearest = F.slice("near", 1, k)
        return F.aggregate(nearest, F.lit(0.0), lambda total, donor: total + donor["dvalue"]) / F.size(nearest)

    return near.select(*groups, F.col("rkey").alias(key), "feature", F.array(*[
        F.struct(F.lit(k).alias("k"), mean(k).alias("fill")) for k in ks]).alias("fills"))


def impute_knn_long(df: DataFrame, ks: list[int], features: list[str] = presets.IMPUTED_COLUMNS,
                    key: str = "subject_id", block_rows: int = BLOCK_ROWS,
                    groups: list[str] | None = None) -> DataFrame:
    """(groups, key, feature, k, value) with every missing cell filled; all groups in one plan."""
    groups = groups or []
    df = materialize(df)
    means = df.groupBy(*groups).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features]) \
        if groups else df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features])
    mean_long = to_long(means, groups, features, "mean") if groups else means.unpivot(
        [], features, "feature", "mean")
    fills = knn_fills(df, ks, features, key, block_rows, groups)
    long = to_long(df, [*groups, key], features).join(fills, [*groups, key, "feature"], "left")
    long = long.join(F.broadcast(mean_long), [*groups, "feature"], "left")
    none = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(None).cast("double").alias("fill")) for k in ks])
    long = long.withColumn("f", F.explode(F.coalesce("fills", none)))
    return long.select(*groups, key, "feature", "f.k", F.coalesce("value", "f.fill", "mean").alias("value"))


def impute_knn(df: DataFrame, k: int = 5, features: list[str] = presets.IMPUTED_COLUMNS,
               key: str = "subject_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The table with missing cells filled by their k nearest donors (wide, same columns)."""
    df = materialize(df)
    wide = to_wide(impute_knn_long(df, [k], features, key, block_rows), [key], features)
    others = [c for c in df.columns if c not in features and c != key]
    out = df.select(key, *others).join(wide, key, "inner")
    return out.select(*df.columns)
