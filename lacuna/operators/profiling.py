"""Profiling: per-column summaries, frequencies, duplicates, nulls, bands and densities.

Summaries are single aggregates over all columns at once. Statistics that depend on other
statistics (fences, whiskers, bins, bandwidths) take a first small aggregate, collect it to
the driver (a handful of numbers per column, independent of the row count), and feed it as
literals into a second aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lacuna import presets
from lacuna.operators.quantiles import column_quantiles
from lacuna.operators.reshape import column_stats
from lacuna.session import materialize


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def with_quartiles(df: DataFrame, columns: list[str], stats: dict) -> DataFrame:
    """``column_stats`` with the exact quartiles of every column; null for columns without values."""
    return column_stats(df, columns, stats).join(column_quantiles(df, columns, QUARTILES), "feature", "left")


def numeric_profile(df: DataFrame, columns: list[str] = presets.IMPUTED_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column; nulls ignored."""
    stats = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": lambda c: F.min(c).cast("double"),
             "max": lambda c: F.max(c).cast("double")}
    return with_quartiles(df, columns, stats).select("feature", "count", "mean", "std", "min", *QUARTILES, "max")


def string_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t == "string"]


def category_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Frequency and share of each non-null value of each string column, per table.

    Values are counted in one aggregate per table over the unpivoted string columns; the
    per-column non-null totals are a tiny aggregate joined back by broadcast.
    """
    out = None
    for name, df in tables.items():
        cols = string_columns(df)
        long = df.select(*cols).unpivot([], cols, "column_name", "value").where(
            F.col("value").isNotNull())
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
        totals = df.agg(*[F.count(c).alias(c) for c in cols]).unpivot(
            [], cols, "column_name", "non_null")
        part = counts.join(F.broadcast(totals), "column_name").select(
            F.lit(name).alias("table_name"), "column_name", "value", "occurrences",
            (F.col("occurrences") / F.col("non_null")).alias("share"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """rows, distinct rows (nulls equal nulls) and repeats per table."""
    out = None
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        part = groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        part = part.select(F.lit(name).alias("table_name"),
                           F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                           F.col("distinct_rows").cast("long"),
                           (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long")
                           .alias("repeats"))
        out = part if out is None else out.unionByName(part)
    return out


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column for columns with any, ranked by count (ties by name)."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = one.unpivot(["_rows"], cols, "column_name", "nulls").where(F.col("nulls") > 0)
    # The window ranks one row per column of the table.
    rank = F.row_number().over(Window.orderBy(F.desc("nulls"), "column_name"))
    return long.select("column_name", "nulls", (F.col("nulls") / F.col("_rows")).alias("share"),
                       rank.cast("int").alias("rank"))


def outcome_stats(cohort: DataFrame, outcome: str = "outcome") -> DataFrame:
    """Died and survived counts with death odds (died / survived) and rate, in percent."""
    one = cohort.agg(F.count_if(F.col(outcome) == "DIED").alias("died"),
                     F.count_if(F.col(outcome) == "SURVIVED").alias("survived"))
    return one.select(
        "died", "survived",
        F.try_divide(F.col("died") * 100.0, F.col("survived")).alias("odds_pct"),
        F.try_divide(F.col("died") * 100.0, F.col("died") + F.col("survived")).alias("rate_pct"))


def _collect_stats(df: DataFrame, columns: list[str], stats: dict) -> dict[str, dict]:
    rows = with_quartiles(df, columns, stats).collect()
    return {r["feature"]: r.asDict() for r in rows}


def feature_bounds(df: DataFrame, columns: list[str] = presets.IMPUTED_COLUMNS,
                   k: float = presets.CENTRAL_STDS, fence: float = presets.FENCE_IQRS) -> DataFrame:
    """Mean +/- k std band, Tukey-style fences ``fence`` IQRs out, and counts inside each."""
    df = materialize(df.select(*columns))  # read three times
    base = with_quartiles(df, columns, {"mean": F.avg, "std": F.stddev_samp})
    base = base.select(
        "feature", "mean", "std",
        (F.col("mean") - k * F.col("std")).alias("band_low"),
        (F.col("mean") + k * F.col("std")).alias("band_high"), "q1", "q3",
        (F.col("q1") - fence * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + fence * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    values = {r["feature"]: r.asDict() for r in base.collect()}
    aggs = []
    for i, c in enumerate(columns):
        b = values[c]
        x = F.col(c)
        central = (x >= b["band_low"]) & (x <= b["band_high"]) if b["std"] is not None else F.lit(False)
        below = x < b["lower_fence"] if b["q1"] is not None else F.lit(False)
        above = x > b["upper_fence"] if b["q3"] is not None else F.lit(False)
        aggs += [F.count_if(central).alias(f"c{i}"), F.count_if(below).alias(f"b{i}"),
                 F.count_if(above).alias(f"a{i}")]
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"c{i}").alias("central"),
                              F.col(f"b{i}").alias("below"), F.col(f"a{i}").alias("above"))
                     for i, c in enumerate(columns)])
    counted = counts.select(F.explode(rows).alias("_r")).select("_r.*")
    return base.join(counted, "feature")


def box_summary(df: DataFrame, columns: list[str] = presets.IMPUTED_COLUMNS,
                whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the extreme values within ``whisker`` IQRs, and outlier counts."""
    df = materialize(df.select(*columns))  # read four times
    base = _collect_stats(df, columns, {"n": F.count})
    aggs = []
    for i, c in enumerate(columns):
        b, x = base[c], F.col(c).cast("double")
        if b["n"] == 0:
            lo_ok = hi_ok = F.lit(False)
        else:
            iqr = b["q3"] - b["q1"]
            lo_ok, hi_ok = x >= b["q1"] - whisker * iqr, x <= b["q3"] + whisker * iqr
        aggs += [F.min(F.when(lo_ok, x)).alias(f"lo{i}"), F.max(F.when(hi_ok, x)).alias(f"hi{i}")]
    whiskers = df.agg(*aggs).first()
    aggs = []
    for i, c in enumerate(columns):
        lo, hi, x = whiskers[f"lo{i}"], whiskers[f"hi{i}"], F.col(c)
        out = (x < lo) | (x > hi) if lo is not None else F.lit(False)
        aggs.append(F.count_if(out).alias(f"o{i}"))
    outliers = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("feature"), F.lit(base[c]["n"]).cast("long").alias("n"),
        F.lit(base[c]["q1"]).cast("double").alias("q1"),
        F.lit(base[c]["median"]).cast("double").alias("median"),
        F.lit(base[c]["q3"]).cast("double").alias("q3"),
        F.lit(whiskers[f"lo{i}"]).cast("double").alias("whisker_low"),
        F.lit(whiskers[f"hi{i}"]).cast("double").alias("whisker_high"),
        F.col(f"o{i}").alias("outliers")) for i, c in enumerate(columns) if base[c]["n"] > 0])
    return outliers.select(F.explode(rows).alias("_r")).select("_r.*")


def density_histogram(series: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram per (feature, series) over its own range, as densities.

    ``series`` holds (feature, series, value). Bin i is [edge_i, edge_i+1), the last bin also
    closed; a constant series spans [v - 0.5, v + 0.5]. Every bin appears, empty ones with 0.
    """
    vals = series.where(F.col("value").isNotNull())
    rng = vals.groupBy("feature", "series").agg(F.min("value").alias("vmin"),
                                                F.max("value").alias("vmax"),
                                                F.count(F.lit(1)).alias("n"))
    lo = F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin"))
    hi = F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax"))
    rng = rng.select("feature", "series", "n", lo.alias("lo"), hi.alias("hi"))
    # One row per (feature, series) pair: bounded by the number of features and series.
    width = (F.col("hi") - F.col("lo")) / bins
    near = F.floor((F.col("value") - F.col("lo")) / width).cast("int")
    # The quotient may round across an edge, so values are compared with the edges returned.
    b = (near - (F.col("value") < F.col("lo") + near * width).cast("int")
         + (F.col("value") >= F.col("lo") + (near + 1) * width).cast("int"))
    binned = vals.join(F.broadcast(rng), ["feature", "series"]).select(
        "feature", "series", F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).alias("bin"))
    counts = binned.groupBy("feature", "series", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["feature", "series", "bin"], "left")
    w = (F.col("hi") - F.col("lo")) / bins
    cnt = F.coalesce("count", F.lit(0)).cast("long")
    return out.select(
        "feature", "series", F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * w).alias("edge_low"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("edge_high"),
        cnt.alias("count"), (cnt / (F.col("n") * w)).alias("density"))


KDE_FEATURES = ["mean_arterial_pressure", "pco2_arterial", "po2_arterial", "fio2", "arterial_ph"]


def kernel_density(df: DataFrame, features: list[str] = KDE_FEATURES,
                   points: int = 200) -> DataFrame:
    """Gaussian kernel density on a grid with Scott's bandwidth h = s * n^(-1/5).

    Each value adds its kernel to every grid point of its feature; the sum per (feature,
    point) is a partial aggregate, so the cost is O(n * points) with no shuffle of rows.
    Features with fewer than two values (no bandwidth) are left out.
    """
    stats = {"n": F.count, "s": F.stddev_samp, "vmin": lambda c: F.min(c).cast("double"),
             "vmax": lambda c: F.max(c).cast("double")}
    base = column_stats(df, features, stats).where((F.col("n") > 1) & (F.col("s") > 0))
    base = base.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    base = base.withColumn("start", F.col("vmin") - 3 * F.col("h")).withColumn(
        "step", (F.col("vmax") - F.col("vmin") + 6 * F.col("h")) / (points - 1))
    long = df.select(*features).unpivot([], features, "feature", "v").where(F.col("v").isNotNull())
    # One row per feature: bounded by the number of chosen features.
    joined = long.join(F.broadcast(base.select("feature", "h", "start", "step", "n")), "feature")
    grid = joined.select("feature", "v", "h", "start", "step", "n",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("start") + F.col("point") * F.col("step")
    z = (x - F.col("v")) / F.col("h")
    kern = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = grid.groupBy("feature", "point").agg(
        (F.sum(kern) / (F.first("n") * F.first("h"))).alias("density"),
        F.first(x).alias("x"))
    return dens.select("feature", F.col("point").cast("int"), "x", "density")


# ---- DuckDB statements of the same results, over tables registered under their names ----

def _sql_sources():
    from lacuna.operators.cleaning import CLEAN_FEATURE_TABLE_SQL, MISSINGNESS_TIERS_SQL, long_sql
    truth = f"SELECT * FROM ({MISSINGNESS_TIERS_SQL}) WHERE tier = 0"
    return CLEAN_FEATURE_TABLE_SQL, truth, long_sql


_CLEAN, _TRUTH, _long = _sql_sources()
_NAMES = " UNION ALL ".join(f"SELECT '{c}' AS feature, {i} AS pos"
                            for i, c in enumerate(presets.IMPUTED_COLUMNS))

NUMERIC_PROFILE_SQL = f"""
WITH v AS ({_long(_CLEAN, presets.IMPUTED_COLUMNS)}),
s AS (SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3, max(value) AS max FROM v GROUP BY feature)
SELECT n.feature, coalesce(s.count, 0) AS count, s.mean, s.std, s.min, s.q1, s.median, s.q3, s.max
FROM ({_NAMES}) n LEFT JOIN s ON s.feature = n.feature
"""

_ADM_STRINGS = ["admission_type", "admit_provider_id", "admission_location", "discharge_location",
                "insurance", "language", "marital_status", "race"]
_PAT_STRINGS = ["gender", "anchor_year_group"]

CATEGORY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS occurrences, "
    f"count(*) / sum(count(*)) OVER () AS share FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
    for t, cols in (("admissions", _ADM_STRINGS), ("patients", _PAT_STRINGS)) for c in cols)

DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats"
    for t in ["patients", "admissions", "icustays", "chartevents", "d_items", "measurement_items",
              "trial_scores"])

_EVENT_COLUMNS = ["subject_id", "hadm_id", "stay_id", "caregiver_id", "charttime", "storetime",
                  "itemid", "value", "valueuom", "warning"]

NULL_COUNTS_SQL = f"""
WITH c AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM chartevents" for c in _EVENT_COLUMNS)})
SELECT column_name, nulls, nulls / rows AS share,
       CAST(row_number() OVER (ORDER BY nulls DESC, column_name) AS INTEGER) AS rank
FROM c WHERE nulls > 0
"""


def _cohort_sql():
    from lacuna.operators.cohort import BUILD_COHORT_SQL
    return BUILD_COHORT_SQL


OUTCOME_STATS_SQL = f"""
SELECT count(*) FILTER (WHERE outcome = 'DIED') AS died, count(*) FILTER (WHERE outcome = 'SURVIVED') AS survived,
  CASE WHEN count(*) FILTER (WHERE outcome = 'SURVIVED') > 0
       THEN 100.0 * count(*) FILTER (WHERE outcome = 'DIED') / count(*) FILTER (WHERE outcome = 'SURVIVED') END AS odds_pct,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE outcome = 'DIED') / count(*) END AS rate_pct
FROM ({_cohort_sql()})
"""

FEATURE_BOUNDS_SQL = f"""
WITH v AS ({_long(_TRUTH, presets.IMPUTED_COLUMNS)}),
s AS (SELECT n.feature, avg(v.value) AS mean, stddev_samp(v.value) AS std,
             quantile_cont(v.value, 0.25) AS q1, quantile_cont(v.value, 0.75) AS q3
      FROM ({_NAMES}) n LEFT JOIN v ON v.feature = n.feature GROUP BY n.feature),
b AS (SELECT feature, mean, std, mean - std AS band_low, mean + std AS band_high, q1, q3,
             q1 - 1.1 * (q3 - q1) AS lower_fence, q3 + 1.1 * (q3 - q1) AS upper_fence FROM s)
SELECT b.*, count(*) FILTER (WHERE v.value BETWEEN b.band_low AND b.band_high) AS central,
       count(*) FILTER (WHERE v.value < b.lower_fence) AS below,
       count(*) FILTER (WHERE v.value > b.upper_fence) AS above
FROM b LEFT JOIN v ON v.feature = b.feature
GROUP BY ALL
"""

BOX_SUMMARY_SQL = f"""
WITH v AS (SELECT * FROM ({_long(_CLEAN, presets.IMPUTED_COLUMNS)}) WHERE value IS NOT NULL),
s AS (SELECT feature, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY feature),
w AS (SELECT s.feature, min(v.value) FILTER (WHERE v.value >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_low,
             max(v.value) FILTER (WHERE v.value <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_high
      FROM s JOIN v ON v.feature = s.feature GROUP BY s.feature)
SELECT s.feature, s.n, s.q1, s.median, s.q3, w.whisker_low, w.whisker_high,
       count(*) FILTER (WHERE v.value < w.whisker_low OR v.value > w.whisker_high) AS outliers
FROM s JOIN w ON w.feature = s.feature JOIN v ON v.feature = s.feature
GROUP BY ALL
"""

KERNEL_DENSITY_SQL = f"""
WITH v AS (SELECT * FROM ({_long(_CLEAN, KDE_FEATURES)}) WHERE value IS NOT NULL),
s AS (SELECT feature, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS vmin,
             max(value) AS vmax FROM v GROUP BY feature HAVING count(*) > 1 AND stddev_samp(value) > 0),
g AS (SELECT feature, n, h, p.point, vmin - 3 * h + p.point * (vmax - vmin + 6 * h) / 199 AS x
      FROM s, range(200) p(point))
SELECT g.feature, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * pow((g.x - v.value) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN v ON v.feature = g.feature GROUP BY g.feature, g.point, g.x, g.n, g.h
"""
