"""Cleaning of the wide table, per-row null budgets and the nested missingness tiers.

Every rule is a column expression, so cleaning is one projection fused into the stage that
produced the table. Tiers are made with ``explode`` over the limits a row satisfies, so the
table is read once for all tiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.functions.values import clean_rule, inside_open
from lacuna.operators.reshape import column_stats, to_long


def clean_feature_table(wide: DataFrame, features: list[str] = presets.FEATURE_COLUMNS,
                        global_range: tuple[float, float] = presets.GLOBAL_RANGE,
                        upper_limits: dict[str, float] = presets.UPPER_LIMITS) -> DataFrame:
    """Null sentinel and implausible values: outside the global range, or above a feature limit.

    Values equal to a limit are kept. Applying it twice changes nothing.
    """
    return wide.select(*[clean_rule(F.col(c), c, global_range, upper_limits).alias(c)
                         if c in features else F.col(c) for c in wide.columns])


def null_out_of_range(df: DataFrame, columns: list[str] = presets.IMPUTED_COLUMNS,
                      bounds: tuple[float, float] = presets.BUDGET_RANGE) -> DataFrame:
    """Null values not strictly inside ``bounds``; column types are kept."""
    types = dict(df.dtypes)

    def rule(c: str):
        return inside_open(F.col(c), *bounds).cast(types[c]).alias(c)

    return df.select(*[rule(c) if c in columns else F.col(c) for c in df.columns])


def null_count(columns: list[str]):
    """Number of null cells among ``columns`` of a row."""
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0)).cast("int")


def budgeted(clean: DataFrame, columns: list[str] = presets.IMPUTED_COLUMNS) -> DataFrame:
    """The cleaned table after range nulling, with ``null_count`` over all its columns."""
    df = null_out_of_range(clean, columns)
    return df.withColumn("null_count", null_count(df.columns))


def missing_budget(clean: DataFrame, limit: int = 0) -> DataFrame:
    """Subjects whose row holds at most ``limit`` nulls over all columns (0: ground truth)."""
    return budgeted(clean).where(F.col("null_count") <= limit).select("subject_id", "null_count")


def missingness_tiers(clean: DataFrame, limits: list[int] = presets.TIER_LIMITS,
                      features: list[str] = presets.FEATURE_COLUMNS) -> DataFrame:
    """Nested datasets: a row is in every tier whose limit is at least its null count."""
    df = budgeted(clean)
    tiers = F.filter(F.array(*[F.lit(int(n)) for n in sorted(limits)]),
                     lambda t: t >= F.col("null_count"))
    return df.select(F.explode(tiers).alias("tier"), "subject_id", "null_count", "admittime",
                     "anchor_age", "outcome", *features)


def tier(tiers: DataFrame, limit: int) -> DataFrame:
    """One tier of ``missingness_tiers``, without the tier column."""
    return tiers.where(F.col("tier") == limit).drop("tier")


def missing_mask(clean: DataFrame, columns: list[str] = presets.IMPUTED_COLUMNS) -> DataFrame:
    """Per-cell missing indicator in long form."""
    return to_long(clean, ["subject_id"], columns).withColumn("missing", F.col("value").isNull())


def missingness_dependence(clean: DataFrame, features: list[str] = presets.FEATURE_COLUMNS) -> DataFrame:
    """How each feature's gaps go with the gaps and values of every other feature, age and death.

    The table is read once: each row counts once for every feature, and sums are combined before
    the shuffle. An empty table gives no rows.
    """
    others = [*features, presets.AGE, "died"]
    died = F.coalesce((F.col("outcome") == presets.OUTCOMES[0]).cast("double"), F.lit(0.0)).alias("died")
    rows = clean.select(*features, presets.AGE, died)
    gaps = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).isNull().alias("gap")) for c in features]))
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in others], gaps.alias("g")).select("g.*", *others)
    stats = F.array(*[F.struct(
        F.lit(c).alias("other"), F.count_if(F.col(c).isNull()).alias("other_missing"),
        F.count_if(F.col("gap") & F.col(c).isNull()).alias("both_missing"),
        F.avg(F.when(F.col("gap"), F.col(c))).alias("mean_when_missing"),
        F.avg(F.when(~F.col("gap"), F.col(c))).alias("mean_when_observed"), F.stddev_samp(c).alias("std")) for c in others])
    found = rows.groupBy("feature").agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if("gap").alias("missing"),
                                        stats.alias("s")).select("feature", "n", "missing", F.explode("s").alias("s"))
    n, a, b = F.col("n"), F.col("missing"), F.col("other_missing")
    return found.select("feature", "n", "missing", "s.*").where("feature <> other").select(
        "feature", "other", "missing", "both_missing",
        F.try_divide(n * F.col("both_missing") - a * b, F.sqrt(a * (n - a)) * F.sqrt(b * (n - b))).alias("gap_correlation"),
        "mean_when_missing", "mean_when_observed",
        F.try_divide(F.col("mean_when_missing") - F.col("mean_when_observed"), F.col("std")).alias("difference"))


def feature_ranges(clean: DataFrame, columns: list[str] = presets.IMPUTED_COLUMNS) -> DataFrame:
    """Min, max and mean per column after range nulling, before any row filter."""
    df = null_out_of_range(clean, columns)
    stats = {"min": lambda c: F.min(c).cast("double"), "max": lambda c: F.max(c).cast("double"),
             "mean": F.avg}
    return column_stats(df, columns, stats)


def cleaning_audit(wide: DataFrame, columns: list[str] = presets.IMPUTED_COLUMNS,
                   features: list[str] = presets.FEATURE_COLUMNS) -> DataFrame:
    """Percent missing before cleaning, newly nulled by it, and missing after, per column.

    The cleaned value is recomputed inline, so before and after come from one pass over the
    wide table without a join.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        before = F.col(c)
        after = clean_rule(before, c) if c in features else before
        aggs += [F.count_if(before.isNull()).alias(f"mb_{i}"),
                 F.count_if(before.isNotNull() & after.isNull()).alias(f"rm_{i}"),
                 F.count_if(after.isNull()).alias(f"ma_{i}")]
    one = wide.agg(*aggs)

    def pct(c: str):
        return F.col(c) * 100.0 / F.col("rows")

    rows = F.array(*[F.struct(F.lit(c).alias("feature"), pct(f"mb_{i}").alias("missing_before_pct"),
                              pct(f"rm_{i}").alias("removed_pct"),
                              pct(f"ma_{i}").alias("missing_after_pct"))
                     for i, c in enumerate(columns)])
    return one.select(F.explode(rows).alias("_r")).select("_r.*")


# ---- DuckDB statements of the same results, over tables registered under their names ----

def _wide_sql() -> str:
    from lacuna.operators.readings import WORST_FEATURE_TABLE_SQL
    return WORST_FEATURE_TABLE_SQL


def _clean_expr_sql(c: str) -> str:
    v = f"CASE WHEN {c} BETWEEN {presets.GLOBAL_RANGE[0]} AND {presets.GLOBAL_RANGE[1]} THEN {c} END"
    if c in presets.UPPER_LIMITS:
        v = f"CASE WHEN ({v}) <= {presets.UPPER_LIMITS[c]} THEN {c} END"
    return v


CLEAN_FEATURE_TABLE_SQL = f"""
SELECT subject_id, admittime, anchor_age, outcome, charttime,
  {", ".join(f"{_clean_expr_sql(c)} AS {c}" for c in presets.FEATURE_COLUMNS)}
FROM ({_wide_sql()})
"""

def long_sql(source_sql: str, columns: list[str], key: str = "subject_id") -> str:
    """(key, feature, value) rows of ``columns`` of a statement, nulls kept, for DuckDB."""
    return "\nUNION ALL ".join(
        f"SELECT {key}, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM ({source_sql})"
        for c in columns)


_BUDGET_COLUMNS = ["subject_id", "admittime", "anchor_age", "outcome", "charttime"] + presets.FEATURE_COLUMNS

BUDGETED_SQL = f"""
SELECT subject_id, admittime, CAST(CASE WHEN anchor_age > 0 AND anchor_age < 1000 THEN anchor_age END AS INTEGER) AS anchor_age,
  outcome, charttime,
  {", ".join(f"CASE WHEN {c} > 0 AND {c} < 1000 THEN {c} END AS {c}" for c in presets.FEATURE_COLUMNS)}
FROM ({CLEAN_FEATURE_TABLE_SQL})
"""

BUDGETED_COUNTED_SQL = f"""
SELECT *, CAST({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _BUDGET_COLUMNS)} AS INTEGER) AS null_count
FROM ({BUDGETED_SQL})
"""

MISSING_BUDGET_SQL = f"SELECT subject_id, null_count FROM ({BUDGETED_COUNTED_SQL}) WHERE null_count <= 0"

MISSINGNESS_TIERS_SQL = f"""
SELECT CAST(t.tier AS INTEGER) AS tier, b.subject_id, b.null_count, b.admittime, b.anchor_age, b.outcome,
  {", ".join(f"b.{c}" for c in presets.FEATURE_COLUMNS)}
FROM ({BUDGETED_COUNTED_SQL}) b JOIN (VALUES (0), (2), (5), (10), (12)) t(tier) ON b.null_count <= t.tier
"""

MISSING_MASK_SQL = f"""
SELECT subject_id, feature, value, value IS NULL AS missing FROM (
{long_sql(CLEAN_FEATURE_TABLE_SQL, presets.IMPUTED_COLUMNS)}
)
"""

FEATURE_RANGES_SQL = f"""
SELECT feature, min(value) AS min, max(value) AS max, avg(value) AS mean FROM (
{long_sql(BUDGETED_SQL, presets.IMPUTED_COLUMNS)}
) GROUP BY feature
"""

CLEANING_AUDIT_SQL = f"""
WITH b AS ({long_sql(_wide_sql(), presets.IMPUTED_COLUMNS)}),
a AS ({long_sql(CLEAN_FEATURE_TABLE_SQL, presets.IMPUTED_COLUMNS)})
SELECT b.feature,
  100.0 * count(*) FILTER (WHERE b.value IS NULL) / count(*) AS missing_before_pct,
  100.0 * count(*) FILTER (WHERE b.value IS NOT NULL AND a.value IS NULL) / count(*) AS removed_pct,
  100.0 * count(*) FILTER (WHERE a.value IS NULL) / count(*) AS missing_after_pct
FROM b JOIN a ON a.subject_id = b.subject_id AND a.feature = b.feature GROUP BY b.feature
"""
