"""Reports that compare whole studies in the trial ledger.

They answer which choice matters most for the reconstruction error, and whether the imputers
that rebuild values best are also those that predict the outcome best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.operators.ledger import (DOWNSTREAM_LEADERBOARD_SQL, ERROR_LEADERBOARD_SQL, distinct_rows,
                                     downstream_leaderboard, error_leaderboard)

FACTORS = ["feature", "imputer", "mechanism", "level"]


def error_drivers(ledger: DataFrame) -> DataFrame:
    """How much of the spread in normalised error goes with each factor, one row per factor.

    ``explained_share`` is the squares between the factor's groups by all squares, from 0 to 1;
    it is null when all scores are equal. Scores that are null or NaN play no part.
    """
    scores = distinct_rows(ledger).where(
        (F.col("study") == "reconstruction") & (F.col("metric") == "nmae") & F.col("feature").isNotNull()
        & F.col("value").isNotNull() & ~F.isnan("value"))
    values = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("group")) for f in FACTORS])
    groups = scores.select(F.explode(values).alias("g"), "value").groupBy("g.factor", "g.group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    # A window holds one row for each value of a factor.
    every = Window.partitionBy("factor")
    overall = F.sum(F.col("n") * F.col("mean")).over(every) / F.sum("n").over(every)
    between = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("overall"), 2))
    within = F.sum(F.col("n") * F.col("variance"))
    found = groups.withColumn("overall", overall).groupBy("factor").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("scores"),
        F.when(F.min("low") < F.max("high"), between / (between + within)).alias("explained_share"),
        F.min("mean").alias("lowest_mean"), F.max("mean").alias("highest_mean"))
    factors = ledger.sparkSession.createDataFrame([(f,) for f in FACTORS], "factor string")
    return factors.join(found, "factor", "left").fillna(0, ["groups", "scores"])


def error_against_prediction(ledger: DataFrame) -> DataFrame:
    """Each imputer's mean rank by reconstruction error and by AUC; 1 is best in both.

    An imputer that only one study has keeps a null rank for the other. A negative ``rank_gap``
    means that it predicts better than its errors suggest.
    """
    none = F.lit(None).cast("int")
    errors = error_leaderboard(ledger).select("imputer", F.col("rank").alias("error"), none.alias("prediction"))
    # A window holds the imputers of one level.
    by_auc = F.dense_rank().over(Window.partitionBy("level").orderBy(F.desc("mean_auc")))
    predictions = downstream_leaderboard(ledger).select("imputer", none.alias("error"), by_auc.alias("prediction"))
    ranks = errors.unionByName(predictions).groupBy("imputer").agg(
        F.count("error").alias("scenarios"), F.avg("error").alias("error_rank"),
        F.count("prediction").alias("levels"), F.avg("prediction").alias("prediction_rank"))
    return ranks.withColumn("rank_gap", F.col("prediction_rank") - F.col("error_rank"))


# ---- DuckDB statements of the same results, over tables registered under their names ----

_GROUPS_SQL = "\nUNION ALL ".join(
    f"SELECT '{f}' AS factor, CAST({f} AS VARCHAR) AS part, value FROM scores" for f in FACTORS)

ERROR_DRIVERS_SQL = f"""
WITH scores AS (
  SELECT DISTINCT * FROM trial_scores
  WHERE study = 'reconstruction' AND metric = 'nmae' AND feature IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
overall AS (SELECT avg(value) AS mean, var_pop(value) * count(*) AS squares, min(value) = max(value) AS flat FROM scores),
parts AS (SELECT factor, part, count(*) AS n, avg(value) AS mean FROM ({_GROUPS_SQL}) GROUP BY factor, part)
SELECT f.factor, count(p.n) AS groups, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS scores,
       CASE WHEN NOT any_value(o.flat) THEN sum(p.n * (p.mean - o.mean) ** 2) / any_value(o.squares) END AS explained_share,
       min(p.mean) AS lowest_mean, max(p.mean) AS highest_mean
FROM (VALUES {", ".join(f"('{f}')" for f in FACTORS)}) f(factor)
LEFT JOIN parts p ON p.factor = f.factor CROSS JOIN overall o GROUP BY f.factor
"""

ERROR_AGAINST_PREDICTION_SQL = f"""
WITH errors AS (SELECT imputer, count(*) AS scenarios, avg(rank) AS error_rank FROM ({ERROR_LEADERBOARD_SQL}) GROUP BY imputer),
placed AS (
  SELECT imputer, dense_rank() OVER (PARTITION BY level ORDER BY mean_auc DESC) AS place FROM ({DOWNSTREAM_LEADERBOARD_SQL})
),
predictions AS (SELECT imputer, count(*) AS levels, avg(place) AS prediction_rank FROM placed GROUP BY imputer)
SELECT coalesce(e.imputer, p.imputer) AS imputer, coalesce(scenarios, 0) AS scenarios, error_rank,
       coalesce(levels, 0) AS levels, prediction_rank, prediction_rank - error_rank AS rank_gap
FROM errors e FULL JOIN predictions p ON e.imputer IS NOT DISTINCT FROM p.imputer
"""
