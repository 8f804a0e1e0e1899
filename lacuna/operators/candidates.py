"""Looks for further chart items that would make useful features.

A useful item is charted for many patients on their first day, and its readings tell those who
die from those who survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.operators.cohort import BUILD_COHORT_SQL
from lacuna.operators.joins import bounded_broadcast
from lacuna.operators.readings import ITEM_SELECTION_SQL, item_selection, offset_sql, parse_sql, windowed_cohort_events


def highest_readings(chartevents: DataFrame, items: DataFrame, cohort: DataFrame,
                     hours: float = presets.WINDOW_HOURS) -> DataFrame:
    """``itemid, subject_id, outcome, reading``: each subject's largest plausible reading of an item."""
    low, high = presets.GLOBAL_RANGE
    chosen = chartevents.select("itemid", "subject_id", "stay_id", "charttime", "value").join(
        bounded_broadcast(items.select("itemid")), "itemid", "left_semi")
    events = chosen.join(cohort.select("subject_id", "stay_id", "admittime", "outcome"), ["subject_id", "stay_id"])
    return windowed_cohort_events(events, hours).groupBy("itemid", "subject_id", "outcome").agg(
        F.max("value_number").alias("reading")).where(F.col("reading").between(low, high))


def separation(readings: DataFrame) -> DataFrame:
    """Patients, deaths and AUC per item, from running counts of the survivors' readings.

    Readings lie in a fixed range, so their whole parts cut each item into few ordered buckets.
    Counts run inside a bucket first and then over the buckets; no task needs a whole item.
    """
    counts = readings.groupBy("itemid", F.floor("reading").alias("bucket"), "reading").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("outcome") == "DIED").alias("died"),
        F.count_if(F.col("outcome") == "SURVIVED").alias("survived"))

    def below(by: list[str], order: str):
        before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("survived").over(before), F.lit(0))

    buckets = counts.withColumn("below", below(["itemid", "bucket"], "reading")).groupBy("itemid", "bucket").agg(
        F.sum(F.col("died") * (F.col("below") + F.col("survived") / 2)).alias("won"),
        *[F.sum(c).alias(c) for c in ("patients", "died", "survived")])
    won = F.sum(F.col("won") + F.col("died") * F.col("below"))
    return buckets.withColumn("below", below(["itemid"], "bucket")).groupBy("itemid").agg(
        F.sum("patients").alias("patients"), F.sum("died").alias("died"),
        F.try_divide(won, F.sum("died") * F.sum("survived").cast("double")).alias("auc"))


def feature_candidates(chartevents: DataFrame, d_items: DataFrame, mapped: DataFrame, cohort: DataFrame) -> DataFrame:
    """Every numeric chart item of the wanted categories with its coverage of the cohort and its AUC.

    ``mapped`` tells whether the item is a feature already. Items without a reading have no AUC.
    """
    items = item_selection(d_items).groupBy("itemid").agg(F.min("label").alias("label"))
    found = separation(highest_readings(chartevents, items, cohort))
    known = mapped.select("itemid", F.lit(True).alias("mapped")).distinct()
    everyone = cohort.agg(F.countDistinct("subject_id")).scalar()
    return items.join(known, "itemid", "left").join(found, "itemid", "left").fillna(False, ["mapped"]).fillna(
        0, ["patients", "died"]).select(
        "itemid", "label", "mapped", "patients", F.try_divide("patients", everyone).alias("coverage"), "died", "auc")


# ---- DuckDB statement of the same result, over tables registered under their names ----

FEATURE_CANDIDATES_SQL = f"""
WITH cohort AS ({BUILD_COHORT_SQL}),
items AS (SELECT itemid, min(label) AS label FROM ({ITEM_SELECTION_SQL}) GROUP BY itemid),
highest AS (
  SELECT e.itemid, c.subject_id, c.outcome, max({parse_sql('e.value')}) AS reading
  FROM chartevents e JOIN cohort c ON e.subject_id = c.subject_id AND e.stay_id = c.stay_id
  WHERE e.itemid IN (SELECT itemid FROM items) AND {offset_sql('c.admittime', 'e.charttime')} <= 24
  GROUP BY e.itemid, c.subject_id, c.outcome
),
kept AS (SELECT * FROM highest WHERE reading BETWEEN 0.1 AND 999),
pairs AS (
  SELECT d.itemid, avg(CASE WHEN d.reading > s.reading THEN 1.0 WHEN d.reading = s.reading THEN 0.5 ELSE 0.0 END) AS auc
  FROM kept d JOIN kept s ON d.itemid = s.itemid AND d.outcome = 'DIED' AND s.outcome = 'SURVIVED' GROUP BY d.itemid
),
counts AS (SELECT itemid, count(*) AS patients, count(CASE WHEN outcome = 'DIED' THEN 1 END) AS died FROM kept GROUP BY itemid)
SELECT i.itemid, i.label, i.itemid IN (SELECT itemid FROM measurement_items WHERE itemid IS NOT NULL) AS mapped,
       coalesce(c.patients, 0) AS patients,
       coalesce(c.patients, 0) / nullif((SELECT count(DISTINCT subject_id) FROM cohort), 0) AS coverage,
       coalesce(c.died, 0) AS died, p.auc
FROM items i LEFT JOIN counts c ON c.itemid = i.itemid LEFT JOIN pairs p ON p.itemid = i.itemid
"""
