"""Compares who is in each missingness tier with the whole cohort.

Dropping incomplete rows can leave other kinds of patients, for example those of one care unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.operators.cleaning import MISSINGNESS_TIERS_SQL
from lacuna.operators.cohort import BUILD_COHORT_SQL, unique_admissions

ATTRIBUTES = ["gender", "race", "insurance", "admission_type", "admission_location", "first_careunit", "outcome"]


def cohort_attributes(cohort: DataFrame, patients: DataFrame, admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """``subject_id`` and the attributes of each cohort subject, from its own admission and stay."""
    stays = icustays.select("stay_id", "first_careunit").dropDuplicates(["stay_id"])
    chosen = unique_admissions(admissions, ["hadm_id", "race", "insurance", "admission_type", "admission_location"])
    return cohort.select("subject_id", "hadm_id", "stay_id", "outcome").join(
        patients.select("subject_id", "gender"), "subject_id").join(chosen, "hadm_id").join(stays, "stay_id").select(
        "subject_id", *ATTRIBUTES)


def tier_representation(attributes: DataFrame, tiers: DataFrame, limits: list[int] = presets.TIER_LIMITS) -> DataFrame:
    """One row per tier, attribute and value: subjects and shares in the cohort and in the tier.

    Null is a value of its own. ``representation`` is the tier's share by the cohort's: 1 is as common.
    Tiers are nested, so each subject is counted once, by the smallest tier that holds it.
    """
    smallest = tiers.groupBy("subject_id").agg(F.min("tier").alias("smallest"))
    values = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES]))
    counted = attributes.join(smallest, "subject_id", "left").select(values.alias("v"), "smallest").groupBy("v").agg(
        F.count(F.lit(1)).alias("cohort_patients"),
        *[F.count_if(F.col("smallest") <= t).alias(f"tier_{t}") for t in limits])
    by_tier = F.explode(F.array(*[F.struct(F.lit(t).cast("int").alias("tier"), F.col(f"tier_{t}").alias("n")) for t in limits]))
    rows = counted.select("v.*", "cohort_patients", by_tier.alias("t")).select(
        "t.tier", "attribute", "value", "cohort_patients", F.col("t.n").alias("tier_patients"))
    # A window holds the distinct values of one attribute.
    every = Window.partitionBy("tier", "attribute")
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.sum(c).over(every))
    rows = rows.withColumn("cohort_share", share("cohort_patients")).withColumn("tier_share", share("tier_patients"))
    return rows.withColumn("representation", F.col("tier_share") / F.col("cohort_share"))


# ---- DuckDB statement of the same result, over tables registered under their names ----

_VALUES_SQL = "\nUNION ALL ".join(f"SELECT subject_id, '{a}' AS attribute, {a} AS value FROM who" for a in ATTRIBUTES)

TIER_REPRESENTATION_SQL = f"""
WITH who AS (
  SELECT c.subject_id, p.gender, a.race, a.insurance, a.admission_type, a.admission_location, s.first_careunit, c.outcome
  FROM ({BUILD_COHORT_SQL}) c JOIN patients p ON c.subject_id = p.subject_id
  JOIN (SELECT DISTINCT * FROM admissions) a ON c.hadm_id = a.hadm_id
  JOIN (SELECT DISTINCT stay_id, first_careunit FROM icustays) s ON c.stay_id = s.stay_id
),
vals AS ({_VALUES_SQL}),
tiers AS (SELECT tier, subject_id FROM ({MISSINGNESS_TIERS_SQL})),
counts AS (
  SELECT CAST(l.tier AS INTEGER) AS tier, v.attribute, v.value, count(*) AS cohort_patients, count(t.subject_id) AS tier_patients
  FROM vals v CROSS JOIN (VALUES (0), (2), (5), (10), (12)) l(tier)
  LEFT JOIN tiers t ON t.tier = l.tier AND t.subject_id = v.subject_id
  GROUP BY l.tier, v.attribute, v.value
),
shares AS (
  SELECT *, cohort_patients / sum(cohort_patients) OVER w AS cohort_share,
         tier_patients / nullif(sum(tier_patients) OVER w, 0) AS tier_share
  FROM counts WINDOW w AS (PARTITION BY tier, attribute)
)
SELECT *, tier_share / cohort_share AS representation FROM shares
"""
