"""Cohort building: stays joined to admissions and patients, then filtered to one stay per adult.

Joins are equi-joins on ids. Admissions are delivered with exact repeated rows; rows equal in
``hadm_id`` are copies, so one row per ``hadm_id`` is kept, which also leaves the admissions
hash-partitioned on the join key. Per-subject choices use aggregates with partial (map-side)
combination instead of windows, so a subject with very many stays never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lacuna import presets

STAY_COLUMNS = ["subject_id", "hadm_id", "stay_id", "first_careunit", "last_careunit",
                "intime", "outtime", "los"]


def unique_admissions(admissions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per admission; repeated delivery rows count once."""
    df = admissions.select(*columns) if columns else admissions
    return df.dropDuplicates(["hadm_id"])


def outcome_column(discharge_location, died: str = presets.DEATH_LOCATION):
    """'DIED' when the discharge location equals ``died`` exactly, else 'SURVIVED' (null too)."""
    return F.when(discharge_location == F.lit(died), F.lit("DIED")).otherwise(F.lit("SURVIVED"))


def admin_join(patients: DataFrame, admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Stays inner-joined to their admission (``hadm_id``) and patient (``subject_id``)."""
    adm = unique_admissions(admissions, ["hadm_id", "subject_id", "admittime", "dischtime",
                                         "deathtime", "discharge_location", "admission_type"])
    adm = adm.withColumnRenamed("subject_id", "subject_id_hosp")
    pat = patients.select("subject_id", "anchor_age", "gender", "dod")
    joined = (icustays.select(*STAY_COLUMNS)
              .join(adm, "hadm_id", "inner")
              .join(pat, "subject_id", "inner"))
    return joined.select(
        "stay_id", "subject_id", "hadm_id", "subject_id_hosp", "intime", "outtime", "los",
        "first_careunit", "last_careunit", "admittime", "dischtime", "deathtime",
        "discharge_location", "admission_type", "anchor_age", "gender", "dod")


def adult_filter(df: DataFrame, min_age_exclusive: int = presets.MIN_AGE_EXCLUSIVE,
                 age: str = "anchor_age") -> DataFrame:
    """Rows whose age is strictly above the limit; null age is dropped."""
    return df.where(F.col(age) > min_age_exclusive)


def stay_length_filter(df: DataFrame, days: tuple[float, float] = presets.STAY_DAYS,
                       los: str = "los") -> DataFrame:
    """Rows whose stay length lies in ``days``, both ends inclusive; open stays are dropped."""
    return df.where(F.col(los).between(days[0], days[1]))


def first_stay(stays: DataFrame, key: str = "subject_id",
               order: tuple[str, ...] = ("admittime", "stay_id"),
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Each subject's first stay: smallest ``order`` tuple (earliest admission, then stay id).

    ``min`` over a struct compares its fields in order, so this is one hash aggregate with a
    partial aggregate per input partition: skew-safe, and no sort of a whole subject's rows.
    """
    payload = [c for c in carry if c not in order and c != key]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_f")
    out = stays.groupBy(key).agg(first)
    return out.select(key, *[F.col(f"_f.{c}").alias(c) for c in list(order) + payload])


def outcome_label(admissions: DataFrame, died: str = presets.DEATH_LOCATION) -> DataFrame:
    """One row per admission with its outcome and alphabetical class index (DIED = 0)."""
    adm = unique_admissions(admissions, ["hadm_id", "discharge_location"])
    outcome = outcome_column(F.col("discharge_location"), died)
    return adm.select(
        "hadm_id", outcome.alias("outcome"),
        F.when(outcome == "DIED", 0).otherwise(1).cast("int").alias("outcome_encoded"))


def _joined_stays(patients: DataFrame, admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    adm = unique_admissions(admissions, ["hadm_id", "admittime", "discharge_location"])
    pat = patients.select("subject_id", "anchor_age")
    return (icustays.select("subject_id", "hadm_id", "stay_id", "los")
            .join(adm, "hadm_id", "inner")
            .join(pat, "subject_id", "inner"))


def cohort_steps(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                 min_age_exclusive: int = presets.MIN_AGE_EXCLUSIVE,
                 days: tuple[float, float] = presets.STAY_DAYS) -> list[tuple[str, DataFrame]]:
    """The cohort after each step, in order: joined, adult, first_stay, stay_length."""
    joined = _joined_stays(patients, admissions, icustays)
    adults = adult_filter(joined, min_age_exclusive)
    firsts = first_stay(adults, carry=("stay_id", "hadm_id", "anchor_age", "los",
                                       "discharge_location"))
    kept = stay_length_filter(firsts, days)
    return [("joined", joined), ("adult", adults), ("first_stay", firsts), ("stay_length", kept)]


def build_cohort(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                 min_age_exclusive: int = presets.MIN_AGE_EXCLUSIVE,
                 days: tuple[float, float] = presets.STAY_DAYS,
                 died: str = presets.DEATH_LOCATION) -> DataFrame:
    """One first intensive-care stay per adult subject, with age, stay length and outcome.

    The stay-length rule is applied after the first stay is chosen, so a subject whose first
    stay is too short or too long is dropped rather than moved to a later stay.
    """
    kept = cohort_steps(patients, admissions, icustays, min_age_exclusive, days)[-1][1]
    return kept.select("subject_id", "stay_id", "hadm_id", "admittime", "anchor_age", "los",
                       outcome_column(F.col("discharge_location"), died).alias("outcome"))


def cohort_attrition(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                     min_age_exclusive: int = presets.MIN_AGE_EXCLUSIVE,
                     days: tuple[float, float] = presets.STAY_DAYS) -> DataFrame:
    """Rows left after each cohort step and rows that step removed.

    Each step's count is a separate aggregate over the same lazy plan; the joined stays are
    the only large intermediate and callers may persist them.
    """
    steps = cohort_steps(patients, admissions, icustays, min_age_exclusive, days)
    counted = None
    for order, (name, df) in enumerate(steps, start=1):
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(order).cast("int").alias("step_order"), F.lit(name).alias("step"), "rows")
        counted = row if counted is None else counted.unionByName(row)
    # The window runs over the four step counts only.
    w = F.lag("rows").over(Window.orderBy("step_order"))
    return counted.select("step_order", "step", "rows",
                          F.coalesce(w - F.col("rows"), F.lit(0)).cast("long").alias("dropped"))


ADMISSIONS_ONCE_SQL = "(SELECT DISTINCT * FROM admissions)"

BUILD_COHORT_SQL = f"""
WITH adm AS {ADMISSIONS_ONCE_SQL},
joined AS (
  SELECT s.subject_id, s.hadm_id, s.stay_id, s.los, a.admittime, a.discharge_location, p.anchor_age
  FROM icustays s JOIN adm a ON s.hadm_id = a.hadm_id JOIN patients p ON s.subject_id = p.subject_id
),
adults AS (SELECT * FROM joined WHERE anchor_age > 18),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime, stay_id) AS rn FROM adults
)
SELECT subject_id, stay_id, hadm_id, admittime, anchor_age, los,
       CASE WHEN discharge_location = 'DIED' THEN 'DIED' ELSE 'SURVIVED' END AS outcome
FROM ranked WHERE rn = 1 AND los BETWEEN 0.5 AND 10
"""

ADMIN_JOIN_SQL = f"""
SELECT s.stay_id, s.subject_id, s.hadm_id, a.subject_id AS subject_id_hosp, s.intime, s.outtime, s.los,
       s.first_careunit, s.last_careunit, a.admittime, a.dischtime, a.deathtime, a.discharge_location,
       a.admission_type, p.anchor_age, p.gender, p.dod
FROM icustays s JOIN {ADMISSIONS_ONCE_SQL} a ON s.hadm_id = a.hadm_id JOIN patients p ON s.subject_id = p.subject_id
"""

ADULT_FILTER_SQL = "SELECT subject_id, anchor_age FROM patients WHERE anchor_age > 18"

STAY_LENGTH_FILTER_SQL = "SELECT stay_id, subject_id, los FROM icustays WHERE los BETWEEN 0.5 AND 10"

FIRST_STAY_SQL = f"""
SELECT subject_id, stay_id, hadm_id, admittime, los FROM (
  SELECT s.subject_id, s.stay_id, s.hadm_id, a.admittime, s.los,
         row_number() OVER (PARTITION BY s.subject_id ORDER BY a.admittime, s.stay_id) AS rn
  FROM icustays s JOIN {ADMISSIONS_ONCE_SQL} a ON s.hadm_id = a.hadm_id
) WHERE rn = 1
"""

OUTCOME_LABEL_SQL = f"""
SELECT hadm_id,
       CASE WHEN discharge_location = 'DIED' THEN 'DIED' ELSE 'SURVIVED' END AS outcome,
       CAST(CASE WHEN discharge_location = 'DIED' THEN 0 ELSE 1 END AS INTEGER) AS outcome_encoded
FROM {ADMISSIONS_ONCE_SQL}
"""

COHORT_ATTRITION_SQL = f"""
WITH adm AS {ADMISSIONS_ONCE_SQL},
joined AS (
  SELECT s.subject_id, s.stay_id, s.los, a.admittime, p.anchor_age
  FROM icustays s JOIN adm a ON s.hadm_id = a.hadm_id JOIN patients p ON s.subject_id = p.subject_id
),
adults AS (SELECT * FROM joined WHERE anchor_age > 18),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime, stay_id) rn
                 FROM adults) WHERE rn = 1
),
kept AS (SELECT * FROM firsts WHERE los BETWEEN 0.5 AND 10),
counts AS (
  SELECT 1 AS step_order, 'joined' AS step, count(*) AS rows FROM joined
  UNION ALL SELECT 2, 'adult', count(*) FROM adults
  UNION ALL SELECT 3, 'first_stay', count(*) FROM firsts
  UNION ALL SELECT 4, 'stay_length', count(*) FROM kept
)
SELECT CAST(step_order AS INTEGER) AS step_order, step, rows,
       coalesce(lag(rows) OVER (ORDER BY step_order) - rows, 0) AS dropped
FROM counts
"""
