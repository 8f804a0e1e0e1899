"""Keeps a stored feature table up to date with readings that are recorded after it was made.

A feature is the largest reading of the first day, so late readings can be merged into the stored
table without reading the earlier ones again: the larger value stays. Merging a delivery twice
changes nothing more. The values that change show what a prediction at the end of the first day
could not know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.functions.values import hour_offset
from lacuna.operators.readings import WORST_FEATURE_TABLE_SQL, offset_sql, worst_feature_table
from lacuna.operators.reshape import to_long
from lacuna.sources.sinks import read_written, write_table

SUBJECT = ["subject_id", "admittime", "anchor_age", "outcome"]


def split_by_storetime(events: DataFrame, hours: float = presets.WINDOW_HOURS) -> tuple[DataFrame, DataFrame]:
    """Events recorded up to ``hours`` after admission, and all others, also those without a time of recording."""
    early = F.coalesce(hour_offset(F.col("admittime"), F.col("storetime")) <= hours, F.lit(False))
    return events.where(early), events.where(~early)


def merge_features(stored: DataFrame, late_events: DataFrame, features: list[str] = presets.FEATURE_COLUMNS,
                   hours: float = presets.WINDOW_HOURS) -> DataFrame:
    """The stored worst-value table with the late events' readings; new subjects are added."""
    late = worst_feature_table(late_events, hours=hours)
    return stored.unionByName(late).groupBy(*SUBJECT).agg(
        F.min("charttime").alias("charttime"), *[F.max(c).alias(c) for c in features]).select(stored.columns)


def changed_values(before: DataFrame, after: DataFrame, features: list[str] = presets.FEATURE_COLUMNS) -> DataFrame:
    """``subject_id, feature, outcome, known_value, final_value`` of every value that differs."""
    known, final = (to_long(t, ["subject_id", "outcome"], features, name)
                    for t, name in ((before, "known_value"), (after, "final_value")))
    both = final.where("final_value is not null").join(known.drop("outcome"), ["subject_id", "feature"], "left")
    return both.where(~F.col("known_value").eqNullSafe(F.col("final_value"))).select(
        "subject_id", "feature", "outcome", "known_value", "final_value")


def update_feature_table(events: DataFrame, out: str, hours: float = presets.WINDOW_HOURS) -> DataFrame:
    """Write the tables ``known``, ``updated`` and ``changes`` under ``out``; returns the changes.

    ``events`` are cohort events with their ``storetime``.
    """
    early, late = split_by_storetime(events, hours)

    def written(table: DataFrame, name: str) -> DataFrame:
        write_table(table, f"{out}/{name}")
        return read_written(table.sparkSession, f"{out}/{name}", table)

    known = written(worst_feature_table(early, hours=hours), "known")
    updated = written(merge_features(known, late, hours=hours), "updated")
    return written(changed_values(known, updated), "changes")


# ---- DuckDB statement of the same result, over tables registered under their names ----

_EARLY_SQL = WORST_FEATURE_TABLE_SQL.replace(
    "FROM chartevents e", f"FROM (SELECT e.* FROM chartevents e JOIN (SELECT DISTINCT hadm_id, admittime FROM admissions) a "
    f"ON e.hadm_id = a.hadm_id WHERE {offset_sql('a.admittime', 'e.storetime')} <= 24) e")


def _values_sql(table: str) -> str:
    return "\nUNION ALL ".join(f"SELECT subject_id, outcome, '{c}' AS feature, {c} AS value FROM {table}"
                               for c in presets.FEATURE_COLUMNS)


LATE_READING_UPDATE_SQL = f"""
WITH known_table AS ({_EARLY_SQL}), final_table AS ({WORST_FEATURE_TABLE_SQL}),
known AS ({_values_sql("known_table")}), final AS ({_values_sql("final_table")})
SELECT f.subject_id, f.feature, f.outcome, k.value AS known_value, f.value AS final_value
FROM final f LEFT JOIN known k ON f.subject_id = k.subject_id AND f.feature = k.feature
WHERE f.value IS NOT NULL AND f.value IS DISTINCT FROM k.value
"""
