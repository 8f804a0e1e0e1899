"""Chart events to per-subject readings: windows, worst and first values, hourly panels.

The event log is the largest input. Only the used columns are read, the item map (a fixed
catalogue) is broadcast behind a size check, and every per-subject result is a hash
aggregate with partial aggregation, so a subject or item holding a large share of the rows
is pre-combined in every map task before the shuffle. Results that attach an aggregate back
to each reading join the (much smaller) aggregate to the events instead of running a window
over a whole subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.functions.values import clean_rule, hour_floor, hour_offset, parse_number
from lacuna.operators.cohort import unique_admissions
from lacuna.operators.joins import bounded_broadcast

EVENT_COLUMNS = ["subject_id", "hadm_id", "stay_id", "charttime", "storetime", "itemid", "value"]


def mapped_events(chartevents: DataFrame, items: DataFrame,
                  columns: list[str] | None = None) -> DataFrame:
    """Events whose item is in the map, named by their measurement (one inner join)."""
    cols = columns or EVENT_COLUMNS
    return chartevents.select(*cols).join(
        bounded_broadcast(items.select("itemid", "measurement")), "itemid", "inner")


def observation_window(chartevents: DataFrame, admissions: DataFrame,
                       hours: float = presets.WINDOW_HOURS) -> DataFrame:
    """Events up to ``hours`` after hospital admission, by rounded hour offset; no lower bound."""
    adm = unique_admissions(admissions, ["hadm_id", "admittime"])
    ev = chartevents.select("subject_id", "hadm_id", "itemid", "charttime", "value")
    joined = ev.join(adm, "hadm_id", "inner").withColumn(
        "time_diff", hour_offset(F.col("admittime"), F.col("charttime")))
    return joined.where(F.col("time_diff") <= hours).select(
        "subject_id", "hadm_id", "itemid", "charttime", "value", "time_diff")


def windowed_readings(chartevents: DataFrame, items: DataFrame, admissions: DataFrame,
                      hours: float = presets.WINDOW_HOURS) -> DataFrame:
    """Mapped events in the window with their parsed value (``value_number``)."""
    adm = unique_admissions(admissions, ["hadm_id", "admittime"])
    ev = mapped_events(chartevents, items)
    ev = ev.join(adm, "hadm_id", "inner")
    ev = ev.where(hour_offset(F.col("admittime"), F.col("charttime")) <= hours)
    return ev.withColumn("value_number", parse_number(F.col("value")))


def worst_reading(readings: DataFrame) -> DataFrame:
    """Largest parsed value per (subject, measurement), before cleaning, and the reading count."""
    parsed = readings.where(F.col("value_number").isNotNull())
    return parsed.groupBy("subject_id", "measurement").agg(
        F.max("value_number").alias("max_value"), F.count(F.lit(1)).alias("readings"))


def worst_rows(readings: DataFrame) -> DataFrame:
    """Every reading that attains its (subject, measurement) maximum; ties and copies kept."""
    worst = worst_reading(readings).select("subject_id", "measurement", "max_value")
    hits = readings.join(worst, ["subject_id", "measurement"], "inner").where(
        F.col("value_number") == F.col("max_value"))
    return hits.select("subject_id", "measurement", "charttime", "storetime", "value",
                       "value_number")


def hourly_mean(readings: DataFrame) -> DataFrame:
    """Each parsed reading with the mean of its (subject, measurement, clock hour)."""
    parsed = readings.where(F.col("value_number").isNotNull()).withColumn(
        "hour", hour_floor(F.col("charttime")))
    means = parsed.groupBy("subject_id", "measurement", "hour").agg(
        F.avg("value_number").alias("value_avg"))
    return parsed.join(means, ["subject_id", "measurement", "hour"], "inner").select(
        "subject_id", "measurement", "charttime", "hour", "value_number", "value_avg")


def cohort_events(chartevents: DataFrame, items: DataFrame, cohort: DataFrame,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Mapped events of each cohort subject's chosen stay, with the cohort's attributes and ``extra`` columns.

    Only the used columns are read. Null stay ids never match. The cohort grows with the data,
    so the join strategy is left to the optimizer (AQE broadcasts it when it is small).
    """
    ev = mapped_events(chartevents, items, ["subject_id", "stay_id", "charttime", "itemid",
                                            "value", *extra])
    co = cohort.select("subject_id", "stay_id", "admittime", "anchor_age", "outcome")
    return ev.join(co, ["subject_id", "stay_id"], "inner").select(
        "subject_id", "charttime", "measurement", "value", "admittime", "anchor_age", "outcome", *extra)


def windowed_cohort_events(events: DataFrame, hours: float = presets.WINDOW_HOURS) -> DataFrame:
    """Cohort events up to ``hours`` after admission with offset and parsed value."""
    offset = hour_offset(F.col("admittime"), F.col("charttime"))
    return (events.withColumn("time_diff", offset).where(F.col("time_diff") <= hours)
            .withColumn("value_number", parse_number(F.col("value"))))


def _feature_aggregates(measurements: list[str], expr) -> list:
    return [expr(m).alias(presets.column_name(m)) for m in measurements]


def worst_feature_table(events: DataFrame, measurements: list[str] = presets.MEASUREMENTS,
                        hours: float = presets.WINDOW_HOURS) -> DataFrame:
    """Wide table: per subject the largest parsed reading of each measurement in the window.

    One aggregate with a conditional ``max`` per measurement: no pivot discovery job and one
    shuffle on the subject key. A sentinel such as 9999 wins, since cleaning comes later.
    """
    ev = windowed_cohort_events(events, hours)
    aggs = _feature_aggregates(
        measurements, lambda m: F.max(F.when(F.col("measurement") == m, F.col("value_number"))))
    out = ev.groupBy("subject_id", "admittime", "anchor_age", "outcome").agg(
        F.min("charttime").alias("charttime"), *aggs)
    return out.select("subject_id", "admittime", "anchor_age", "outcome", "charttime",
                      *[presets.column_name(m) for m in measurements])


def pivot_first(events: DataFrame, measurements: list[str] = presets.MEASUREMENTS,
                hours: float = presets.WINDOW_HOURS) -> DataFrame:
    """Wide table by first value: the parsed reading of the earliest charttime, ties by value."""
    ev = windowed_cohort_events(events, hours)

    def first(m):
        hit = (F.col("measurement") == m) & F.col("value_number").isNotNull()
        return F.min(F.when(hit, F.struct("charttime", "value_number")))["value_number"]

    out = ev.groupBy("subject_id", "anchor_age", "outcome").agg(
        *_feature_aggregates(measurements, first))
    return out.select("subject_id", "anchor_age", "outcome",
                      *[presets.column_name(m) for m in measurements])


def hourly_panel(events: DataFrame, measurements: list[str] = presets.MEASUREMENTS,
                 hours: float = presets.WINDOW_HOURS) -> DataFrame:
    """One row per (subject, rounded hour offset) with a reading; gaps are absent, not filled.

    Step 1 keeps, per (subject, measurement, clock hour), the earliest reading (ties: smallest
    parsed value, nulls last). Step 2 takes, per (subject, offset) and measurement, the first
    non-null kept value in time order. Both steps are aggregates over structs.
    """
    ev = windowed_cohort_events(events, hours).withColumn("hour", hour_floor(F.col("charttime")))
    key = F.struct("charttime", F.col("value_number").isNull().alias("_null"), "value_number",
                   "time_diff")
    kept = ev.groupBy("subject_id", "anchor_age", "measurement", "hour").agg(
        F.min(key).alias("_k")).select(
        "subject_id", "anchor_age", "measurement", F.col("_k.charttime").alias("charttime"),
        F.col("_k.value_number").alias("value_number"), F.col("_k.time_diff").alias("time_diff"))

    def first(m):
        hit = (F.col("measurement") == m) & F.col("value_number").isNotNull()
        return F.min(F.when(hit, F.struct("charttime", "value_number")))["value_number"]

    out = kept.groupBy("subject_id", "anchor_age", "time_diff").agg(
        *_feature_aggregates(measurements, first))
    return out.select("subject_id", "anchor_age", F.col("time_diff").cast("double"),
                      *[presets.column_name(m) for m in measurements])


def hourly_series(panel: DataFrame, features: list[str] = presets.FEATURE_COLUMNS,
                  hours: int = presets.WINDOW_HOURS) -> DataFrame:
    """Every hour of the window for each subject of an hourly panel, last clean value carried forward.

    Readings before hour 0 count towards it; nothing comes from a later hour. ``measured`` is how
    many features have a clean reading in the hour itself. A subject has few panel rows, so each
    window is small.
    """
    read = panel.select("subject_id", F.col("time_diff").cast("int").alias("hour"),
                        *[clean_rule(F.col(c), c).alias(c) for c in features])
    grid = panel.select("subject_id").distinct().select(
        "subject_id", F.explode(F.sequence(F.lit(0), F.lit(hours))).alias("hour"))
    every = read.unionByName(grid, allowMissingColumns=True).groupBy("subject_id", "hour").agg(
        *[F.max(c).alias(c) for c in features])
    upto = Window.partitionBy("subject_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    measured = sum((F.col(c).isNotNull().cast("int") for c in features), F.lit(0)).alias("measured")
    return every.select("subject_id", "hour", measured, *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in features]
                        ).where(F.col("hour").between(0, hours))


def parse_values(chartevents: DataFrame) -> DataFrame:
    """Each distinct raw value (null once) with its parsed number and its row count."""
    counts = chartevents.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("value", parse_number(F.col("value")).alias("value_number"),
                         "occurrences")


def item_usage(chartevents: DataFrame, items: DataFrame) -> DataFrame:
    """Per mapped item: event rows, numeric rows, null values and distinct subjects."""
    ev = chartevents.select("itemid", "subject_id", "value").join(
        bounded_broadcast(items.select("itemid")), "itemid", "left_semi")
    stats = ev.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(parse_number(F.col("value")).isNotNull()).alias("numeric"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.countDistinct("subject_id").alias("subjects"))
    out = items.select("itemid", "measurement").join(stats, "itemid", "left")
    return out.select("itemid", "measurement",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("events", "numeric", "null_values", "subjects")])


def item_selection(d_items: DataFrame, source: str = presets.ITEM_SOURCE,
                   param_type: str = presets.ITEM_PARAM_TYPE,
                   categories: list[str] = presets.ITEM_CATEGORIES) -> DataFrame:
    """Catalogue items charted as numbers in the chosen categories; exact string matches."""
    return d_items.where((F.col("linksto") == source) & (F.col("param_type") == param_type)
                         & F.col("category").isin(categories)).select(
        "itemid", "label", "category", "unitname")


# ---- DuckDB statements of the same results, over tables registered under their names ----

def parse_sql(col: str) -> str:
    """SQL of ``parse_number`` for DuckDB."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN CAST({t} AS DOUBLE) END")


def offset_sql(start: str, end: str) -> str:
    return f"round_even(date_diff('microsecond', {start}, {end}) / 3600000000.0, 0)"


def feature_select_sql(agg: str) -> str:
    """``agg`` formatted per measurement as ``... AS column``."""
    return ",\n  ".join(agg.format(m=m.replace("'", "''")) + f" AS {presets.column_name(m)}"
                        for m in presets.MEASUREMENTS)


ADM_ONCE = "(SELECT DISTINCT * FROM admissions)"

OBSERVATION_WINDOW_SQL = f"""
SELECT * FROM (
  SELECT e.subject_id, e.hadm_id, e.itemid, e.charttime, e.value,
         {offset_sql('a.admittime', 'e.charttime')} AS time_diff
  FROM chartevents e JOIN {ADM_ONCE} a ON e.hadm_id = a.hadm_id
) WHERE time_diff <= 24
"""

WINDOWED_READINGS_CTE = f"""
readings AS (
  SELECT e.subject_id, e.charttime, e.storetime, e.value, m.measurement, {parse_sql('e.value')} AS value_number
  FROM chartevents e JOIN measurement_items m ON e.itemid = m.itemid
  JOIN {ADM_ONCE} a ON e.hadm_id = a.hadm_id
  WHERE {offset_sql('a.admittime', 'e.charttime')} <= 24
)"""

WORST_READING_SQL = f"""
WITH {WINDOWED_READINGS_CTE}
SELECT subject_id, measurement, max(value_number) AS max_value, count(*) AS readings
FROM readings WHERE value_number IS NOT NULL GROUP BY subject_id, measurement
"""

WORST_ROWS_SQL = f"""
WITH {WINDOWED_READINGS_CTE},
worst AS (SELECT subject_id, measurement, max(value_number) mx FROM readings GROUP BY 1, 2)
SELECT r.subject_id, r.measurement, r.charttime, r.storetime, r.value, r.value_number
FROM readings r JOIN worst w ON r.subject_id = w.subject_id AND r.measurement = w.measurement
WHERE r.value_number = w.mx
"""

HOURLY_MEAN_SQL = f"""
WITH {WINDOWED_READINGS_CTE}
SELECT subject_id, measurement, charttime, date_trunc('hour', charttime) AS hour, value_number,
       avg(value_number) OVER (PARTITION BY subject_id, measurement, date_trunc('hour', charttime)) AS value_avg
FROM readings WHERE value_number IS NOT NULL
"""

PARSE_VALUES_SQL = f"""
SELECT value, {parse_sql('value')} AS value_number, count(*) AS occurrences FROM chartevents GROUP BY value
"""

ITEM_USAGE_SQL = f"""
SELECT m.itemid, m.measurement,
       count(e.itemid) AS events,
       count(CASE WHEN {parse_sql('e.value')} IS NOT NULL THEN 1 END) AS numeric,
       count(CASE WHEN e.itemid IS NOT NULL AND e.value IS NULL THEN 1 END) AS null_values,
       count(DISTINCT e.subject_id) AS subjects
FROM measurement_items m LEFT JOIN chartevents e ON e.itemid = m.itemid
GROUP BY m.itemid, m.measurement
"""

ITEM_SELECTION_SQL = """
SELECT itemid, label, category, unitname FROM d_items
WHERE linksto = 'chartevents' AND param_type = 'Numeric'
  AND category IN ('Routine Vital Signs', 'Respiratory', 'Labs')
"""


def _cohort_sql() -> str:
    from lacuna.operators.cohort import BUILD_COHORT_SQL
    return BUILD_COHORT_SQL


COHORT_EVENTS_SQL = f"""
SELECT e.subject_id, e.charttime, m.measurement, e.value, c.admittime, c.anchor_age, c.outcome
FROM chartevents e JOIN measurement_items m ON e.itemid = m.itemid
JOIN ({_cohort_sql()}) c ON e.subject_id = c.subject_id AND e.stay_id = c.stay_id
"""

WINDOWED_COHORT_EVENTS_CTE = f"""
wev AS (
  SELECT *, {offset_sql('admittime', 'charttime')} AS time_diff, {parse_sql('value')} AS value_number
  FROM ({COHORT_EVENTS_SQL})
  WHERE {offset_sql('admittime', 'charttime')} <= 24
)"""

WORST_FEATURE_TABLE_SQL = f"""
WITH {WINDOWED_COHORT_EVENTS_CTE}
SELECT subject_id, admittime, anchor_age, outcome, min(charttime) AS charttime,
  {feature_select_sql("max(CASE WHEN measurement = '{m}' THEN value_number END)")}
FROM wev GROUP BY subject_id, admittime, anchor_age, outcome
"""

PIVOT_FIRST_SQL = f"""
WITH {WINDOWED_COHORT_EVENTS_CTE}
SELECT subject_id, anchor_age, outcome,
  {feature_select_sql("arg_min(CASE WHEN measurement = '{m}' THEN value_number END, CASE WHEN measurement = '{m}' AND value_number IS NOT NULL THEN (charttime, value_number) END)")}
FROM wev GROUP BY subject_id, anchor_age, outcome
"""

HOURLY_PANEL_SQL = f"""
WITH {WINDOWED_COHORT_EVENTS_CTE},
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, measurement, date_trunc('hour', charttime)
                                 ORDER BY charttime, value_number NULLS LAST) AS rn FROM wev
  ) WHERE rn = 1
)
SELECT subject_id, anchor_age, CAST(time_diff AS DOUBLE) AS time_diff,
  {feature_select_sql("arg_min(CASE WHEN measurement = '{m}' THEN value_number END, CASE WHEN measurement = '{m}' AND value_number IS NOT NULL THEN charttime END)")}
FROM kept GROUP BY subject_id, anchor_age, time_diff
"""


STREAM_WORST_READING_SQL = f"""
SELECT e.subject_id, m.measurement, max({parse_sql('e.value')}) AS max_value, count(*) AS readings
FROM chartevents e JOIN measurement_items m ON e.itemid = m.itemid
WHERE {parse_sql('e.value')} IS NOT NULL GROUP BY 1, 2
"""

STREAM_HOURLY_MEAN_SQL = f"""
SELECT e.subject_id, m.measurement, date_trunc('hour', e.charttime) AS window_start,
       avg({parse_sql('e.value')}) AS mean_value, count(*) AS readings
FROM chartevents e JOIN measurement_items m ON e.itemid = m.itemid
WHERE {parse_sql('e.value')} IS NOT NULL GROUP BY 1, 2, 3
"""
