"""Severity tables: each measurement of the wide table replaced by its severity points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.functions.severity import band_points, coma_points, oxygenation, oxygenation_points


def severity_table(wide: DataFrame, key: str = "subject_id",
                   keep: tuple[str, ...] = ("outcome",)) -> DataFrame:
    """Points per measurement; FiO2 holds the oxygenation points and PCO2, PO2 are dropped.

    HCO3 has no bands and stays null; age is scored by its own bands.
    """
    cols = [F.col(key)] + [F.col(c) for c in keep if c in wide.columns]
    for m in presets.MEASUREMENTS:
        c = presets.column_name(m)
        if c in ("pco2_arterial", "po2_arterial"):
            continue
        if c == "fio2":
            pts = oxygenation_points(F.col("fio2"), F.col("pco2_arterial"), F.col("po2_arterial"))
        elif m in presets.SEVERITY_BANDS:
            pts = band_points(F.col(c), presets.SEVERITY_BANDS[m])
        else:
            pts = F.lit(None).cast("int")
        cols.append(pts.alias(c))
    cols.append(band_points(F.col(presets.AGE), presets.SEVERITY_BANDS["anchor_age"])
                .alias(presets.AGE))
    return wide.select(*cols)


def oxygenation_table(wide: DataFrame, key: str = "subject_id") -> DataFrame:
    ox = oxygenation(F.col("fio2"), F.col("pco2_arterial"), F.col("po2_arterial"))
    return wide.select(key, ox["metric"].alias("metric"), ox["value"].alias("oxygenation"))


def heart_rate_points(wide: DataFrame, key: str = "subject_id") -> DataFrame:
    return wide.select(key, F.col("heart_rate").alias("value"),
                       band_points(F.col("heart_rate"), presets.SEVERITY_BANDS["heart rate"])
                       .alias("points"))


def coma_scale_rows(events: DataFrame) -> DataFrame:
    """Coma-scale events (measurement is the aspect) with their points."""
    rows = events.where(F.col("measurement").isin(list(presets.COMA_SCALE)))
    return rows.select("subject_id", "charttime", F.col("measurement").alias("aspect"), "value",
                       coma_points(F.col("measurement"), F.col("value")).alias("points"))


def _bands_sql(col: str, bands) -> str:
    whens = " ".join(f"WHEN {col} >= {lo} AND {col} <= {hi} THEN {p}" for lo, hi, p in bands)
    return f"CAST(CASE {whens} END AS INTEGER)"


def _clean_sql() -> str:
    from lacuna.operators.cleaning import CLEAN_FEATURE_TABLE_SQL
    return CLEAN_FEATURE_TABLE_SQL


BAND_POINTS_SQL = f"""
SELECT subject_id, heart_rate AS value, {_bands_sql('heart_rate', presets.SEVERITY_BANDS['heart rate'])} AS points
FROM ({_clean_sql()})
"""

OXYGENATION_SQL = f"""
SELECT subject_id, CASE WHEN fio2 >= 50 THEN 'A-aDO2' ELSE 'PaO2' END AS metric,
       CASE WHEN fio2 >= 50 THEN fio2 / 100.0 * 713 - pco2_arterial / 0.8 - po2_arterial
            ELSE po2_arterial * 0.133 END AS oxygenation
FROM ({_clean_sql()})
"""

_COMA_CASES = " ".join(f"WHEN m.measurement = '{aspect}' AND e.value = '{ans}' THEN {pts}"
                       for aspect, answers in presets.COMA_SCALE.items()
                       for ans, pts in answers.items())

COMA_POINTS_SQL = f"""
SELECT e.subject_id, e.charttime, m.measurement AS aspect, e.value, CAST(CASE {_COMA_CASES} END AS INTEGER) AS points
FROM chartevents e JOIN measurement_items m ON e.itemid = m.itemid
WHERE m.measurement IN ({", ".join(f"'{a}'" for a in presets.COMA_SCALE)})
"""
