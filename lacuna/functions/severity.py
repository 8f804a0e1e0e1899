"""Severity scoring expressions: ordered band tables, oxygenation choice, coma-scale answers.

Band tables are data (``presets.SEVERITY_BANDS``) compiled into one ordered ``CASE``: both
ends inclusive, the first matching band wins, no match is null. Everything stays a JVM
expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lacuna import presets


def band_points(value: Column, bands: list[tuple[float, float, int]]) -> Column:
    """Points of the first band (low <= value <= high) in order, else null."""
    out = None
    for low, high, points in bands:
        hit = (value >= F.lit(low)) & (value <= F.lit(high))
        out = F.when(hit, F.lit(points)) if out is None else out.when(hit, F.lit(points))
    return out.cast("int") if out is not None else F.lit(None).cast("int")


def oxygenation(fio2: Column, pco2: Column, po2: Column,
                cutoff: float = presets.OXYGENATION_FIO2_CUTOFF,
                alveolar: float = presets.OXYGENATION_ALVEOLAR, rq: float = presets.OXYGENATION_RQ,
                pao2_factor: float = presets.PAO2_FACTOR) -> Column:
    """struct(metric, value): A-aDO2 when FiO2 >= cutoff, otherwise (also when FiO2 is null) PaO2."""
    use_gradient = fio2 >= F.lit(cutoff)
    gradient = fio2 / 100.0 * alveolar - pco2 / rq - po2
    pao2 = po2 * pao2_factor
    metric = F.when(use_gradient, F.lit("A-aDO2")).otherwise(F.lit("PaO2"))
    value = F.when(use_gradient, gradient).otherwise(pao2)
    return F.struct(metric.alias("metric"), value.alias("value"))


def oxygenation_points(fio2: Column, pco2: Column, po2: Column) -> Column:
    ox = oxygenation(fio2, pco2, po2)
    return F.when(ox["metric"] == "A-aDO2",
                  band_points(ox["value"], presets.SEVERITY_BANDS["A-aDO2"])).otherwise(
        band_points(ox["value"], presets.SEVERITY_BANDS["PaO2"]))


def coma_points(aspect: Column, value: Column,
                scales: dict[str, dict[str, int]] = presets.COMA_SCALE) -> Column:
    """Points of an exact answer for its aspect; unknown text or null is null."""
    out = F.lit(None).cast("int")
    for name, answers in reversed(list(scales.items())):
        table = F.create_map(*[x for k, v in answers.items() for x in (F.lit(k), F.lit(v))])
        out = F.when(aspect == name, F.try_element_at(table, value)).otherwise(out)
    return out.cast("int")
