"""Checks what filling gaps does to a dataset as a whole, beyond the error of single cells.

An imputer can be close in every cell and still flatten the spread of a measurement, weaken its
ties to others, or make patients look less ill than they were. ``truth`` has one row per
subject; ``filled`` has the completed datasets as rows of run, subject, feature and value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.operators.metrics import RUN
from lacuna.operators.reshape import to_wide
from lacuna.operators.scoring import severity_table


def covariances(rows: DataFrame, by: list[str], features: list[str]) -> DataFrame:
    """``by, feature, other, covariance, correlation`` of every pair of features, in one pass.

    A feature is also paired with itself. Both numbers are null where a feature has gaps, and
    the correlation also where one is constant.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    sums = rows.groupBy(*by).agg(
        *[F.covar_samp(a, b).alias(f"{a}*{b}") for a, b in pairs],
        *[(F.count(c) == F.count(F.lit(1))).alias(f"{c} whole") for c in features],
        *[(F.min(c) < F.max(c)).alias(f"{c} varies") for c in features])
    col = lambda name: F.col(f"`{name}`")
    out = []
    for a, b in pairs:
        covariance = F.when(col(f"{a} whole") & col(f"{b} whole"), col(f"{a}*{b}"))
        spread = F.sqrt(col(f"{a}*{a}")) * F.sqrt(col(f"{b}*{b}"))
        out.append(F.struct(
            F.lit(a).alias("feature"), F.lit(b).alias("other"), covariance.alias("covariance"),
            F.when(col(f"{a} varies") & col(f"{b} varies"), F.try_divide(covariance, spread)).alias("correlation")))
    return sums.select(*by, F.explode(F.array(*out)).alias("pair")).select(*by, "pair.*")


def imputed_covariance(truth: DataFrame, filled: DataFrame) -> DataFrame:
    """True and filled covariance and correlation per run and pair of features."""
    features = [c for c in truth.columns if c != "subject_id"]
    named = lambda kind: {c: f"{kind}_{c}" for c in ("covariance", "correlation")}
    true = covariances(truth, [], features).withColumnsRenamed(named("true"))
    own = covariances(to_wide(filled, [*RUN, "subject_id"], features), RUN, features).withColumnsRenamed(named("filled"))
    # One row for each pair of features.
    return own.join(F.broadcast(true), ["feature", "other"]).select(
        *RUN, "feature", "other", "true_covariance", "filled_covariance", "true_correlation", "filled_correlation")


def severity_points(rows: DataFrame) -> DataFrame:
    """Severity points of each measurement; the columns of ``RUN`` stay. Absent measurements get none."""
    absent = {c: F.lit(None).cast("double") for c in presets.IMPUTED_COLUMNS if c not in rows.columns}
    return severity_table(rows.withColumns(absent) if absent else rows, keep=tuple(RUN))


def filled_severity_points(truth: DataFrame, filled: DataFrame) -> DataFrame:
    """``severity_points`` of every subject in every completed dataset."""
    features = [c for c in truth.columns if c != "subject_id"]
    return severity_points(to_wide(filled, [*RUN, "subject_id"], features))


def imputed_severity(truth: DataFrame, points: DataFrame) -> DataFrame:
    """Each subject's total points by true and by filled values, per run; no points count 0."""
    scored = [c for c in points.columns if c not in (*RUN, "subject_id")]
    total = sum((F.coalesce(c, F.lit(0)) for c in scored), F.lit(0)).cast("int")
    true = severity_points(truth).select("subject_id", total.alias("true_points"))
    return points.select(*RUN, "subject_id", total.alias("filled_points")).join(true, "subject_id").select(
        *RUN, "subject_id", "true_points", "filled_points")
