"""Controlled missingness: null an exact number of cells, uniformly over a candidate set.

A dataset variant is a (mechanism, level) scenario. Each scenario has one or two passes;
a pass draws ``int(n * d * rate)`` cells (capped by its candidates) uniformly from its
candidates. "Uniformly" is a keyed md5 draw per (scenario, pass, row key, feature): the
cells with the smallest draws win, with ties broken by (key, feature). The draw depends only
on the cell, so the same seed masks the same cells under any partitioning or task retry.
All scenarios are computed in one plan over the long form of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.operators.profiling import with_quartiles
from lacuna.operators.ranking import bucket_bits, rank_by_draw
from lacuna.operators.reshape import to_long, to_wide
from lacuna.session import materialize


@dataclass(frozen=True)
class MaskPass:
    mechanism: str
    level: float
    step: int
    candidates: str  # "all", "central", "below" or "above"
    rate: float

    @property
    def purpose(self) -> str:
        return f"{self.mechanism}:{self.level!r}:{self.step}"


def scenario_passes(mechanism: str, level: float,
                    tail_random_share: float = presets.TAIL_RANDOM_SHARE) -> list[MaskPass]:
    """The passes of one scenario, with rates in the study's arithmetic order."""
    if mechanism == "mcar":
        return [MaskPass(mechanism, level, 1, "all", level)]
    if mechanism == "mnar_central":
        return [MaskPass(mechanism, level, 1, "central", level)]
    if mechanism in ("mnar_lower", "mnar_upper"):
        random_rate = level * tail_random_share
        extreme_rate = level - random_rate
        side = "below" if mechanism == "mnar_lower" else "above"
        return [MaskPass(mechanism, level, 1, side, extreme_rate / 2),
                MaskPass(mechanism, level, 2, "all", random_rate / 2)]
    raise ValueError(f"unknown missingness mechanism {mechanism!r}")


def mask_bounds(truth: DataFrame, features: list[str], k: float = presets.CENTRAL_STDS,
                fence: float = presets.FENCE_IQRS) -> dict[str, dict]:
    """Per-feature band and fences, collected to the driver (a few numbers per feature)."""
    out = {}
    for r in with_quartiles(truth, features, {"mean": F.avg, "std": F.stddev_samp}).collect():
        b = r.asDict()
        if b["std"] is not None:
            b["band_low"], b["band_high"] = b["mean"] - k * b["std"], b["mean"] + k * b["std"]
        if b["q1"] is not None:
            iqr = b["q3"] - b["q1"]
            b["lower_fence"], b["upper_fence"] = b["q1"] - fence * iqr, b["q3"] + fence * iqr
        out[r["feature"]] = b
    return out


def _candidate(kind: str, bounds: dict[str, dict]):
    v, f = F.col("true_value"), F.col("feature")
    if kind == "all":
        return F.lit(True)
    cond = F.lit(False)
    for name, b in bounds.items():
        if kind == "central" and "band_low" in b:
            hit = (v >= b["band_low"]) & (v <= b["band_high"])
        elif kind == "below" and "lower_fence" in b:
            hit = v < b["lower_fence"]
        elif kind == "above" and "upper_fence" in b:
            hit = v > b["upper_fence"]
        else:
            continue
        cond = F.when(f == name, hit).otherwise(cond)
    return F.coalesce(cond, F.lit(False))


def mask_suite(truth: DataFrame, scenarios: list[tuple[str, float]] | None = None,
               features: list[str] = presets.IMPUTED_COLUMNS, seed: int = presets.MASK_SEED,
               key: str = "subject_id") -> DataFrame:
    """One row per (mechanism, level, key, feature): the true value and whether it stays observed."""
    scenarios = scenarios or [(m, r) for m in presets.MECHANISMS for r in presets.RATES]
    truth = materialize(truth.select(key, *features))
    n = truth.count()
    total = n * len(features)
    bounds = mask_bounds(truth, features)
    passes = [p for m, r in scenarios for p in scenario_passes(m, r)]
    cells = to_long(truth, [key], features, value_name="true_value")

    pass_rows = F.array(*[F.struct(F.lit(p.mechanism).alias("mechanism"),
                                   F.lit(p.level).cast("double").alias("level"),
                                   F.lit(p.step).alias("step"), F.lit(p.purpose).alias("purpose"),
                                   F.lit(int(total * p.rate)).cast("long").alias("k"),
                                   F.lit(p.candidates).alias("kind")) for p in passes])
    tried = cells.select(key, "feature", "true_value", F.explode(pass_rows).alias("p")).select(
        key, "feature", "true_value", "p.*")
    cand = F.lit(False)
    for kind in {p.candidates for p in passes}:
        cand = F.when(F.col("kind") == kind, _candidate(kind, bounds)).otherwise(cand)
    # The pass's purpose string is part of the hashed text, so every pass draws independently.
    drawn = tried.where(cand).withColumn("draw", keyed_draw_with_purpose(seed, key))
    ranked = rank_by_draw(drawn, "draw", [key, "feature"], ["mechanism", "level", "step"],
                          bits=bucket_bits(total * len(passes)))
    chosen = ranked.where(F.col("rank") < F.col("k")).select(
        "mechanism", "level", key, "feature").distinct()
    grid = cells.select(key, "feature", "true_value", F.explode(F.array(*[
        F.struct(F.lit(m).alias("mechanism"), F.lit(r).cast("double").alias("level"))
        for m, r in scenarios])).alias("s")).select("s.*", key, "feature", "true_value")
    out = grid.join(chosen.withColumn("_masked", F.lit(True)),
                    ["mechanism", "level", key, "feature"], "left")
    return out.select("mechanism", "level", key, "feature", "true_value",
                      F.col("_masked").isNull().alias("observed"))


def keyed_draw_with_purpose(seed: int, key: str):
    """The keyed draw of a cell for the pass named in the ``purpose`` column."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col("purpose"), F.col(key).cast("string"),
                       F.col("feature"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def masked_wide(masks: DataFrame, mechanism: str, level: float,
                features: list[str] = presets.IMPUTED_COLUMNS,
                key: str = "subject_id") -> DataFrame:
    """One dataset variant as a wide table with masked cells null."""
    one = masks.where((F.col("mechanism") == mechanism) & (F.col("level") == level))
    long = one.select(key, "feature", F.when(F.col("observed"), F.col("true_value")).alias("value"))
    return to_wide(long, [key], features)
