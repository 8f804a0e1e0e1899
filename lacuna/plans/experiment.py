"""Raw tables to every experiment dataset, written once, with a manifest.

Writes the cohort, the wide and hourly tables, the nested tiers (one partition per tier)
and the twelve masked ground-truth variants (one partition per mechanism and level), all
with overwrite. Every output is a deterministic function of the tables and the seed (keyed
draws, total orders), so a rerun, or a restart after a stop, writes identical data. Each
dataset is read back from its files for the manifest, which is written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.operators import cleaning, cohort, masking, readings
from lacuna.sources import sinks
from lacuna.sources.tables import Tables


def _null_cells(df: DataFrame, features: list[str]):
    return sum((F.col(c).isNull().cast("long") for c in features), F.lit(0).cast("long"))


def prepare_experiment_data(spark: SparkSession, root: str, out: str,
                            seed: int = presets.MASK_SEED) -> DataFrame:
    t = Tables(spark, root)
    co = cohort.build_cohort(t.patients, t.admissions, t.icustays)
    sinks.write_table(co, f"{out}/cohort")
    co = sinks.read_written(spark, f"{out}/cohort", co)
    events = readings.cohort_events(t.chartevents, t.measurement_items, co)
    wide = readings.worst_feature_table(events)
    hourly = readings.hourly_panel(events)
    sinks.write_table(wide, f"{out}/wide")
    sinks.write_table(hourly, f"{out}/hourly")
    wide = sinks.read_written(spark, f"{out}/wide", wide)
    hourly = sinks.read_written(spark, f"{out}/hourly", hourly)
    clean = cleaning.clean_feature_table(wide)
    sinks.write_table(clean, f"{out}/clean")
    clean = sinks.read_written(spark, f"{out}/clean", clean)
    sinks.write_table(cleaning.feature_ranges(clean), f"{out}/feature_ranges")
    tiers = cleaning.missingness_tiers(clean)
    sinks.write_variants(tiers, f"{out}/tiers", ["tier"])
    tiers = sinks.read_written(spark, f"{out}/tiers", tiers)
    truth = cleaning.tier(tiers, 0)
    masks = masking.mask_suite(truth, seed=seed)
    sinks.write_variants(masks, f"{out}/masked", ["mechanism", "level"])
    masks = sinks.read_written(spark, f"{out}/masked", masks)

    feats = presets.FEATURE_COLUMNS
    parts = [
        co.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("cohort").alias("dataset"), "rows", F.lit(0).cast("long").alias("null_cells")),
        wide.agg(F.count(F.lit(1)).alias("rows"), F.sum(_null_cells(wide, feats)).alias("n"))
        .select(F.lit("wide").alias("dataset"), "rows", F.coalesce("n", F.lit(0)).alias("null_cells")),
        hourly.agg(
            F.count(F.lit(1)).alias("rows"), F.sum(_null_cells(hourly, feats)).alias("n"))
        .select(F.lit("hourly").alias("dataset"), "rows", F.coalesce("n", F.lit(0)).alias("null_cells")),
    ]
    tier_rows = tiers.groupBy("tier").agg(F.count(F.lit(1)).alias("rows"),
                                          F.sum(_null_cells(tiers, feats)).alias("n"))
    grid = spark.createDataFrame([(int(n),) for n in presets.TIER_LIMITS], "tier int")
    parts.append(grid.join(tier_rows, "tier", "left").select(
        F.concat(F.lit("tier_"), F.col("tier").cast("string")).alias("dataset"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("n", F.lit(0)).cast("long").alias("null_cells")))
    scored = masks.where(F.col("feature").isin(feats))
    per = masks.groupBy("mechanism", "level").agg(
        F.countDistinct("subject_id").alias("rows")).join(
        scored.groupBy("mechanism", "level").agg(F.count_if(~F.col("observed")).alias("n")),
        ["mechanism", "level"], "left")
    scen = spark.createDataFrame([(m, float(r)) for m in presets.MECHANISMS for r in presets.RATES],
                                 "mechanism string, level double")
    parts.append(scen.join(per, ["mechanism", "level"], "left").select(
        F.concat_ws("_", "mechanism", F.col("level").cast("string")).alias("dataset"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("n", F.lit(0)).cast("long").alias("null_cells")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    sinks.write_table(manifest.coalesce(1), f"{out}/manifest")
    return sinks.read_written(spark, f"{out}/manifest", manifest)
