"""Reconstruction studies: mask complete rows, fill them with every imputer, score the fills.

A study keeps what it makes in a folder: the complete rows, the masked datasets, the completed
datasets of each imputer setting, and a ledger of scores. A setting is done once its scores are in
the ledger. A study that is run again goes on with the settings that are not, so a stopped run
loses one family of settings at most. Studies of other rows, features or seeds have their own
subfolder and their own trials in the same ledger.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.imputers.registry import DEFAULT_SPECS, impute_scenarios
from lacuna.operators import cleaning, masking, metrics
from lacuna.operators.reshape import to_long
from lacuna.session import materialize
from lacuna.sources import sinks

Setting = tuple[str, str | None]
FILLED = "mechanism string, level double, imputer string, param string, subject_id long, feature string, value double"
ERRORS = "mechanism string, level double, imputer string, param string, feature string, mae double, nmae double, avg_nmae double"
PARAMETER_NAMES = {"knn": "k", "mice_linear": "max_iter", "mice_forest": "max_iter", "mice_matching": "max_iter"}
#: Column names of the features and what the ledger calls them.
MEASUREMENT_OF = dict(zip(presets.FEATURE_COLUMNS, presets.MEASUREMENTS))


@dataclass
class Study:
    """The tables of a finished study, read from its folder.

    ``errors`` has the MAE and normalised MAE per dataset, setting and feature, and their average.
    """

    truth: DataFrame
    masks: DataFrame
    filled: DataFrame
    errors: DataFrame

    def cells(self) -> DataFrame:
        """Every masked cell with its fill and the error in interquartile ranges of its feature.

        The error is null for features that are not scored or have no range.
        """
        scored = _scored(self.truth)
        iqr = metrics.feature_iqr(to_long(self.truth, ["subject_id"], scored))
        aligned = metrics.align_truth(self.masks, self.filled)
        return aligned.join(F.broadcast(iqr), "feature", "left").select(
            *metrics.RUN, "subject_id", "feature", "true_value", "imputed_value",
            F.when(F.col("iqr") != 0, F.col("abs_error") / F.col("iqr")).alias("scaled_error"))


def _scored(truth: DataFrame) -> list[str]:
    return [c for c in truth.columns if c not in ("subject_id", presets.AGE)]


def complete_without(clean: DataFrame, dropped: list[str]) -> DataFrame:
    """Rows that are complete once some features are given up and values out of range are nulled."""
    kept = [c for c in presets.IMPUTED_COLUMNS if c not in dropped]
    return cleaning.null_out_of_range(clean).select("subject_id", *kept).dropna()


def _identity(truth: DataFrame, seed: int) -> str:
    """A name that changes with the rows, the features or the seed."""
    total = truth.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*truth.columns).cast("decimal(38,0)"))).first()
    return hashlib.md5(repr((tuple(total), truth.columns, seed)).encode()).hexdigest()[:16]


def _trials(errors: DataFrame, study: str) -> DataFrame:
    """An error table as rows of the trial ledger; a trial's id follows from its study and setting."""
    text = F.concat_ws(":", F.lit(study), "mechanism", F.col("level").cast("string"), "imputer", "param")
    names = F.create_map(*[F.lit(x) for pair in (MEASUREMENT_OF | PARAMETER_NAMES).items() for x in pair])
    scores = F.array(F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
                     F.struct(F.lit("nmae").alias("metric"), F.coalesce("nmae", "avg_nmae").alias("value")))
    return errors.select("*", F.explode(scores).alias("s")).where("feature is not null or s.metric = 'nmae'").select(
        F.substring(F.md5(text), 1, 16).alias("trial_id"), F.localtimestamp().alias("run_at"),
        F.lit("reconstruction").alias("study"), "mechanism", "level", "imputer",
        F.try_element_at(names, F.col("imputer")).alias("param_name"), F.col("param").alias("param_value"),
        F.lit(None).cast("int").alias("fold"), F.try_element_at(names, F.col("feature")).alias("feature"), "s.*")


def _pending(ledger: sinks.Ledger, study: str, specs: list[Setting]) -> list[Setting]:
    """The settings that lack a trial for any of the masked datasets."""
    trials = {}
    for spec in specs:
        for mechanism in presets.MECHANISMS:
            for level in presets.RATES:
                text = ":".join([study, mechanism, str(level), *[x for x in spec if x is not None]])
                trials[hashlib.md5(text.encode()).hexdigest()[:16]] = spec
    found = ledger.read().where(F.col("trial_id").isin(list(trials))).select("trial_id").distinct().collect()
    missing = {trials[t] for t in trials.keys() - {r[0] for r in found}}
    return [spec for spec in specs if spec in missing]


def run_study(truth: DataFrame, folder: str, specs: list[Setting] = DEFAULT_SPECS,
              seed: int = presets.MASK_SEED) -> Study:
    """Score ``specs`` on twelve masked copies of ``truth``, skipping settings that the ledger holds.

    ``truth`` has ``subject_id`` and the features, without nulls. Age is masked but not scored.
    """
    spark = truth.sparkSession
    features = [c for c in truth.columns if c != "subject_id"]
    truth = materialize(truth)
    study = _identity(truth, seed)
    own, ledger = f"{folder}/study-{study}", sinks.Ledger(spark, f"{folder}/ledger")
    truth = sinks.written_once(truth, f"{own}/truth")
    masks = sinks.written_once(masking.mask_suite(truth, features=features, seed=seed), f"{own}/masked",
                               ["mechanism", "level"])
    pending = _pending(ledger, study, specs)
    families = [("mean", "median"), *[(name,) for name in PARAMETER_NAMES]]
    scored = _scored(truth)
    true_cells = to_long(truth, ["subject_id"], scored)
    for family in families:
        chosen = [spec for spec in pending if spec[0] in family]
        if chosen:
            filled = _write_settings(impute_scenarios(masks, chosen, features=features), f"{own}/filled", chosen)
            errors = metrics.error_table(metrics.align_truth(masks, filled), true_cells, filled.select(*metrics.RUN), scored)
            # Recorded only when the completed datasets and their errors are written.
            ledger.append(_trials(_write_settings(errors, f"{own}/errors", chosen), study))
    filled, errors = (sinks.read_written(spark, f"{own}/{name}", spark.createDataFrame([], schema))
                      for name, schema in (("filled", FILLED), ("errors", ERRORS)))
    return Study(truth, masks, _of_settings(filled, specs), _of_settings(errors, specs))


def _write_settings(rows: DataFrame, path: str, specs: list[Setting]) -> DataFrame:
    """Write a partition for each setting, in few files, and read these settings back."""
    sinks.write_variants(rows.hint("rebalance", "imputer", "param"), path, ["imputer", "param"])
    return _of_settings(sinks.read_written(rows.sparkSession, path, rows), specs)


def _of_settings(rows: DataFrame, specs: list[Setting]) -> DataFrame:
    """The rows of some settings; one list of names prunes partitions and stays cheap to plan."""
    return rows.where(F.concat_ws(":", "imputer", "param").isin([":".join(filter(None, spec)) for spec in specs]))
