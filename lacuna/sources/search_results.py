"""Loads result files of earlier searches into the trial ledger, so that they need not be run again.

A file ``normalised_MECHANISM_LEVEL.csv`` has a line per trial: the imputer, its setting, an error for
each feature and their average. Mechanism and level stand in the file's name only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.sources.sinks import Ledger
from lacuna.sources.tables import SCHEMAS

FILE_NAME = r"normalised_(.+)_([0-9.]+)\.csv$"
IMPUTER, SETTING, AVERAGE = "imputation_type", "hyperparameter", "average_normalised_mae"


def read_search_results(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of all result files in ``folder``: one per trial and score that is not empty.

    Files may have different features, and columns in any order. A trial's id is a digest of its
    line and file name, so it is the same at every load, and equal lines of a file are one trial.
    The setting 0 stands for none.
    """
    files = spark.read.option("pathGlobFilter", "normalised_*.csv").text(folder).inputFiles()
    if not files:
        return spark.createDataFrame([], SCHEMAS["trial_scores"])
    return reduce(DataFrame.unionByName, [_trials(spark, path) for path in files]).distinct()


def _trials(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("header", True).csv(path)
    features = sorted(c for c in lines.columns if c not in (IMPUTER, SETTING))
    quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in features}
    name = F.col("_metadata.file_name")
    # As JSON, an empty field differs from any text, and column order has no effect.
    content = F.to_json(F.struct(IMPUTER, SETTING, *quoted.values()))
    scores = F.explode(F.array(*[F.struct(
        F.lit(None if c == AVERAGE else c).cast("string").alias("feature"), quoted[c].cast("double").alias("value"))
        for c in features])).alias("score")
    rows = lines.select(
        F.sha2(F.concat_ws("\n", name, content), 256).alias("trial_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("run_at"),
        F.regexp_extract(name, FILE_NAME, 1).alias("mechanism"), F.regexp_extract(name, FILE_NAME, 2).cast("double").alias("level"),
        F.col(IMPUTER).alias("imputer"), F.when(F.col(SETTING).cast("double").eqNullSafe(F.lit(0.0)), None).otherwise(
            F.col(SETTING)).alias("param_value"), scores).where("score.value is not null")
    given = {"study": "reconstruction", "metric": "nmae", "param_name": None, "fold": None}
    types = {f.name: f.dataType for f in SCHEMAS["trial_scores"]}
    return rows.select("*", "score.*", *[F.lit(v).cast(types[c]).alias(c) for c, v in given.items()]).select(*types)


def import_search_results(spark: SparkSession, folder: str, ledger: Ledger) -> int:
    """Append the trials that the ledger does not hold yet; returns how many rows are new."""
    known = ledger.read().select("trial_id").distinct()
    return ledger.append(read_search_results(spark, folder).join(known, "trial_id", "left_anti"))
