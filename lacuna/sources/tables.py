"""Declared schemas of the input tables and readers that prune columns at the scan.

Schemas are declared, never inferred: the event log is the largest input and a schema pass
over it would cost a full read. Readers take the folder holding ``<name>.parquet`` (or a
folder of part files) as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, B = T.TimestampNTZType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("subject_id", L), ("gender", S), ("anchor_age", I), ("anchor_year", I),
                        ("anchor_year_group", S), ("dod", TS)),
    "admissions": _schema(("subject_id", L), ("hadm_id", L), ("admittime", TS), ("dischtime", TS),
                          ("deathtime", TS), ("admission_type", S), ("admit_provider_id", S),
                          ("admission_location", S), ("discharge_location", S), ("insurance", S),
                          ("language", S), ("marital_status", S), ("race", S), ("edregtime", TS),
                          ("edouttime", TS), ("hospital_expire_flag", I)),
    "icustays": _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("first_careunit", S),
                        ("last_careunit", S), ("intime", TS), ("outtime", TS), ("los", D)),
    "chartevents": _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("caregiver_id", L),
                           ("charttime", TS), ("storetime", TS), ("itemid", L), ("value", S),
                           ("valueuom", S), ("warning", B)),
    "d_items": _schema(("itemid", L), ("label", S), ("abbreviation", S), ("linksto", S),
                       ("category", S), ("unitname", S), ("param_type", S),
                       ("lownormalvalue", D), ("highnormalvalue", D)),
    "measurement_items": _schema(("itemid", L), ("measurement", S)),
    "trial_scores": _schema(("trial_id", S), ("run_at", TS), ("study", S), ("mechanism", S),
                            ("level", D), ("imputer", S), ("param_name", S), ("param_value", S),
                            ("fold", I), ("feature", S), ("metric", S), ("value", D)),
}

RAW_TABLES = ["patients", "admissions", "icustays", "chartevents", "d_items",
              "measurement_items", "trial_scores"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema; ``columns`` prunes the scan."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: every file that lands in the folder is read once."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor over one folder of tables: ``Tables(spark, root).chartevents``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)
