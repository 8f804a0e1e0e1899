"""File sources and sinks: CSV scans, dataset variants, the append-only trial ledger.

Sinks write Parquet (or CSV with a header) under a path given by the caller. Dataset
variants are partitioned by their variant columns with dynamic partition overwrite, so a
rerun replaces exactly the variants it writes and a restart after a stop converges to the
same files. The ledger append is idempotent: rows already present are not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lacuna.sources.tables import SCHEMAS


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             columns: list[str] | None = None) -> DataFrame:
    """Read CSV with a header; an empty field is null. Without a schema, types are inferred."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def directory_scan(spark: SparkSession, folder: str, exclude: list[str] | None = None,
                   schema: T.StructType | None = None) -> DataFrame:
    """Every ``*.csv`` of a folder except ``exclude`` (file stems), tagged with its stem."""
    reader = spark.read.option("header", True).option("pathGlobFilter", "*.csv")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(folder)
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1)
    df = df.withColumn("source", stem)
    if exclude:
        df = df.where(~F.col("source").isin(exclude))
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite one table (CSV gets a header)."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def write_variants(df: DataFrame, path: str, by: list[str]) -> None:
    """Write dataset variants partitioned by ``by``, replacing only the variants present."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a table written from ``like`` with its schema and column order.

    The schema is given, not inferred, so an empty result (a partitioned write of no rows
    leaves no data files) reads back as an empty table instead of failing.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def read_variant(spark: SparkSession, path: str, **where) -> DataFrame:
    """One dataset variant, pruned to its partition folders."""
    df = spark.read.parquet(path)
    for col, value in where.items():
        df = df.where(F.col(col) == F.lit(value))
    return df


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in any store that Spark writes to."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def written_once(df: DataFrame, path: str, by: list[str] | None = None) -> DataFrame:
    """``df`` as it was first written to ``path``; an unfinished write is done again."""
    if not exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").partitionBy(*(by or [])).parquet(path)
    return read_written(df.sparkSession, path, df)


class Ledger:
    """Append-only Parquet ledger of trial rows; appends skip rows already recorded."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        schema = SCHEMAS["trial_scores"]
        if not self._exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def append(self, rows: DataFrame) -> int:
        """Append the rows not yet in the ledger (exact row match, nulls equal); returns how many."""
        cols = SCHEMAS["trial_scores"].fieldNames()
        new = rows.select(*cols).distinct()
        if self._exists():
            old = self.read()
            cond = [new[c].eqNullSafe(old[c]) for c in cols]
            new = new.join(old, cond, "left_anti")
        new = new.checkpoint(eager=True)
        n = new.count()
        if n:
            new.write.mode("append").parquet(self.path)
        return n

    def trials(self) -> DataFrame:
        """The ledger read back with re-run copies counted once."""
        return self.read().distinct()
