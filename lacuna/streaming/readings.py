"""Chart events as a stream: running worst reading and hourly tumbling means.

The event folder is read with ``readStream`` (each new file once), joined to the item map
(a static, size-checked broadcast side) and aggregated with Spark's state store. Output is
update mode through ``foreachBatch``: each micro-batch writes the keys it changed to its own
``batch_id=N`` folder with overwrite, so a replayed batch after a failure rewrites the same
files instead of adding to them. The current result is, per key, the row of the highest
batch id. A restart from the same checkpoint continues from the last committed offsets and
state, so nothing is counted twice. Late events are kept: no watermark unless asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lacuna.functions.values import parse_number, seconds_between
from lacuna.operators.joins import bounded_broadcast
from lacuna.sources.tables import SCHEMAS


def event_stream(spark: SparkSession, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Chart events as a stream of files: a folder of part files, or a pattern of paths."""
    reader = spark.readStream.schema(SCHEMAS["chartevents"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def parsed_stream(events: DataFrame, items: DataFrame) -> DataFrame:
    mapped = events.select("subject_id", "charttime", "itemid", "value").join(
        bounded_broadcast(items.select("itemid", "measurement")), "itemid", "inner")
    return mapped.withColumn("value_number", parse_number(F.col("value"))).where(
        F.col("value_number").isNotNull())


def worst_reading_stream(events: DataFrame, items: DataFrame) -> DataFrame:
    return parsed_stream(events, items).groupBy("subject_id", "measurement").agg(
        F.max("value_number").alias("max_value"), F.count(F.lit(1)).alias("readings"))


def hourly_mean_stream(events: DataFrame, items: DataFrame,
                       watermark: str | None = None) -> DataFrame:
    # Clock hours have no zone: charted times count from an epoch without one.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    ev = parsed_stream(events, items).withColumn(
        "_t", F.timestamp_seconds(seconds_between(epoch, F.col("charttime"))))
    if watermark:
        ev = ev.withWatermark("_t", watermark)
    agg = ev.groupBy("subject_id", "measurement", F.window("_t", "1 hour").alias("w")).agg(
        F.avg("value_number").alias("mean_value"), F.count(F.lit(1)).alias("readings"))
    return agg.select("subject_id", "measurement",
                      F.timestamp_add("HOUR", (F.unix_seconds("w.start") / 3600).cast("int"), epoch)
                      .alias("window_start"),
                      "mean_value", "readings")


def run_to_table(stream: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Run an aggregation in update mode, writing each batch's changed keys by batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (stream.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_state(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the highest batch id: the current aggregation result."""
    df = spark.read.parquet(out)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
