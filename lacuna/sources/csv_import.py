"""Loads CSV deliveries of any size into typed tables, large files in parallel.

Quoted text may hold line breaks, so a file cannot simply be cut at them. It can be cut all the
same: a line break lies inside quotes when an odd number of the lines before it hold an odd number
of quotes. One pass counts such lines per block of each file, which tells every block how it
begins. A second pass joins the lines of each record and parses them where they are read. Only
records that a border between blocks or batches cuts are stored in parts, and joined from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lacuna.session import ship_package

RECORDS = "text string, file string, block long, line long, record long"


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``text, file, block, odd``: all lines, where they come from, and whether their quotes are odd in number."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("odd"))


def _odd_lines_before(lines: DataFrame) -> dict[tuple[str, int], int]:
    """For each block, the lines with odd quotes before it in its file: one number per block."""
    before, total, last = {}, 0, None
    for file, block, odd in lines.groupBy("file", "block").agg(F.sum("odd")).orderBy("file", "block").toLocalIterator():
        total = total if file == last else 0
        before[file, block], total, last = total, total + odd, file
    return before


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, text, _part`` of every record, without each file's header line.

    A record that a border cuts has no text, but parts that tell its number and their place.
    """
    ship_package(spark)
    lines = csv_lines(spark, path)
    before = spark.sparkContext.broadcast(_odd_lines_before(lines))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, odd_before, line = None, 0, 0
        for batch in batches:
            file, block = batch.column("file"), batch.column("block")
            new = np.ones(len(batch), bool)
            new[1:] = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1])).to_numpy(
                zero_copy_only=False)
            starts = np.flatnonzero(new).tolist()
            for a, b in zip(starts, [*starts[1:], len(batch)]):
                here = (file[a].as_py(), block[a].as_py())
                if here != at:
                    at, odd_before, line = here, before.value[here], 0
                header = int(line == 0 and at[1] == 0)
                odd = batch.column("odd")[a:b].to_numpy().astype(np.int64)
                sofar = odd_before + np.cumsum(odd)
                inside = (sofar - odd) % 2 == 1
                # The header line stands alone, and what follows a border is at least a part.
                first = np.flatnonzero(~inside | (np.arange(b - a) <= header))
                cut = inside[first]
                cut[-1] |= sofar[-1] % 2 == 1
                text = batch.column("text")[a:b]
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([*first, b - a], pa.int32()), text),
                                        pa.scalar("\n", text.type))
                yield pa.RecordBatch.from_arrays(
                    [joined, file[a:a + len(first)], block[a:a + len(first)], pa.array(line + first),
                     pa.array((sofar[first] + 1) // 2, mask=~cut)],
                    names=["text", "file", "block", "line", "record"])[header:]
                odd_before, line = int(sofar[-1]), line + b - a

    whole = F.col("record").isNull()
    return lines.mapInArrow(join, RECORDS).select(
        "file", F.when(whole, F.col("text")).alias("text"),
        F.when(~whole, F.struct("record", "block", "line", "text")).alias("_part"))


def _joined(parts: DataFrame) -> DataFrame:
    """The cut records as whole ones, with the columns of ``csv_records``."""
    ordered = F.sort_array(F.collect_list(F.struct("_part.block", "_part.line", "_part.text")))
    return parts.groupBy("file", "_part.record").agg(
        F.array_join(F.transform(ordered, lambda part: part["text"]), "\n").alias("text")).select(
        "file", "text", F.lit(None).cast(parts.schema["_part"].dataType).alias("_part"))


def load_csv(spark: SparkSession, path: str, schema: T.StructType, out: str) -> tuple[DataFrame, DataFrame]:
    """Load a delivery into ``out``; returns its typed rows and the lines that could not be read.

    An empty field is null and ``""`` is an empty text. A line is unreadable when it has too few or
    too many fields, or one that is not of its column's type; it is kept with its file. Both tables
    are written in one pass, in folders of their own. A third folder, where ``readable`` is null,
    keeps the parts of cut records; joined, they are added to the two tables.
    """
    # Nothing in a delivery equals this text, so only empty fields are read as null.
    options = {"nullValue": f"null-{uuid.uuid4().hex}", "emptyValue": "", "escape": '"', "multiLine": "true",
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unreadable", "maxCharsPerColumn": "-1"}
    parsed = T.StructType([*schema.fields, T.StructField("unreadable", T.StringType())])

    def store(records: DataFrame, mode: str) -> DataFrame:
        whole = F.col("_part").isNull()
        rows = records.withColumn("text", F.regexp_replace("text", "\r$", "")).where(~whole | (F.col("text") != ""))
        rows = rows.select("file", "_part", F.from_csv("text", parsed.simpleString()[7:-1].replace(":", " "), options).alias("row"))
        readable = F.when(whole, F.col("row.unreadable").isNull())
        rows = rows.select("row.*", F.when(readable, None).otherwise(F.col("file")).alias("file"), "_part",
                           readable.alias("readable"))
        rows.write.mode(mode).partitionBy("readable").parquet(out)
        return spark.read.schema(rows.schema).parquet(out)

    parts = store(csv_records(spark, path), "overwrite").where("readable is null")
    written = store(_joined(parts), "append")
    return (written.where("readable").select(*schema.fieldNames()),
            written.where("not readable").select("file", F.col("unreadable").alias("line")))
