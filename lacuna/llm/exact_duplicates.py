"""Removes documents with equal text by Grace hashing over complete contents.

Texts are equal when they are identical after lower-casing A to Z; a null text counts as
empty. Each input task first merges the equal texts that it holds, so a text with very many
copies leaves a task once. Records are then spilled into buckets by hash, through Spark's
shuffle files, which Spark makes anew if an executor is lost. A bucket is read in a stream past an
open-addressing table that holds each distinct content once and compares whole contents. Once
the table holds ``TABLE_BYTES``, contents that it does not know are set aside, partitioned
again by another hash, and so on until every bucket fits.

Of equal texts the row with the largest key stays; a null key counts as smaller than any.
Where several rows share that key, one of them stays. Every input row gives one output row.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.corpus import map_batches, number_rows, read_table
from lacuna.session import materialize, ship_package

TABLE_BYTES = 64 << 20


class ContentTable:
    """An open-addressing hash table of complete contents.

    For each content it keeps the largest key, how many rows have that key, and all rows.
    """

    def __init__(self):
        self.slots, self.bytes = np.full(1 << 10, -1), 0
        self.hashes, self.contents, self.last, self.ties, self.copies = [], [], [], [], []

    def add(self, content: bytes, last, ties: int = 1, copies: int = 1) -> bool:
        """Count rows of a content; False when it is new and the table is full."""
        value = xxhash.xxh3_64_intdigest(content)
        at, mask = value & (len(self.slots) - 1), len(self.slots) - 1
        while (k := self.slots[at]) >= 0:
            if self.hashes[k] == value and self.contents[k] == content:
                self.copies[k] += copies
                if last == self.last[k]:
                    self.ties[k] += ties
                elif last is not None and (self.last[k] is None or last > self.last[k]):
                    self.last[k], self.ties[k] = last, ties
                return True
            at = (at + 1) & mask
        if self.bytes >= TABLE_BYTES:
            return False
        self.slots[at] = len(self.hashes)
        self.bytes += len(content)
        for column, x in ((self.hashes, value), (self.contents, content), (self.last, last),
                          (self.ties, ties), (self.copies, copies)):
            column.append(x)
        if 2 * len(self.hashes) > len(self.slots):
            self._grow()
        return True

    def _grow(self) -> None:
        self.slots = np.full(4 * len(self.slots), -1)
        mask = len(self.slots) - 1
        for k, value in enumerate(self.hashes):
            at = value & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = k

    def batches(self, schema: pa.Schema, finished: bool):
        """The table's rows, those of finished contents with a digest in place of the content."""
        for a in range(0, len(self.contents), 2000):
            part = slice(a, a + 2000)
            contents = self.contents[part]
            digests = [hashlib.sha256(c).digest() if finished else None for c in contents]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, f.type) for x, f in zip(
                    ([None] * len(contents) if finished else contents, digests,
                     self.last[part], self.ties[part], self.copies[part]), schema)], schema=schema)


def _normalised(text: str | None) -> bytes:
    return (text or "").encode().lower()


def digest_rows(docs: DataFrame, key: str, text: str, row: str | None = None) -> DataFrame:
    """``key, digest, size`` of every row's normalised text, and its number, ``row``.

    The column ``row`` may hold the numbers; otherwise they are made here.
    """
    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        contents = [_normalised(t) for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([hashlib.sha256(c).digest() for c in contents], pa.binary()),
             pa.array([len(c) for c in contents], pa.int64()), *batch.columns[2:]],
            names=[key, "digest", "size", *["row"] * bool(row)])

    docs = docs.select(key, text, *([F.col(row).alias("row")] if row else []))
    fields = f"`{key}` {docs.schema[0].dataType.simpleString()}, digest binary, size long" + ", row long" * bool(row)
    rows = map_batches(docs, lambda: one, fields)
    return materialize(rows if row else rows.withColumn("row", F.monotonically_increasing_id()), "digests")


def content_classes(docs: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """One row for each distinct content: ``digest, last, ties, copies``."""
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    fields = f"content binary, digest binary, last {kind}, ties long, copies long"

    def schema_of(last: pa.DataType) -> pa.Schema:
        return pa.schema([("content", pa.binary()), ("digest", pa.binary()), ("last", last),
                          ("ties", pa.int64()), ("copies", pa.int64())])

    def merge(batches):
        """Merge the equal texts of an input task; a full table is handed on and begun anew."""
        table, schema = ContentTable(), None
        for batch in batches:
            schema = schema_of(batch.schema.field(0).type)
            for last, content in zip(batch.column(0).to_pylist(), map(_normalised, batch.column(1).to_pylist())):
                if not table.add(content, last):
                    yield from table.batches(schema, finished=False)
                    table = ContentTable()
                    table.add(content, last)
        if schema:
            yield from table.batches(schema, finished=False)

    def settle(batches):
        """Pass a bucket by its table; contents beyond it are handed on as they came."""
        table, schema = ContentTable(), None
        for batch in batches:
            schema = schema_of(batch.schema.field(2).type)
            rows = zip(*(batch.column(k).to_pylist() for k in (0, 2, 3, 4)))
            aside = [not table.add(*row) for row in rows]
            if any(aside):
                yield batch.filter(pa.array(aside))
        if schema:
            yield from table.batches(schema, finished=True)

    rest, done, level = docs.select(key, text).mapInArrow(merge, fields), [], 0
    while True:
        dealt = rest.repartition(buckets, F.xxhash64("content", F.lit(level)))
        settled = materialize(dealt.mapInArrow(settle, fields), "contents")
        done.append(settled.where("digest is not null").drop("content"))
        rest, level = settled.where("digest is null"), level + 1
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """For every row: ``key``, ``keep`` (the key that stays), ``copies``, ``kept``, ``digest`` and ``row``.

    ``row`` tells apart rows that share a key; the column of that name in ``docs`` may give it.
    """
    rows = digest_rows(docs, key, text, row)
    total = rows.agg(F.sum("size")).first()[0] or 0
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    classes = content_classes(docs, key, text, max(parts, 1 + 2 * total // TABLE_BYTES)).where("copies > 1")
    copied = rows.join(classes, "digest", "left")
    # Rows that share the largest key of their text: the first of them stays.
    tied = rows.join(classes.where("ties > 1"), "digest").where(F.col(key).eqNullSafe(F.col("last")))
    first = tied.groupBy("digest").agg(F.min("row").alias("first"))
    is_last = F.col(key).eqNullSafe(F.col("last")) & F.coalesce(F.col("row") == F.col("first"), F.lit(True))
    alone = F.col("copies").isNull()
    return copied.join(first, "digest", "left").select(
        key, F.when(alone, F.col(key)).otherwise(F.col("last")).alias("keep"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"), (alone | is_last).alias("kept"), "digest", "row")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns; keys may repeat or be null."""
    numbered, row = number_rows(docs)
    dropped = find_copies(numbered, key, text, row).where(~F.col("kept")).select(F.col("row").alias(row))
    return numbered.join(dropped, row, "left_anti").select(docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    found = find_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"),
                        "kept", F.lower(F.hex("digest")).alias("text_sha256"))
