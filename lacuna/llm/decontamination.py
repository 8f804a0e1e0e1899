"""Finds benchmark passages in training text and removes them or their documents.

Every run of ten consecutive words of a benchmark item, or the whole item when it is
shorter, is a window. Their hashes form a set that is broadcast; each task slides over the
words of whole documents, looks its windows up, and compares the words of every hit. Words
are lower-cased runs of letters, digits and characters beyond ASCII.

The broadcast is bounded: the benchmark's size is measured first, and one beyond
``BLOCK_LIMIT`` bytes is applied in blocks, a scan of the documents for each.

Null and empty texts have no words and no hits; items without words have no windows. Items
with a null id mark words but are not listed. Every input row gives one output row.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lacuna.llm.corpus import map_batches, read_table, unused_name
from lacuna.llm.words import HashSet, window_hashes, word_blocks
from lacuna.session import materialize

WINDOW_WORDS = 10
BLOCK_LIMIT = 16 << 20
#: What a scan adds to a document; spans are word positions, end exclusive.
FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class BenchmarkWindows:
    """The windows of benchmark items: a hash set for each length, words and items by hash."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        hashes, self.windows = defaultdict(list), defaultdict(lambda: defaultdict(set))
        texts = pa.array([text for _, text in items], pa.string())
        for first, last, words in word_blocks(texts):
            every = words.hashes()
            for k in range(last - first):
                a, b = words.first[k], words.first[k + 1]
                length = min(size, b - a)
                if not length:
                    continue
                own = [words.word(i) for i in range(a, b)]
                for i, h in enumerate(window_hashes(every[a:b], length).tolist()):
                    hashes[int(length)].append(h)
                    self.windows[length, h][b" ".join(own[i:i + length])].add(items[first + k][0])
        self.windows = {k: dict(v) for k, v in self.windows.items()}
        self.sets = {n: HashSet(np.array(h, np.uint64)) for n, h in hashes.items()}

    def hits(self, words) -> list[tuple[int, int, set]]:
        """Verified windows in a block of texts: first word, word after the last, items."""
        found, every, owner = [], words.hashes(), words.owners()
        for length, known in self.sets.items():
            at, place = known.find(window_hashes(every, length))
            inside = owner[at] == owner[at + length - 1]
            for i, p in zip(at[inside].tolist(), place[inside].tolist()):
                same = self.windows[length, int(known.keys[p])]
                items = same.get(b" ".join(words.word(j) for j in range(i, i + length)))
                if items is not None:
                    found.append((i, i + length, items))
        return found


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", size: int = WINDOW_WORDS, into: str = "overlap") -> DataFrame:
    """All columns of ``docs`` and the struct ``into``: ``FOUND``, spans merged and in order."""
    items = benchmark.select(F.col(item).cast("string"), F.col(item_text)).where(F.col(item_text).isNotNull())
    total = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + total // BLOCK_LIMIT
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == k).collect()
        docs = _scan(docs, BenchmarkWindows([tuple(r) for r in rows], size), text, into)
        if blocks > 1:
            docs = materialize(docs, "passages")
    return docs


def _scan(docs: DataFrame, windows: BenchmarkWindows, text: str, into: str) -> DataFrame:
    """Add the windows' hits to ``into``, which an earlier block may have begun."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    column, begun = docs.columns.index(text), into in docs.columns
    kind = pa.struct([("n_words", pa.int64()),
                      ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                      ("items", pa.list_(pa.string()))])

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        earlier = batch.column(batch.num_columns - 1).to_pylist() if begun else None
        out = []
        for first, last, words in word_blocks(batch.column(column)):
            spans, items = defaultdict(list), defaultdict(set)
            hits = shared.value.hits(words)
            owner = np.searchsorted(words.first, [h[0] for h in hits], "right") - 1
            for (a, b, found), k in zip(hits, owner.tolist()):
                spans[k].append((a - int(words.first[k]), b - int(words.first[k])))
                items[k] |= found
            for k in range(last - first):
                if earlier:
                    spans[k] += [(s["start"], s["end"]) for s in earlier[first + k]["spans"]]
                    items[k] |= set(earlier[first + k]["items"])
                out.append({"n_words": int(words.counts[k]), "spans": _merged(spans.get(k, [])),
                            "items": sorted(items.get(k, set()) - {None})})
        kept = batch.columns[:-1] if begun else batch.columns
        return pa.RecordBatch.from_arrays([*kept, pa.array(out, kind)], names=names)

    plain = docs.drop(into)
    names = [*plain.columns, into]
    return map_batches(docs, lambda: one, StructType([*plain.schema, StructField(into, StructType.fromDDL(FOUND))]))


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], b)
        else:
            out.append({"start": a, "end": b})
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns."""
    into = unused_name(docs, "_overlap")
    found = find_passages(docs, benchmark, into=into)
    return found.where(F.size(f"{into}.spans") == 0).drop(into)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """All documents, with the words of benchmark windows cut out of ``text``.

    What stands between the words of a passage goes with it.
    """
    found = find_passages(docs, benchmark, text=text, into=unused_name(docs, "_overlap"))
    column, names = docs.columns.index(text), docs.columns

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        overlaps, texts = batch.column(batch.num_columns - 1).to_pylist(), []
        for first, last, words in word_blocks(batch.column(column)):
            for k in range(last - first):
                begin, end = words.offsets[k], words.offsets[k + 1]
                parts, at = [], begin
                for span in overlaps[first + k]["spans"]:
                    parts.append(words.raw[at:words.starts[words.first[k] + span["start"]]].tobytes())
                    at = words.ends[words.first[k] + span["end"] - 1]
                texts.append(b"".join([*parts, words.raw[at:end].tobytes()]).decode())
        valid = batch.column(column).is_valid().to_pylist()
        columns = batch.columns[:-1]
        columns[column] = pa.array([t if ok else None for t, ok in zip(texts, valid)], pa.string())
        return pa.RecordBatch.from_arrays(columns, names=names)

    return map_batches(found, lambda: one, docs.schema)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    hit = F.aggregate("overlap.spans", F.lit(0).cast("long"),
                      lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", F.col("overlap.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
                        (F.size("overlap.spans") > 0).alias("contaminated"))
