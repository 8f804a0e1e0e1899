"""Groups near-duplicate documents by SimHash fingerprints and a Gray-order index.

A document's words, with A to Z in lower case, form shingles; a bit of its fingerprint is
set when it is set in over half of the shingles' 64-bit hashes. Documents whose fingerprints
differ in few bits are linked, and linked documents form groups.

Equal fingerprints are merged first. The 64 bits are cut into blocks so that two linked
fingerprints agree in all but ``distance`` blocks; each choice of agreeing blocks gathers
its candidates, at most 2**22 fingerprints since the other bits are free. Within such a
gathering fingerprints are sorted by Gray rank and a tree is built over them, whose upper
nodes hold the bits that all members share. Pairs of nodes that already differ in too many
shared bits are dropped with all that lies below them.

Null and empty texts have fingerprint 0. Every input row gives one output row.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.components import connected_components
from lacuna.llm.corpus import map_batches, number_rows, read_table
from lacuna.session import materialize, ship_package

SHINGLE_WORDS, DISTANCE, SEED = 3, 2, 42
#: Blocks beside those that may differ: 4 of 6 agree at distance 2, which leaves 22 free bits.
AGREEING_BLOCKS = 4
#: Children of a tree node; pairs of nodes that are compared at once.
FANOUT, PAIRS = 8, 1 << 18


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(size, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        votes += np.unpackbits(hashes[k:k + (1 << 14)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``key, print``: every document's fingerprint."""
    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(t.as_py(), size) for t in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=[key, "print"])

    docs = docs.select(key, text)
    return map_batches(docs, lambda: one, f"`{key}` {docs.schema[0].dataType.simpleString()}, print long")


def agreement_masks(distance: int = DISTANCE) -> list[int]:
    """Signed masks, one of which covers only equal bits of any two linked fingerprints."""
    edges = np.linspace(0, 64, AGREEING_BLOCKS + distance + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, AGREEING_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the order where neighbours differ in one bit."""
    rank = prints.copy()
    for k in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(k)
    return rank


class GrayIndex:
    """Trees over gatherings of fingerprints; ``same`` and ``value`` are a node's shared bits."""

    def __init__(self, gathering: np.ndarray, prints: np.ndarray):
        order = np.lexsort((gray_rank(prints), gathering))
        self.prints, owner = prints[order], gathering[order]
        ones = zeros = self.prints
        self.levels = [(np.full(len(prints), ~np.uint64(0)), self.prints, None)]
        while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
            begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            place = np.arange(len(owner)) - np.repeat(begin, np.diff(np.append(begin, len(owner))))
            first = np.flatnonzero(place % FANOUT == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(zeros, first)
            self.levels.append((~(ones ^ zeros), ones, np.append(first, len(owner))))
            owner = owner[first]

    def links(self, distance: int):
        """Pairs of linked fingerprints by position, in parts."""
        roots = np.arange(len(self.levels[-1][0]))
        todo = [(len(self.levels) - 1, roots[k:k + PAIRS], roots[k:k + PAIRS]) for k in range(0, len(roots), PAIRS)]
        while todo:
            level, a, b = todo.pop()
            if level == 0:
                yield a[a != b], b[a != b]
                continue
            bounds = self.levels[level][2]
            same, value, _ = self.levels[level - 1]
            for k in range(0, len(a), PAIRS // FANOUT ** 2):
                x, y = a[k:k + PAIRS // FANOUT ** 2], b[k:k + PAIRS // FANOUT ** 2]
                wide = bounds[y + 1] - bounds[y]
                count = (bounds[x + 1] - bounds[x]) * wide
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                left = np.repeat(bounds[x], count) + place // np.repeat(wide, count)
                right = np.repeat(bounds[y], count) + place % np.repeat(wide, count)
                apart = np.bitwise_count((value[left] ^ value[right]) & same[left] & same[right])
                near = (left <= right) & (apart <= distance)
                if near.any():
                    todo.append((level - 1, left[near], right[near]))


def stars(gathering: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint with one that stands for all it can reach in its gathering."""
    index = GrayIndex(gathering, prints)
    root = np.arange(len(prints))
    for a, b in index.links(distance):
        while True:
            low = np.minimum(root[a], root[b])
            if (root[a] == root[b]).all():
                break
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return index.prints[linked], index.prints[root[linked]]


def _link_gatherings(batches, distance: int):
    """Links of a stream that is sorted by choice of blocks and agreeing bits."""
    kept = [np.zeros(0, np.int64)] * 3

    def linked(columns) -> pa.RecordBatch:
        choice, agreed, prints = columns
        new = np.append(True, (choice[1:] != choice[:-1]) | (agreed[1:] != agreed[:-1]))[:len(prints)]
        gathering = np.cumsum(new)
        several = np.bincount(gathering)[gathering] > 1 if len(prints) else new
        a, b = stars(gathering[several], prints[several].view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    for batch in batches:
        kept = [np.concatenate([k, c.to_numpy(zero_copy_only=False).astype(np.int64)])
                for k, c in zip(kept, batch.columns)]
        if not len(kept[0]):
            continue
        last = (kept[0] == kept[0][-1]) & (kept[1] == kept[1][-1])  # may go on in the next batch
        yield linked([c[~last] for c in kept])
        kept = [c[last] for c in kept]
    yield linked(kept)


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                distance: int = DISTANCE) -> DataFrame:
    """``key, print, component`` of every row: the smallest key among all that it is linked to."""
    ship_package(docs.sparkSession)
    prints = materialize(fingerprints(docs, key, text, size), "prints")
    distinct = prints.groupBy("print").agg(F.min(key).alias("first"))
    choices = F.array(*[F.struct(F.lit(k).cast("long").alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("agreed"))
                        for k, m in enumerate(agreement_masks(distance))])
    gathered = distinct.select(F.explode(choices).alias("c"), "print").select("c.*", "print")
    links = gathered.repartition("choice", "agreed").sortWithinPartitions("choice", "agreed").mapInArrow(
        partial(_link_gatherings, distance=distance), "a long, b long")
    members = connected_components(links)
    named = distinct.join(members, distinct["print"] == members["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component"))
    named = named.join(smallest, "group").select("print", "component")
    return prints.join(named, "print").select(key, "print", "component")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest key of each group, with its own columns.

    Keys may repeat or be null: nulls come first, and of equal keys the first row stays.
    """
    numbered, row = number_rows(docs)
    place = F.struct(F.col(key).alias("key"), F.col(row).alias("row")).alias("place")
    groups = near_groups(numbered.select(place, text), "place", text)
    dropped = groups.where(F.col("place.row") != F.col("component.row")).select(F.col("place.row").alias(row))
    return numbered.join(dropped, row, "left_anti").select(docs.columns)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id that it is linked to."""
    found = near_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
