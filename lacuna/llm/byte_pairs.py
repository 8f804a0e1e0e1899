"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

A text is split into pieces by the vocabulary's pattern, and each piece starts as single
bytes. The leaves of a segment tree hold the merge rank of every adjacent pair; its root
names the leftmost pair of the lowest rank. A merge changes three leaves, each in
logarithmic time, so a piece of n bytes costs O(n log n) however long it is. The trees of
many pieces are rows of one array and take their merges together. Pieces recur, so each
worker keeps the ids of those that it has met.

The vocabulary has a fixed size and is broadcast. A null text counts as empty and has no
tokens; every input row gives one output row.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lacuna.llm.corpus import map_batches, read_table, tokenizer_path

#: Splits a text into contractions, words, numbers, other marks and white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts up to U+024F, which the standard library splits faster.
LATIN_PIECES = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_\xb2\xb3\xb9\xbc-\xbe]+| ?[\d\xb2\xb3\xb9\xbc-\xbe]+"
    r"| ?(?:[^\w\t-\r \x85\xa0]|_)+|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+")
BEYOND_LATIN = re.compile("[^\0-\u024f]")
#: Pieces that a task remembers before it starts anew, and tree leaves that it works on at once.
CACHED_PIECES, TREE_CELLS = 400_000, 1 << 16
#: The rank of pairs that never merge; a leaf holds a rank above ``SHIFT`` bits of position.
NO_PAIR, SHIFT = 1 << 24, 36


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in plain}
    table.update({chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)})
    return table


class BytePairs:
    """A byte-level vocabulary: token bytes by id, merge ranks and special tokens."""

    def __init__(self, definition: dict):
        model, to_byte = definition["model"], byte_characters()
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.tokens = {i: bytes(to_byte[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.tokens.update({i: t.encode() for t, i in self.special.items()})
        self.byte_ids = np.zeros(256, np.int64)
        for i, t in self.tokens.items():
            if len(t) == 1:
                self.byte_ids[t[0]] = i
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[left] << 32 | ids[right] for left, right in pairs], np.int64)
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.merged = np.array([ids[left + right] for left, right in pairs], np.int64)
        self.cache: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> BytePairs:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, ``NO_PAIR`` for pairs that never merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0),
                        self.pair_ranks[at], NO_PAIR)

    def merge_pieces(self, pieces: list[bytes], levels: int) -> list[bytes]:
        """The ids of pieces of at most 2**levels + 1 bytes, each by a segment tree of its own.

        The trees are rows of one array: every pass reads all roots and makes each piece's
        next merge, until no piece has a pair left to merge.
        """
        size, count = 1 << levels, len(pieces)
        width = size + 3  # positions 0..size, then two that stand for "before" and "after"
        lengths = np.array([len(p) for p in pieces])
        inside = np.arange(width) < lengths[:, None]
        ids = np.full((count, width), -1)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 1), (count, 1))
        after[np.arange(count), lengths - 1] = size + 2
        before = np.tile(np.arange(-1, width - 1), (count, 1))
        before[:, 0] = size + 1
        tree = np.full((count, 2 * size), NO_PAIR << SHIFT)
        # A leaf is the pair's rank and then its position: among equal ranks the leftmost is least.
        tree[:, size:] = self.ranks(ids[:, :size], ids[:, 1:size + 1]) << SHIFT | np.arange(size)
        for level in range(levels - 1, -1, -1):
            nodes = np.arange(1 << level, 2 << level)
            tree[:, nodes] = np.minimum(tree[:, 2 * nodes], tree[:, 2 * nodes + 1])
        row = np.arange(count)
        while True:
            root = tree[row, 1]
            more = root < NO_PAIR << SHIFT
            row, root = row[more], root[more]
            if not len(row):
                break
            at = root & ((1 << SHIFT) - 1)
            gone = after[row, at]
            right, left = after[row, gone], before[row, at]
            token = self.merged[root >> SHIFT]
            ids[row, at], ids[row, gone] = token, -1
            after[row, at], before[row, right] = right, at
            # The merged pair's own leaf, the one to its left, and that of the token now gone.
            first = left == size + 1
            changed = np.stack([np.where(gone < size, gone, at), np.where(first, at, left), at])
            tree[row, size + changed[0]] = NO_PAIR << SHIFT
            tree[row, size + changed[1]] = self.ranks(ids[row, left], token) << SHIFT | changed[1]
            tree[row, size + at] = self.ranks(token, ids[row, right]) << SHIFT | at
            node = size + changed
            for _ in range(levels):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, pieces: set[str]) -> None:
        """Put the ids of new pieces into the cache, those of like length together."""
        by_levels = defaultdict(list)
        for piece in pieces:
            by_levels[max(0, len(piece.encode()) - 2).bit_length()].append(piece)
        for levels, group in by_levels.items():
            step = max(1, TREE_CELLS >> levels)
            for k in range(0, len(group), step):
                part = group[k:k + step]
                self.cache.update(zip(part, self.merge_pieces([p.encode() for p in part], levels)))

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, each as little-endian unsigned 32-bit integers.

        Special tokens written in a text count as such.
        """
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        self.cache.update({t: i.to_bytes(4, "little") for t, i in self.special.items()})
        split = [self._pieces(t) for t in texts]
        cache = self.cache
        self._learn({p for pieces in split for p in pieces if p not in cache})
        return [b"".join(map(cache.__getitem__, pieces)) for pieces in split]

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a text; special tokens are cut out before the pattern applies."""
        split = (PIECES if BEYOND_LATIN.search(text) else LATIN_PIECES).findall
        marks = [t for t in self.special if t in text]
        if not marks:
            return split(text)
        parts = re.split("(" + "|".join(map(re.escape, marks)) + ")", text)
        return [p for k, part in enumerate(parts)
                for p in ([part] if k % 2 else split(part))]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that form no character become U+FFFD."""
        tokens = map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the token ids of every text, an empty list for empty and null texts."""
    def ids(pairs: BytePairs, texts: list[str]) -> list[pa.Array]:
        found = [np.frombuffer(x, "<i4") for x in pairs.encode_batch(texts)]
        return [pa.array(found, pa.list_(pa.int32()))]

    return _encoded(docs.select(key, text), vocabulary, key, "tokens array<int>", ids)


def token_digests(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, token count and the SHA-256 of the ids and of the text decoded from them.

    The ids are hashed as little-endian unsigned 32-bit integers.
    """
    def digests(pairs: BytePairs, texts: list[str]) -> list[pa.Array]:
        counts, of_ids, of_text = [], [], []
        for ids in pairs.encode_batch(texts):
            counts.append(len(ids) // 4)
            of_ids.append(hashlib.sha256(ids).hexdigest())
            of_text.append(hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]

    return _encoded(docs.select(key, text), vocabulary, key,
                    "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _encoded(docs: DataFrame, vocabulary: str, key: str, columns: str, work) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(BytePairs.load(vocabulary))
    names = [key, *(c.split()[0] for c in columns.split(", "))]

    def make():
        pairs = shared.value

        def one(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), *work(pairs, texts)], names=names)
        return one

    return map_batches(docs, make, f"`{key}` {docs.schema[0].dataType.simpleString()}, {columns}")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded whole."""
    return token_digests(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
