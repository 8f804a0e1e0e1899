"""Groups spelling variants: words that one inserted, deleted or replaced letter sets apart.

Words are compared through a position index in bit slices: for every place in a word and every
letter, a bit set of the words that have this letter there. Reading a word letter by letter keeps
four sets at once, each updated by a few word-wide operations: the indexed words that agree so
far, and those that agree but for one letter replaced, one too many or one too few. The last two
read the index one place further on or back.

Two words that differ in one letter share their first half or the rest. Words therefore meet only
where they share one of these parts, so the work grows with the vocabulary. Parts that very many
words share are cut into pairs of slices.

A word's form is the most frequent word near it, if that is frequent enough to be what was meant;
following forms leads to its root. Null and empty texts have no words. Case is ignored from A to Z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.corpus import map_batches
from lacuna.llm.words import word_blocks
from lacuna.session import materialize, ship_package

SHORTEST, LEAST, RATIO = 6, 5, 5
#: Words of an index, words read at once, and words of one part that meet in one task.
INDEXED, READ, SLICE = 4096, 256, 1 << 16
#: Letters of an index: long words are indexed in smaller numbers.
LETTERS = 1 << 17

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[65:91] = ASCII_LETTER[97:123] = True


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to A to Z, a to z or U+00C0 to U+00FF (lead byte C3)."""
    lead, inside = data == 0xC3, ASCII_LETTER[data]
    inside |= lead
    inside[1:] |= lead[:-1]
    return inside


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: every run of Latin letters in whole texts and how often it occurs."""
    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, counts = [pa.array([], pa.string())], [np.zeros(0, np.int64)]
        for _, _, block in word_blocks(batch.column(0), latin_letters):
            _, first, count = np.unique(block.hashes(), return_index=True, return_counts=True)
            words.append(block.texts(first))
            counts.append(count)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(words), pa.array(np.concatenate(counts))],
                                          names=["word", "n"])

    found = map_batches(docs.select(text), lambda: one, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bit sets of words by place and letter."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        self.alphabet = np.unique(letters)
        codes = np.searchsorted(self.alphabet, letters)
        spare = -len(codes) % 64
        # One place beyond the last letter, and one letter that no word has.
        self.bits = np.zeros((letters.shape[1] + 1, len(self.alphabet) + 1, (len(codes) + spare) // 64), np.uint64)
        for place in range(letters.shape[1]):
            has = np.zeros((len(self.alphabet), len(codes) + spare), bool)
            has[codes[:, place], np.arange(len(codes))] = True
            self.bits[place, :-1] = np.packbits(has, axis=1, bitorder="little").view(np.uint64)
        self.lengths = {n: np.packbits(np.append(lengths == n, np.zeros(spare, bool)), bitorder="little").view(np.uint64)
                        for n in np.unique(lengths).tolist()}

    def near(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word of ``letters``, all equally long, and an indexed word one error away."""
        codes = np.searchsorted(self.alphabet, letters).clip(max=len(self.alphabet) - 1)
        codes[self.alphabet[codes] != letters] = len(self.alphabet)
        size, none = letters.shape[1], np.zeros((len(letters), self.bits.shape[2]), np.uint64)
        equal, replaced, longer, shorter = ~none, none, none, none
        for i in range(size):
            letter, last = codes[:, i], len(self.bits) - 1
            here = self.bits[min(i, last), letter]
            longer = (longer | equal) & self.bits[min(i + 1, last), letter]
            shorter = (shorter & self.bits[min(i - 1, last), letter] if i else none) | equal
            replaced = (replaced & here) | (equal & ~here)
            equal = equal & here
        found = (replaced & self.lengths.get(size, 0)) | ((longer | equal) & self.lengths.get(size + 1, 0)) | (
            shorter & self.lengths.get(size - 1, 0))
        word, block = np.nonzero(found)
        pair, bit = np.nonzero(np.unpackbits(found[word, block][:, None].view(np.uint8), axis=1, bitorder="little"))
        return word[pair], block[pair] * 64 + bit


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words, filled up with zeros, and the words' lengths."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    wide = np.array(words.to_pylist(), f"<U{max(1, lengths.max(initial=0))}")
    return wide.view(np.uint32).reshape(len(wide), -1), lengths


def near_pairs(group: np.ndarray, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Near words among rows of whole groups, which lie together; every pair is found in one group."""
    words, n, longest, front, indexed, read = (rows.column(c) for c in ("word", "n", "longest", "front", "indexed", "read"))
    longest, front, indexed, read = (x.to_numpy(zero_copy_only=False) for x in (longest, front, indexed, read))
    left, right, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while at < len(group):
        size = max(64, min(INDEXED, LETTERS // int(longest[at:at + INDEXED].max())))
        end = min(at + size, len(group))
        begin, stop = np.searchsorted(group, group[at]), np.searchsorted(group, group[end - 1], "right")
        letters, lengths = _letters(words[at:end])
        index = PositionIndex(letters, lengths)
        for a in range(begin, stop, READ):
            part, sizes = _letters(words[a:min(a + READ, stop)])
            for length in np.unique(sizes).tolist():
                chosen = np.flatnonzero(sizes == length)
                word, other = index.near(part[chosen, :length])
                x, y = chosen[word], other
                shared = min(part.shape[1], letters.shape[1])
                differs = part[x, :shared] != letters[y, :shared]
                first = np.where(differs.any(1), differs.argmax(1), shared)
                x, y, both = x + a, y + at, np.maximum(sizes[x], lengths[y])
                keep = (group[x] == group[y]) & read[x] & indexed[y] & (both == longest[x]) & (
                    front[x] | (first < longest[x] // 2))
                left.append(x[keep])
                right.append(y[keep])
        at = end
    left, right = np.concatenate(left), np.concatenate(right)
    return pa.RecordBatch.from_arrays([words.take(pa.array(left)), words.take(pa.array(right)), n.take(pa.array(right))],
                                      names=["word", "near", "near_n"])


def _meet(batches):
    """Near words in a stream sorted by group; the last group may go on in the next batch."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        rows = table.to_batches()[0] if len(table) else batch
        if not len(rows):
            continue
        group = _group_numbers(rows)
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield near_pairs(group[:cut], rows[:cut])
        held = rows[cut:]
    if held is not None:
        yield near_pairs(np.zeros(len(held), np.int64), held)


def _group_numbers(rows: pa.RecordBatch) -> np.ndarray:
    changes = np.zeros(len(rows), bool)
    for name in ("longest", "front", "part", "slice"):
        column = rows.column(name)
        changes[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.cumsum(changes)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of different rows of ``words`` (``word, n``) one error apart."""
    ship_package(words.sparkSession)
    size = F.length("word")
    half = F.floor(F.col("longest") / 2).cast("int")
    shared = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longest")).select(
        "*", F.explode(F.array(F.lit(True), F.lit(False))).alias("front")).withColumn(
        "part", F.when(F.col("front"), F.substring("word", F.lit(1), half))
        .otherwise(F.expr("substring(word, length(word) - (longest - floor(longest / 2)) + 1)")))
    part = ["longest", "front", "part"]
    large = shared.groupBy(*part).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > SLICE)
    slices = F.coalesce(F.ceil(F.col("size") / SLICE), F.lit(1)).cast("long")
    # In group (i, j) of a part, the words of slice i are indexed and those of slice j are read.
    indexed = F.expr("transform(sequence(0L, slices - 1), k -> (own * slices + k AS slice, true AS indexed, k = own AS read))")
    only_read = F.expr("""transform(filter(sequence(0L, slices - 1), k -> k <> own),
                                    k -> (k * slices + own AS slice, false AS indexed, true AS read))""")
    dealt = shared.join(large, part, "left").withColumn("slices", slices).withColumn(
        "own", F.pmod(F.xxhash64("word"), "slices")).select(
        "word", "n", *part, F.explode(F.concat(indexed, only_read)).alias("group")).select("word", "n", *part, "group.*")
    order = [*part, "slice"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(_meet, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where each ``word`` ends up when forms are followed; every round doubles the step."""
    steps = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(ahead, "root", "left_semi").isEmpty():
            return steps
        steps = materialize(steps.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_forms(words: DataFrame, shortest: int = SHORTEST, least: int = LEAST, ratio: float = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of the words in ``words`` (``word, n``).

    Words of fewer than ``shortest`` letters or ``least`` occurrences are left out. A word has a
    form if the most frequent word near it (of equals, the first in code-point order) is at least
    ``ratio`` times as frequent; otherwise ``form`` and ``form_n`` are null and it is its own root.
    """
    words = materialize(words.where((F.length("word") >= shortest) & (F.col("n") >= least)).select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n")), "forms")
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
