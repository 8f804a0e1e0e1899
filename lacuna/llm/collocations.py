"""Mines phrases whose words belong together, by growing relations of their occurrences.

Every text has a relation of its occurrences, sorted by place: an array with the phrase that
begins at each word, or 0 where none does and where a piece of text ends. The relation of longer
phrases comes from merging a relation with itself at the next place: two phrases that begin at
neighbouring words and overlap in all but their ends make one that is a word longer. Pairs are
grouped and counted; those under ``least`` go before the next merge. All relations are written,
so a lost executor costs one step at most.

Frequent phrases are told to the tasks by a bit map of fixed size. Where it lets a rare phrase
pass, the joins between the tables of counts drop what grew from it, so counts are exact.

Pieces end at punctuation and line ends, and words at spaces and tabs. Case is ignored from A to
Z. Languages are counted apart; a null language is ``und``. Null and empty texts have no words.
Words and phrases are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.llm.corpus import read_table
from lacuna.llm.words import Words, word_blocks
from lacuna.session import materialize, ship_package

LEAST, LONGEST, SHOWN = 30, 4, 2000
#: A phrase goes when this share of its occurrences, in percent, lies in one longer candidate.
COVERED = 80
#: Bits of the map of frequent phrases: 16 MB.
MAP_BITS = 1 << 27
#: Occurrences that a task sorts at once, and texts whose relations it merges at once.
SORTED, TEXTS = 1 << 18, 500

SEPARATOR = np.zeros(256, bool)
SEPARATOR[list(b".,;:!?\n\x0b\x0c\r")] = True
IN_WORD = ~SEPARATOR
IN_WORD[list(b" \t")] = False


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for two longs."""
    first, second, third, fourth, fifth = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turn(x: np.ndarray, by: int) -> np.ndarray:
        return (x << np.uint64(by)) | (x >> np.uint64(64 - by))

    mixed = np.full(len(left), 42, np.uint64)
    for value in (left, right):
        mixed = mixed + fifth + np.uint64(8) ^ turn(value.view(np.uint64) * second, 31) * first
        mixed = turn(mixed, 27) * first + fourth
        mixed = (mixed ^ (mixed >> np.uint64(33))) * second
        mixed = (mixed ^ (mixed >> np.uint64(29))) * third
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def _word_ids(block: Words, languages: list[str]) -> np.ndarray:
    """A hash of every word and its text's language."""
    seeds = {x: xxhash.xxh64_intdigest(x) for x in set(languages)}
    return (block.hashes() ^ np.array([seeds[x] for x in languages], np.uint64)[block.owners()]).view(np.int64)


def map_blocks(docs: DataFrame, text: str, language: str, make: Callable[[Words, list[str]], pa.RecordBatch],
               schema: str) -> DataFrame:
    """Run ``make`` on the words of whole texts and the texts' languages, a block at a time."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for a, b, block in word_blocks(batch.column(0), IN_WORD.__getitem__):
                yield make(block, languages[a:b])

    spoken = F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang")
    return docs.select(text, spoken).mapInArrow(run, schema)


def count_words(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``id, lang, text, n`` of every word of each language."""
    def count(block: Words, languages: list[str]) -> pa.RecordBatch:
        ids, first, n = np.unique(_word_ids(block, languages), return_index=True, return_counts=True)
        spoken = [languages[k] for k in block.owners()[first].tolist()]
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(spoken, pa.string()), block.texts(first), pa.array(n)],
                                          names=["id", "lang", "text", "n"])

    found = map_blocks(docs, text, language, count, "id long, lang string, text string, n long")
    return found.groupBy("id", "lang", "text").agg(F.sum("n").alias("n"))


class FrequentPhrases:
    """A bit map of fixed size with a bit for the hash of every frequent phrase."""

    def __init__(self, phrases: DataFrame):
        bit = F.col("id").bitwiseAND(F.lit(MAP_BITS - 1)) + 1
        parts = phrases.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        size = 1 << 15
        bits = np.zeros((MAP_BITS // size + 1, size // 8), np.uint8)
        for part, found in parts.toLocalIterator():
            bits[part - 1] = np.frombuffer(found, np.uint8)
        self.shared: Broadcast = phrases.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    @staticmethod
    def keep(bits: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """The phrases, with 0 in place of those that are not in the map."""
        bit = phrases & (MAP_BITS - 1)
        return np.where((bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1, phrases, 0)


def word_occurrences(docs: DataFrame, frequent: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``phrases`` of every text: its words in order, with 0 before each piece and for rare words."""
    shared = FrequentPhrases(frequent).shared

    def place(block: Words, languages: list[str]) -> pa.RecordBatch:
        ids = FrequentPhrases.keep(shared.value, _word_ids(block, languages))
        ends = np.cumsum(SEPARATOR[block.data])[block.starts]
        begins = np.append(True, ends[1:] != ends[:-1])[:len(ids)]
        begins[block.first[:-1][block.counts > 0]] = True
        before = np.append(0, np.cumsum(begins))
        phrases = np.zeros(len(ids) + before[-1], np.int64)
        phrases[np.arange(len(ids)) + before[1:]] = ids
        return _relation(block.first + before[block.first], phrases)

    return map_blocks(docs, text, language, place, "phrases array<long>")


def _relation(offsets: np.ndarray, phrases: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(phrases))],
                                      names=["phrases"])


def count_neighbours(occurrences: DataFrame, least: int) -> DataFrame:
    """``left, right, n``: phrases that begin at neighbouring words ``least`` times or more."""
    ship_package(occurrences.sparkSession)

    def count(batches):
        for batch in batches:
            phrases = batch.column(0).flatten().to_numpy()
            for a in range(0, len(phrases) - 1, SORTED):
                left, right = phrases[a:a + SORTED], phrases[a + 1:a + SORTED + 1]
                both = (left[:len(right)] != 0) & (right != 0)
                left, right = left[:len(right)][both], right[both]
                # Sorted by half of each hash; where others come between, equal pairs are summed later.
                order = np.argsort((left & (-1 << 32)) | ((right >> 32) & 0xFFFFFFFF))
                left, right = left[order], right[order]
                new = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[:len(left)]
                first = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(left[first]), pa.array(right[first]), pa.array(np.diff(np.append(first, len(left))))],
                    names=["left", "right", "n"])

    found = occurrences.select("phrases").mapInArrow(count, "left long, right long, n long")
    return found.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def merge_neighbours(occurrences: DataFrame, frequent: DataFrame) -> DataFrame:
    """The occurrences of phrases that are one word longer, of those that are frequent."""
    shared = FrequentPhrases(frequent).shared
    ship_package(occurrences.sparkSession)

    def merge(batches):
        for batch in batches:
            for a in range(0, len(batch), TEXTS):
                column = batch.column(0).slice(a, TEXTS)
                phrases = column.flatten().to_numpy()
                longer = np.zeros(len(phrases), np.int64)
                at = np.flatnonzero((phrases[:-1] != 0) & (phrases[1:] != 0))
                longer[at] = FrequentPhrases.keep(shared.value, hash_pairs(phrases[at], phrases[at + 1]))
                yield _relation(np.append(0, np.cumsum(column.value_lengths().to_numpy())), longer)

    return occurrences.select("phrases").mapInArrow(merge, "phrases array<long>")


def _name(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases from pairs of phrases that are a word shorter; pairs of rare ones go."""
    left = shorter.select(F.col("id").alias("left"), "lang", F.col("text").alias("start"), F.col("words").alias("from"))
    right = shorter.select(F.col("id").alias("right"), F.col("last"), F.element_at("words", -1).alias("end"))
    return pairs.join(left, "left").join(right, "right").select(
        F.xxhash64("left", "right").alias("id"), "lang", F.concat_ws(" ", "start", "last").alias("text"), "last",
        F.concat("from", F.array("end")).alias("words"), "n")


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST, longest: int = LONGEST,
                     text: str = "text", language: str = "lang") -> list[DataFrame]:
    """A table for each length up to ``longest``: ``id, lang, text, last, words, n`` of its frequent phrases."""
    levels = [materialize(words.where(F.col("n") >= least).select(
        "id", "lang", "text", F.col("text").alias("last"), F.array("id").alias("words"), "n"), "phrases")]
    occurrences = materialize(word_occurrences(docs, levels[0], text, language), "occurrences")
    while len(levels) < longest:
        levels.append(materialize(_name(count_neighbours(occurrences, least), levels[-1]), "phrases"))
        if len(levels) < longest:
            occurrences = materialize(merge_neighbours(occurrences, levels[-1]), "occurrences")
    return levels


def _part(words: list[Column]) -> Column:
    """The id of the phrase that consists of these words."""
    return words[0] if len(words) == 1 else F.xxhash64(_part(words[:-1]), _part(words[1:]))


def score_phrases(levels: list[DataFrame]) -> DataFrame:
    """Phrases of two words or more with ``l``, ``r`` and ``score`` of the cut that scores lowest."""
    counts = reduce(DataFrame.unionByName, levels).select("id", "n")
    cuts, inner = [], []
    for size, phrases in enumerate(levels[1:], 2):
        words = [F.element_at("words", k + 1) for k in range(size)]
        cuts.append(phrases.select("id", "lang", "text", F.col("n").alias("a"), F.explode(F.array(*[
            F.struct(F.lit(k).alias("cut"), _part(words[:k]).alias("first"), _part(words[k:]).alias("rest"))
            for k in range(1, size)])).alias("c")).select("*", "c.*").drop("c"))
        parts = [_part(words[a:a + n]) for n in range(2, size) for a in range(size - n + 1)]
        if parts:
            inner.append(phrases.select(F.explode(F.array(*parts)).alias("id"), F.col("n").alias("longer")))
    lowest = reduce(DataFrame.unionByName, cuts).join(
        counts.select(F.col("id").alias("first"), F.col("n").alias("l")), "first").join(
        counts.select(F.col("id").alias("rest"), F.col("n").alias("r")), "rest").withColumn(
        "score", F.expr("(2000000 * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)")).groupBy(
        "id", "lang", "text", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    scored = lowest.select("id", "lang", F.col("text").alias("phrase"), "a", "lowest.l", "lowest.r", "lowest.score")
    if not inner:
        return scored
    longer = reduce(DataFrame.unionByName, inner).groupBy("id").agg(F.max("longer").alias("longer"))
    return scored.join(longer, "id", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a"))).drop("longer")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, shown: int = SHOWN,
                 text: str = "text", language: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``shown`` best phrases of each language.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do, and ``n`` how
    many words the language has. The score is 2,000,000 a / (l + r), rounded down, for the cut into
    two parts that makes it lowest. Phrases that mostly occur inside one longer phrase are left out.
    """
    words = materialize(count_words(docs, text, language), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    scored = score_phrases(frequent_phrases(docs, words, least, longest, text, language))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases: each of many parts finds its best before they meet.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = scored.withColumn("part", F.pmod("id", F.lit(parts)))
    for group in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(
            F.col("rank") <= shown)
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of ``documents`` whose words belong together most, by language."""
    return collocations(read_table(spark, folder, "documents"))
