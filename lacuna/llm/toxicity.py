"""Tags toxic spans with a linear-chain conditional random field and scores documents.

Only whole documents are labelled, so token labels are derived first: a word of a toxic
document counts as toxic when it, or its beginning, stands in many different surroundings
in toxic documents and hardly in others (surroundings, not occurrences, so that copied
passages count once). The field then learns weights for words, their beginnings, which
inflected forms share, and transitions, by sentence.

Every whole text is scored: forward and backward passes run over all its sentences at once
and give each word's marginal probability. Probable words form the offending spans, and
their expected number, calibrated on the training documents, gives the document's score.

Training takes at most ``MOST_TOXIC`` toxic and ``CLEAN_SHARE`` times as many other labelled
documents, drawn by a hash of their id. Labels never take part in scoring. Null and empty
texts get the score of a text without a toxic word. Without toxic training documents all
scores are 0.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.corpus import map_batches, read_table
from lacuna.llm.words import HashSet, Words, word_blocks

MOST_TOXIC, CLEAN_SHARE = 600, 3
#: Lengths in bytes of the word beginnings that are features, beside the whole word.
STEMS = [None, 4, 5, 6, 7]
#: Standard errors by which the evidence for a toxic feature is reduced; rarest feature used.
CAUTION, FEWEST = 3.0, 5
ROUNDS, RATE, DECAY = 30, 0.5, 1e-6
LONGEST = 256
#: Marginals below this do not count towards a document.
LEAST = 0.05
SPAN_FIELDS = "array<struct<start:int,end:int,score:double>>"

_STOPS = np.zeros(256, bool)
_STOPS[[10, 33, 46, 63]] = True


class Chains:
    """The sentences of a block of texts as chains of words, longest first.

    A sentence of more than ``LONGEST`` words makes several chains.
    """

    def __init__(self, words: Words):
        stops = np.concatenate([[0], np.cumsum(_STOPS[words.data])])[words.starts]
        owner = words.owners()
        new = np.ones(len(owner), bool)
        new[1:] = (stops[1:] != stops[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
        first = np.flatnonzero(place % LONGEST == 0)
        length = np.diff(np.append(first, len(owner)))
        order = np.argsort(-length, kind="stable")
        self.first, self.length, self.words = first[order], length[order], len(owner)
        #: How many chains have more than t words, for t = 0, 1, ...
        self.active = len(length) - np.cumsum(np.bincount(length, minlength=1))[:-1]

    def passes(self, evidence: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of the toxic state; the marginal odds are their product."""
        forward, backward = np.empty(self.words), np.ones(self.words)
        for t, k in enumerate(self.active):
            at = self.first[:k] + t
            if t:
                odds = forward[at - 1]
                forward[at] = evidence[at] * (moves[0, 1] + odds * moves[1, 1]) / (moves[0, 0] + odds * moves[1, 0])
            else:
                forward[at] = evidence[at]
        for t in range(len(self.active) - 1, 0, -1):
            at = self.first[:self.active[t]] + t
            odds = evidence[at] * backward[at]
            backward[at - 1] = (moves[1, 0] + odds * moves[1, 1]) / (moves[0, 0] + odds * moves[0, 1])
        return forward, backward


class Tagger:
    """A two-state conditional random field over hashed words and word beginnings."""

    def __init__(self, features: np.ndarray):
        self.known = HashSet(features)
        self.weights = np.zeros(len(self.known.keys))
        self.bias, self.moves = -3.0, np.zeros((2, 2))
        self.scale = np.array([-4.0, 2.0])

    def features(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of word and known feature."""
        found = [self.known.find(feature_hashes(words, stem)) for stem in STEMS]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def evidence(self, count: int, features: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.exp(np.clip(self.bias + np.bincount(features[0], self.weights[features[1]], count), -30, 30))

    def marginals(self, words: Words) -> np.ndarray:
        """The probability that each word is toxic."""
        if not len(words.starts):
            return np.zeros(0)
        evidence = self.evidence(len(words.starts), self.features(words))
        forward, backward = Chains(words).passes(evidence, np.exp(self.moves))
        return forward * backward / (1 + forward * backward)

    def fit(self, words: Words, labels: np.ndarray) -> None:
        """Climb the conditional likelihood with steps scaled by past gradients."""
        chains, features, count = Chains(words), self.features(words), len(labels)
        inner = np.ones(count, bool)
        inner[chains.first] = False
        later = np.flatnonzero(inner)
        pairs = np.bincount(2 * labels[later - 1] + labels[later], minlength=4).reshape(2, 2)
        seen = np.full(len(self.weights) + 5, 1e-6)
        for _ in range(ROUNDS):
            evidence, moves = self.evidence(count, features), np.exp(self.moves)
            forward, backward = chains.passes(evidence, moves)
            missing = labels - forward * backward / (1 + forward * backward)
            before, after = forward[later - 1], evidence[later] * backward[later]
            joint = np.stack([np.full(len(later), moves[0, 0]), moves[0, 1] * after,
                              moves[1, 0] * before, moves[1, 1] * before * after])
            expected = (joint / joint.sum(0)).sum(1).reshape(2, 2)
            slope = np.concatenate([np.bincount(features[1], missing[features[0]], len(self.weights)),
                                    [missing.sum()], (pairs - expected).ravel()])
            slope -= DECAY * count * np.concatenate([self.weights, np.zeros(5)])
            seen += slope ** 2
            step = RATE * slope / np.sqrt(seen)
            self.weights += step[:len(self.weights)]
            self.bias += step[len(self.weights)]
            self.moves += step[-4:].reshape(2, 2)

    def calibrate(self, expected: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the score's logistic curve over the expected number of toxic words."""
        x, ridge, self.scale = np.stack([np.ones(len(expected)), np.log1p(expected)]), 0.1, np.zeros(2)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(self.scale @ x, -30, 30)))
            curve = (x * (p * (1 - p))) @ x.T + ridge * np.eye(2)
            self.scale = self.scale + np.linalg.solve(curve, x @ (toxic - p) - ridge * self.scale)

    def score(self, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * np.log1p(expected))))


def feature_hashes(words: Words, stem: int | None) -> np.ndarray:
    """A hash of each word's beginning of ``stem`` bytes, or of the whole word."""
    return words.hashes(stem) ^ np.uint64(stem or 0)


def marks_toxicity(feature: np.ndarray, around: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words have a feature whose different surroundings lie mostly in toxic texts."""
    _, places = np.unique(feature * np.uint64(5) + around * np.uint64(2) + toxic.astype(np.uint64), return_index=True)
    values, which = np.unique(feature, return_inverse=True)
    total = np.bincount(which[places], minlength=len(values))
    hits = np.bincount(which[places], toxic[places], len(values))
    return (_lower_bound(hits, total) > 0.5)[which]


def _lower_bound(hits: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Wilson's lower limit of shares."""
    p, z = hits / total, CAUTION ** 2 / total
    return (p + z / 2 - np.sqrt(z * p * (1 - p) + z * z / 4)) / (1 + z)


def train(texts: list[str], toxic: list[int]) -> Tagger | None:
    """A tagger from whole labelled texts, or None when no text is toxic."""
    if not any(toxic):
        return None
    toxic = np.array(toxic, np.int64)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    words = Words(data, np.cumsum([0, *(len(t.encode()) for t in texts)]))
    hashes, owner = words.hashes(), words.owners()
    around = np.zeros(len(hashes), np.uint64)
    around[1:-1] = hashes[:-2] * np.uint64(3) + hashes[2:]
    labels, often = np.zeros(len(hashes), np.int64), []
    for feature in (feature_hashes(words, stem) for stem in STEMS):
        labels |= marks_toxicity(feature, around, toxic[owner]) & (toxic[owner] == 1)
        values, count = np.unique(feature, return_counts=True)
        often.append(values[count >= FEWEST])
    tagger = Tagger(np.concatenate(often))
    tagger.fit(words, labels)
    tagger.calibrate(_expected(tagger.marginals(words), owner, len(texts)), toxic)
    return tagger


def _expected(marginals: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(owner, np.where(marginals >= LEAST, marginals, 0), texts)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a fifth of all ids, by checksum."""
    return F.crc32(key.cast("string")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The bounded sample of labelled documents outside the held-out fifth: ``text, toxic``."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select(
        F.col("doc_id").alias(key), "toxic").distinct()
    draw = F.xxhash64(key)
    sample = usable.where("toxic = 1").orderBy(draw, key).limit(MOST_TOXIC).unionByName(
        usable.where("toxic = 0").orderBy(draw, key).limit(CLEAN_SHARE * MOST_TOXIC))
    return docs.where(F.col(text).isNotNull()).join(F.broadcast(sample), key).select(text, "toxic")


def tag_documents(docs: DataFrame, tagger: Tagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score, spans``: the score from 0 to 1, and toxic words by character position."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        tagger, scores = shared.value, []
        spans: defaultdict[int, list[dict]] = defaultdict(list)
        for first, last, words in word_blocks(batch.column(1)):
            if tagger is None:
                scores.append(np.zeros(last - first))
                continue
            marginals, owner = tagger.marginals(words), words.owners()
            scores.append(tagger.score(_expected(marginals, owner, last - first)))
            found = np.flatnonzero(marginals >= 0.5)
            for k in np.unique(owner[found]).tolist():
                own = found[owner[found] == k]
                starts, ends = (words.characters(x[own], k).tolist() for x in (words.starts, words.ends))
                spans[first + k] = [{"start": a, "end": b, "score": p}
                                    for a, b, p in zip(starts, ends, marginals[own].tolist())]
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.concatenate(scores)),
             pa.array([spans.get(k, []) for k in range(batch.num_rows)], pa.list_(kind))],
            names=[key, "score", "spans"])

    docs = docs.select(key, text)
    return map_batches(docs, lambda: one, f"`{key}` {docs.schema[0].dataType.simpleString()}, "
                                          f"score double, spans {SPAN_FIELDS}")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score, a yes or no, and the offending spans for every document."""
    docs = read_table(spark, folder, "documents")
    rows = training_texts(docs, read_table(spark, folder, "labels")).distinct().collect()
    tagger = train([r["text"] for r in rows], [r["toxic"] for r in rows])
    return tag_documents(docs, tagger).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
