"""Collocations against counts of all phrases, on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lacuna.llm import collocations


def brute_force(rows, least, shown):
    """Every phrase of up to four words counted in plain Python."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[a:a + n]) for n in range(1, 5) for a in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[a:a + n]) for p, f in frequent.items() for n in range(2, len(p) - 1)
               for a in range(1, len(p) - n + 1) if 100 * f >= 80 * counts[(p[0], *p[a:a + n])]}
    found = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in covered:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, p.decode(), -a, l, r, total[lang], -s)
            for lang, all_ in found.items() for rank, (s, a, p, l, r) in enumerate(sorted(all_)[:shown], 1)}


@pytest.fixture(scope="module")
def rows():
    random.seed(2)
    words = ["New", "york", "city", "the", "of", "é x", "A-b", "日本", "x", "x", "zoo"]
    texts = []
    for _ in range(400):
        made = [random.choice([" ", "  ", "\t", ". ", ",", "\r\n", " "]).join(random.choices(words, k=2)) for _ in range(12)]
        texts.append(" ".join(made) + random.choice([" new York city hall", " in the city of x x x", ""]))
    return [(random.choice(["en", "en", "de", None, "", "und"]), t) for t in texts] + [
        ("en", None), ("en", ""), (None, " \t.,"), ("fr", "bon jour " * 40000), ("fr", "bon")]


@pytest.mark.parametrize("sorted_at_once", [collocations.SORTED, 50])
def test_equals_counts_of_all_phrases(spark, monkeypatch, rows, sorted_at_once):
    monkeypatch.setattr(collocations, "SORTED", sorted_at_once)
    table = spark.createDataFrame([(t, l, 1) for l, t in rows[:150 if sorted_at_once == 50 else None]],
                                  "text string, lang string, n int").repartition(3)
    found = [tuple(r) for r in collocations.collocations(table, 10, shown=60).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force([(r["lang"], r["text"]) for r in table.collect()], 10, 60)


def test_pairs_hash_as_in_spark(spark):
    pairs = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, (50, 2))
    table = spark.createDataFrame(pairs.tolist(), "a long, b long")
    assert [r[0] for r in table.select(F.xxhash64("a", "b")).collect()] == collocations.hash_pairs(
        pairs[:, 0].copy(), pairs[:, 1].copy()).tolist()


def test_job_over_the_tables(spark, odd_root):
    table = spark.read.parquet(os.path.join(odd_root, "documents.parquet")).select("lang", "text").collect()
    found = collocations.document_collocations(spark, odd_root).collect()
    assert {tuple(r) for r in found} == brute_force([tuple(r) for r in table], 30, 2000)
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
