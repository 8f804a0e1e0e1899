"""Spelling variants against edit distances, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lacuna.llm import spelling


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> set:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-n, v) for v, n in words.items() if one_error(v, w)) for w in words}
    form = {w: near[w][0][1] for w, n in words.items() if near[w] and -near[w][0][0] >= 5 * n}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.fixture(scope="module")
def counts():
    random.seed(11)
    words = {"".join(random.choices("abé", k=random.randint(5, 9))): random.choice([4, 5, 9, 30, 200, 1100, 6000])
             for _ in range(900)}
    return words | {"a" * k: 5 ** (k % 4 + 1) for k in range(4, 12)} | {"x" * 3000: 7, "x" * 3001: 70}


@pytest.mark.parametrize("slice_size", [spelling.SLICE, 20])
def test_equals_all_edit_distances(spark, monkeypatch, counts, slice_size):
    monkeypatch.setattr(spelling, "SLICE", slice_size)
    monkeypatch.setattr(spelling, "INDEXED", 128)
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    rows = [tuple(r) for r in spelling.spelling_forms(table).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_force(counts)


def test_counts_latin_runs_of_whole_texts(spark):
    texts = ["Éa aÉ ÉA x1y", None, "", "ça_ça Ça ÿ×ß Œuvre", "long " * 300000, "日本 naïve"]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    want = Counter()
    for t in texts:
        want.update(re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    assert {r["word"]: r["n"] for r in spelling.count_words(table).collect()} == want
    assert spelling.spelling_forms(spelling.count_words(table.limit(0))).count() == 0
