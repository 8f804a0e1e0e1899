"""Vector search against all products, on made-up vectors with ties and odd rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from lacuna.llm import vector_search


def brute_force(rows, queries, k, scale):
    """Every product in plain Python integers."""
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in usable:
        if q in queries:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("query_bytes", [vector_search.QUERY_BYTES, 4000])
def test_equals_all_products(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(vector_search, "QUERY_BYTES", query_bytes)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=40).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(40)]  # ties
    rows += [(400, None), (401, [None] * 40), (402, [math.nan] * 40), (403, [math.inf] * 40), (404, []),
             (405, [9.0]), (406, [1e12] * 40), (None, [1.0] * 40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = {i for i, _ in rows if i is not None and i % 5 == 0}
    found = vector_search.largest_products(table, table.where("vec_id % 5 = 0"), 4, scale=10)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, queries, 4, 10)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, -4.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.largest_products(table, table.limit(1), 5).collect()] == [(0, 1, 1, -5)]
    assert vector_search.largest_products(table.limit(0), table, 5).count() == 0
    assert vector_search.largest_products(table, table.limit(0), 5).count() == 0


def test_bounds_leave_out_most_products():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 64)) * 40 * np.geomspace(1, 0.05, 64)
    vectors = np.floor(centres[np.arange(20000) % 8] + rng.normal(size=(20000, 64)))
    best = vector_search.BestMatches(np.arange(0, 8 * 64, 8), vectors[np.arange(0, 8 * 64, 8)], 5)
    best.add(np.arange(20000), vectors)
    assert best.products < 0.6 * 20000 * 64 * 4
    scores = vectors[0] @ vectors.T
    scores[0] = -1e9
    assert best.scores[0].tolist() == sorted(scores, reverse=True)[:5]


def test_job_over_the_tables(spark, odd_root):
    rows = vector_search.nearest_embeddings(spark, odd_root).collect()
    table = spark.read.parquet(os.path.join(odd_root, "embeddings.parquet")).select("vec_id", "embedding").collect()
    queries = {r[0] for r in table if r[0] % 50 == 0}
    assert {tuple(r) for r in rows} == brute_force([tuple(r) for r in table], queries, 5, 256)
