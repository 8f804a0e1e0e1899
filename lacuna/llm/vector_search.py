"""Exact search for the vectors with the largest inner products, by columnar branch and bound.

Candidates are held upright: all first components lie together, then all second ones, and so
on. Scores are summed over a few dimensions at a time. After each step the length of what is
left of a query and of a candidate bounds what their score can still gain, and candidates that
cannot reach the lowest score that counts any more are left out of the next step.

Queries go to the tasks in parts of at most ``QUERY_BYTES``; each part is held against every
row, and a task hands on its best ``k`` rows for each query.

Components are multiplied by ``scale`` and rounded down, so scores are whole numbers and equal
scores are certain. They are exact; those beyond 64 bits are given as the last 64-bit number.
Rows with a null key, without a vector, or with a null or non-finite component take no part. In
vectors of different lengths missing components are zero. Rows that share a query's key are never
its matches; queries that share a key are searched one by one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.llm.corpus import read_table
from lacuna.session import materialize, ship_package

QUERY_BYTES = 32 << 20
#: Dimensions summed between two rounds of pruning, and queries and candidates met at once.
STEP, TILE, CHUNK = 16, 64, 4096
LOWEST = np.iinfo(np.int64).min


def usable_rows(keys: pa.Array, vectors: pa.Array, scale: float, width: int | None = None):
    """Keys and whole-numbered vectors of the rows that take part, cut or filled to ``width``."""
    there = pc.and_(keys.is_valid(), vectors.is_valid())
    keys, vectors = keys.filter(there), vectors.filter(there)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        flat = np.floor(scale * vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = int(sizes.max(initial=0)) if width is None else width
    whole = np.ones(len(sizes), bool)
    whole[row[~np.isfinite(flat)]] = False
    matrix, inside = np.zeros((len(sizes), width)), place < width
    matrix[row[inside], place[inside]] = flat[inside]
    return keys.to_numpy(zero_copy_only=False)[whole], matrix[whole]


def lengths_left(columns: np.ndarray) -> np.ndarray:
    """For each step, the length of every vector's part from that step on."""
    squares = np.add.reduceat(columns ** 2, np.arange(0, len(columns), STEP), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


class BestMatches:
    """The ``k`` best rows seen so far for each query."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, k: int):
        self.keys, self.k, self.products = keys, k, 0
        # Dimensions in which queries are long come first, so that bounds tighten early.
        self.dimensions = np.argsort(-(vectors ** 2).sum(0), kind="stable")
        self.columns = np.ascontiguousarray(vectors.T[self.dimensions])
        self.left, self.largest = lengths_left(self.columns), np.abs(vectors).max(initial=0)
        self.scores = np.full((len(keys), k), LOWEST)
        self.rows = np.zeros((len(keys), k), np.int64)

    def add(self, keys: np.ndarray, vectors: np.ndarray) -> None:
        """Hold rows against all queries."""
        for a in range(0, len(keys), CHUNK):
            part, columns = keys[a:a + CHUNK], np.ascontiguousarray(vectors[a:a + CHUNK].T[self.dimensions])
            exact = len(columns) * self.largest * np.abs(columns).max(initial=0) < 2 ** 53
            left = lengths_left(columns) if exact else None
            for b in range(0, len(self.keys), TILE):
                tile = slice(b, b + TILE)
                alive, scores = self._prune(tile, columns, left) if exact else self._long_products(tile, columns)
                self._keep(tile, part[alive], scores)

    def _prune(self, tile: slice, columns: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that may count for a query of the tile, and their scores with all of them."""
        queries, needed = self.columns[:, tile], self.scores[tile, -1:].astype(float)
        alive, scores = np.arange(columns.shape[1]), 0.0
        for step, d in enumerate(range(0, len(columns), STEP)):
            scores = scores + queries[d:d + STEP].T @ columns[d:d + STEP]
            self.products += scores.size
            if d + STEP < len(columns):
                gain = np.outer(self.left[step + 1, tile], left[step + 1]) * (1 + 1e-9) + 1
                near = (scores + gain >= needed).any(0)
                alive, scores, columns, left = alive[near], scores[:, near], columns[:, near], left[:, near]
        return alive, np.broadcast_to(scores, (queries.shape[1], len(alive))).astype(np.int64)

    def _long_products(self, tile: slice, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores in integers of any length, for components too large for exact doubles."""
        whole = np.vectorize(int, otypes=[object])
        scores = whole(self.columns[:, tile].T) @ whole(columns)
        return np.arange(columns.shape[1]), np.clip(scores, LOWEST + 1, -(LOWEST + 1)).astype(np.int64)

    def _keep(self, tile: slice, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored rows into the best of a tile; equal scores go to the smaller key."""
        scores = np.where(rows == self.keys[tile, None], LOWEST, scores)
        needed = self.scores[tile, -1]
        if scores.shape[1] > self.k:
            needed = np.maximum(needed, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, at = np.nonzero((scores >= needed[:, None]) & (scores > LOWEST))
        if not len(query):
            return
        held, place = np.nonzero(self.scores[tile] > LOWEST)
        query, row, score = (np.concatenate(x) for x in (
            (query, held), (rows[at], self.rows[tile][held, place]), (scores[query, at], self.scores[tile][held, place])))
        order = np.lexsort((row, ~score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.scores[tile][query[best], rank[best]] = score[best]
        self.rows[tile][query[best], rank[best]] = row[best]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id",
                     vector: str = "embedding", scale: float = 1.0) -> DataFrame:
    """``query, rank, match, score``: the ``k`` best rows of ``vectors`` for each of ``queries``.

    Keys are integers. Equal scores rank by key. A query with fewer other rows has fewer matches.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    queries = materialize(queries.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"),
                                         F.monotonically_increasing_id().alias("number")), "queries")
    longest, count = queries.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    width = max(longest or 0, 1)
    parts = 1 + 8 * width * count // QUERY_BYTES

    def search(part: int) -> DataFrame:
        asked = queries.where(F.col("number") % parts == part).toArrow().combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in asked.columns]
        shared = spark.sparkContext.broadcast(usable_rows(columns[0], columns[1], scale, width))

        def best_of_task(batches):
            best = BestMatches(*shared.value, k)
            for batch in batches:
                best.add(*usable_rows(batch.column(0), batch.column(1), scale, width))
            query, place = np.nonzero(best.scores > LOWEST)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (query * parts + part, best.keys[query],
                                                   best.rows[query, place], best.scores[query, place])],
                names=["number", "query", "match", "score"])

        rows = vectors.select(F.col(key).cast("long"), vector)
        return rows.mapInArrow(best_of_task, "number long, query long, match long, score long")

    found = reduce(DataFrame.unionByName, map(search, range(parts)))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "match")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query", "rank", "match", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every row whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    found = largest_products(vectors, vectors.where("vec_id % 50 = 0"), 5, scale=256)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("match").alias("vec_id"), "score")
