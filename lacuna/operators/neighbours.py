"""Exact nearest-donor search in bounded memory: receiver blocks against donor blocks.

Rows are hashed into receiver blocks and larger donor blocks. Each receiver row is copied once per
donor block and each donor row once per receiver block, so every (receiver block, donor
block) pair meets in one ``cogroup`` task by an equi-join on the pair id. A task works on as many
receivers at once as keep its distance matrix small. Rough distances come from matrix products;
only donors near enough to be chosen are compared exactly and sorted. A task emits one row per
missing cell with its k best donors, never all pairs. Work is O(receivers x donors); memory per
task is bounded by the sizes of its blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.session import ship_package

#: Receivers in a block, and how many times more donors a block has.
BLOCK_ROWS, DONORS_PER_RECEIVER = 8192, 8
#: Distances that a task holds at once.
MATRIX_CELLS = 1 << 21
#: A receiver's donors that are compared for all of its missing cells together.
SHORTLIST = 256
#: More than matrix products can be off for columns scaled to [0, 1].
SLACK = 1e-9
#: Donors of which only the nearest is looked at to find how far a receiver's shortlist reaches.
DONORS_TOGETHER = 16

NEAR_SCHEMA = "rkey long, feature string, near array<struct<dist:double,dkey:long,dvalue:double>>"


def block_count(rows: int, block_rows: int = BLOCK_ROWS) -> int:
    return max(1, int(math.ceil(rows / block_rows)))


def nearest_candidates(receivers: DataFrame, donors: DataFrame, key: str, features: list[str], k: int,
                       block_rows: int = BLOCK_ROWS, groups: list[str] | None = None) -> DataFrame:
    """``rkey, feature, near`` for every missing cell that has a comparable donor.

    Both tables have the columns scaled to [0, 1] as ``s0``, ``s1``, ...; donors have their own values
    as ``v0``, ``v1``, ... too. ``near`` lists the ``k`` nearest donors (all, if fewer) as ``dist, dkey,
    dvalue``; ties go to the smaller key. With ``groups`` (for example the dataset variant), receivers
    only meet donors of their own group: all groups run in the same job.
    """
    groups = groups or []
    ship_package(receivers.sparkSession)
    sizes, dsizes = ([row["count"] for row in table.groupBy(*groups).count().collect()] for table in (receivers, donors))
    r_blocks = block_count(max(sizes, default=0), block_rows)
    d_blocks = block_count(max(dsizes, default=0), block_rows * DONORS_PER_RECEIVER)
    # Of one type on both sides, else equal blocks are dealt to different partitions.
    rb = F.pmod(F.xxhash64(F.col(key), F.lit("receiver")), F.lit(r_blocks)).cast("int")
    db = F.pmod(F.xxhash64(F.col(key), F.lit("donor")), F.lit(d_blocks)).cast("int")
    rec = receivers.withColumn("_rb", rb).withColumn(
        "_db", F.explode(F.sequence(F.lit(0), F.lit(d_blocks - 1))))
    # Renamed, because cogroup drops right-hand columns that both tables have from one source.
    don = donors.select(*[F.col(c).alias(c) for c in donors.columns]).withColumn("_db", db).withColumn(
        "_rb", F.explode(F.sequence(F.lit(0), F.lit(r_blocks - 1))))
    types, width = dict(receivers.dtypes), len(features)
    schema = ", ".join([f"`{g}` {types[g]}" for g in groups] + [NEAR_SCHEMA])

    def columns(table: pa.Table, letter: str) -> np.ndarray:
        return np.column_stack([table.column(f"{letter}{j}").to_numpy() for j in range(width)]).astype(np.float64)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if len(left) and len(right):
            parts = list(_search(columns(left, "s"), columns(right, "s"), columns(right, "v"),
                                 right.column(key).to_numpy(), k))
        rows, column, counts, dist, dkey, dvalue = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0)] * 6
        near = pa.StructArray.from_arrays([pa.array(dist, pa.float64()), pa.array(dkey.astype(np.int64)), pa.array(
            dvalue, pa.float64())], names=["dist", "dkey", "dvalue"])
        at = pa.array(rows.astype(np.int64))
        cells = {g: left.column(g).take(at) for g in groups} | {
            "rkey": left.column(key).take(at) if len(left) else pa.array([], pa.int64()),
            "feature": pa.array(features, pa.string()).take(pa.array(column.astype(np.int64))),
            "near": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), near)}
        return pa.table(cells)

    # Pairs of blocks are few bytes and much work, so each may have a task of its own.
    pair, tasks = [*groups, "_rb", "_db"], max(1, len(sizes) * r_blocks * d_blocks)
    found = rec.repartition(tasks, *pair).groupBy(*pair).cogroup(
        don.repartition(tasks, *pair).groupBy(*pair)).applyInArrow(run, schema)
    if d_blocks == 1:
        return found
    return found.groupBy(*groups, "rkey", "feature").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))


def _search(recv: np.ndarray, don: np.ndarray, values: np.ndarray, keys: np.ndarray, k: int):
    """Receivers, columns and numbers of donors of missing cells, and the donors' distances, keys and values."""
    observed, factors = ~np.isnan(values), donor_factors(don)
    step = max(1, MATRIX_CELLS // len(don))
    for a in range(0, len(recv), step):
        part = recv[a:a + step]
        missing, rough = np.isnan(part), rough_distances(part, factors)
        ri, ci, whole = _nearest(rough, max(SHORTLIST, k))
        dist = distances(part[ri], don[ci])
        order = np.lexsort((keys[ci], dist, ri))
        ri, ci, dist = ri[order], ci[order], dist[order]
        for j in np.flatnonzero(missing.any(axis=0)):
            ok = missing[ri, j] & observed[ci, j]
            r, c, d = ri[ok], ci[ok], dist[ok]
            # Where the shortlist holds fewer than k donors of this column, others may be further out.
            few = np.flatnonzero(missing[:, j] & ~whole & (np.bincount(r, minlength=len(part)) < k))
            if len(few):
                fr, fc, _ = _nearest(np.where(observed[:, j], rough[few], np.inf), k)
                fd = distances(part[few[fr]], don[fc])
                stay = ~np.isin(r, few)
                r, c, d = (np.concatenate(x) for x in ((r[stay], few[fr]), (c[stay], fc), (d[stay], fd)))
                order = np.lexsort((keys[c], d, r))
                r, c, d = r[order], c[order], d[order]
            best = np.arange(len(r)) - np.searchsorted(r, r) < k
            r, c, d = r[best], c[best], d[best]
            rows, counts = np.unique(r, return_counts=True)
            yield a + rows, np.full(len(rows), j), counts, d, keys[c], values[c, j]


def _nearest(rough: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of each receiver and its ``m`` nearest donors or more, and whether these are all comparable ones."""
    rows, donors = rough.shape
    least = rough
    if donors > m * DONORS_TOGETHER:
        # The m-th smallest of the minima of separate sets of donors is no less than that of all donors.
        whole = donors - donors % DONORS_TOGETHER
        least = np.fmin.reduce(rough[:, :whole].reshape(rows, DONORS_TOGETHER, -1), axis=1)
    limit = np.partition(least, m - 1, axis=1)[:, m - 1] if m < least.shape[1] else np.full(rows, np.inf)
    every = ~np.isfinite(limit)
    near = rough <= np.where(every, np.finfo(float).max, limit + SLACK)[:, None]
    ri, ci = np.divmod(np.flatnonzero(near), donors)
    return ri, ci, every


def donor_factors(don: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The donors' side of the matrix products in ``rough_distances``: made once for all receivers."""
    do, d0 = (~np.isnan(don)).astype(np.float64), np.nan_to_num(don)
    return np.ascontiguousarray(do.T), np.ascontiguousarray(np.hstack([do, d0 * d0, d0]).T)


def rough_distances(recv: np.ndarray, factors: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Squared null-aware distances of all pairs, nearly; pairs with no shared column get nan."""
    ro, r0 = (~np.isnan(recv)).astype(np.float64), np.nan_to_num(recv)
    rough = np.hstack([r0 * r0, ro, -2 * r0]) @ factors[1]
    with np.errstate(invalid="ignore"):  # Without shared columns, both are exactly 0.
        rough /= (ro / recv.shape[1]) @ factors[0]
    return rough


def distances(recv: np.ndarray, don: np.ndarray) -> np.ndarray:
    """Null-aware distances of rows side by side: sqrt(width / c * sum of squares over the c shared columns)."""
    squares = np.nan_to_num((recv - don) ** 2)
    total = np.zeros(len(recv))
    for j in range(recv.shape[1]):
        total += squares[:, j]
    return np.sqrt(recv.shape[1] / (~np.isnan(recv - don)).sum(axis=1) * total)
