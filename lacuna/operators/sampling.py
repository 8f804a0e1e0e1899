"""Class rebalancing, stratified folds and seeded permutations with exact counts.

All choices come from keyed draws ranked by ``rank_by_draw``, so counts are exact, results
repeat for a seed, and nothing depends on partitioning. Spark's ``sampleBy``/``randomSplit``
are only approximate in size and change with partitioning, so they are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lacuna import presets
from lacuna.functions.values import keyed_draw
from lacuna.operators.ranking import bucket_bits, rank_by_draw


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class, collected (one number per class)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def ranked_in_class(df: DataFrame, label: str, key: str, seed: int, purpose: str,
                    rows: int | None = None) -> DataFrame:
    drawn = df.withColumn("_draw", keyed_draw(seed, purpose, F.col(key)))
    bits = bucket_bits(rows) if rows is not None else None
    return rank_by_draw(drawn, "_draw", [key], [label], rank_col="_rank", bits=bits).drop("_draw")


def undersample(df: DataFrame, label: str = "outcome", key: str = "subject_id",
                seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Keep every minority row and a uniform sample of each larger class of the minority's size."""
    counts = class_counts(df, label)
    if not counts:
        return df
    smallest = min(counts.values())
    ranked = ranked_in_class(df, label, key, seed, "undersample", max(counts.values()))
    return ranked.where(F.col("_rank") < smallest).drop("_rank")


def oversample(df: DataFrame, label: str = "outcome", key: str = "subject_id",
               seed: int = presets.SPLIT_SEED) -> DataFrame:
    """All rows once (``copy`` 0) plus draws with replacement from each smaller class.

    Draw j of class c picks the class's row ranked ``draw(j) mod size``; redraws of one row are
    numbered 1, 2, ... in draw order.
    """
    counts = class_counts(df, label)
    if not counts:
        return df.withColumn("copy", F.lit(0))
    largest = max(counts.values())
    ranked = ranked_in_class(df, label, key, seed, "oversample", largest)
    spark = df.sparkSession
    extra = None
    for cls, size in counts.items():
        deficit = largest - size
        if deficit <= 0:
            continue
        draws = spark.range(deficit).select(
            F.lit(cls).alias(label), F.col("id").alias("_draw_no"),
            F.pmod(keyed_draw(seed, f"oversample:{cls}", F.col("id")), F.lit(size)).alias("_rank"))
        extra = draws if extra is None else extra.unionByName(draws)
    base = ranked.drop("_rank").withColumn("copy", F.lit(0))
    if extra is None:
        return base
    picked = extra.join(ranked, [label, "_rank"], "inner")
    # A row is redrawn about largest / size - 1 times: small, bounded partitions per key.
    copy = F.row_number().over(Window.partitionBy(key).orderBy("_draw_no"))
    picked = picked.withColumn("copy", copy).drop("_rank", "_draw_no")
    return base.unionByName(picked.select(*base.columns))


def rebalance(df: DataFrame, mode: str = "downsample", label: str = "outcome",
              key: str = "subject_id", seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Undersample or oversample, then a seeded shuffle position."""
    if mode == "downsample":
        out = undersample(df, label, key, seed)
    elif mode == "oversample":
        out = oversample(df, label, key, seed).withColumn(
            "_k", F.concat_ws(":", F.col(key).cast("string"), F.col("copy").cast("string")))
        return seeded_shuffle(out, "_k", seed).drop("_k")
    else:
        raise ValueError(f"unknown sampling mode {mode!r}")
    return seeded_shuffle(out, key, seed)


def stratified_folds(df: DataFrame, k: int = 5, label: str = "outcome", key: str = "subject_id",
                     seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Assign ``fold`` in 0..k-1: rank within class by draw, modulo k (sizes differ by <= 1)."""
    ranked = ranked_in_class(df, label, key, seed, f"folds:{k}")
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")


def stratified_split(df: DataFrame, test_share: float = 0.2, label: str = "outcome",
                     key: str = "subject_id", seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Add ``split`` = 'test' for floor(share x class size) rows of each class, else 'train'."""
    counts = class_counts(df, label)
    held = {c: int(n * test_share) for c, n in counts.items()}
    ranked = ranked_in_class(df, label, key, seed, "split", max(counts.values(), default=0))
    limit = F.lit(0)
    for c, h in held.items():
        limit = F.when(F.col(label) == c, F.lit(h)).otherwise(limit)
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < limit, "test").otherwise("train")).drop("_rank")


def seeded_shuffle(df: DataFrame, key: str = "subject_id", seed: int = presets.SPLIT_SEED,
                   position: str = "position") -> DataFrame:
    """Add ``position`` 0..n-1: a permutation fixed by the seed and the keys."""
    drawn = df.withColumn("_draw", keyed_draw(seed, "shuffle", F.col(key)))
    return rank_by_draw(drawn, "_draw", [key], rank_col=position).drop("_draw")
