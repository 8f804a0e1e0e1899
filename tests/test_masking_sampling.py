"""Exact counts and candidate rules of masking and sampling, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from lacuna import presets
from lacuna.plans import jobs
from lacuna.operators import masking, ranking, sampling


def wide(spark, n, features, value=lambda i, j: float(i * 10 + j)):
    schema = "subject_id long, " + ", ".join(f"{c} double" for c in features)
    return spark.createDataFrame([(i, *[value(i, j) for j in range(len(features))])
                                  for i in range(1, n + 1)], schema)


def test_mcar_masks_exact_count(spark):
    df = wide(spark, 10, presets.IMPUTED_COLUMNS)
    masks = masking.mask_suite(df, [("mcar", 0.2)])
    assert masks.count() == 140
    assert masks.where(~F.col("observed")).count() == 28


def test_same_cells_under_any_partitioning(spark):
    df = wide(spark, 30, presets.IMPUTED_COLUMNS)
    a = masking.mask_suite(df, [("mcar", 0.5), ("mnar_upper", 0.7)])
    b = masking.mask_suite(df.repartition(7), [("mcar", 0.5), ("mnar_upper", 0.7)])
    pick = ["mechanism", "level", "subject_id", "feature", "observed"]
    assert sorted(a.select(pick).collect()) == sorted(b.select(pick).collect())


def test_central_masks_only_the_band(spark):
    df = wide(spark, 5, ["a"], lambda i, j: float(i))
    masks = masking.mask_suite(df, [("mnar_central", 1.0)], features=["a"])
    masked = sorted(r.true_value for r in masks.where(~F.col("observed")).collect())
    assert masked == [2.0, 3.0, 4.0]


def test_tail_passes_bounds(spark):
    vals = [1.0] * 20 + [100.0, 200.0]
    df = wide(spark, len(vals), ["a"], lambda i, j: vals[i - 1])
    masks = masking.mask_suite(df, [("mnar_upper", 0.7)], features=["a"])
    n = len(vals)
    first = min(int(n * (0.7 - 0.7 * 0.1) / 2), 2)
    second = int(n * (0.7 * 0.1) / 2)
    masked = masks.where(~F.col("observed")).count()
    assert first <= masked <= first + second
    assert masks.where(~F.col("observed") & (F.col("true_value") > 1)).count() >= first


def test_rank_is_a_permutation(spark):
    df = spark.range(5000).withColumn("draw", F.xxhash64("id") % 1000)
    ranked = ranking.rank_by_draw(df.withColumn("draw", F.abs("draw")), "draw", ["id"], bits=4)
    ranks = sorted(r.rank for r in ranked.collect())
    assert ranks == list(range(5000))


def labelled(spark, died, survived):
    rows = [(i, "DIED") for i in range(died)] + [(died + i, "SURVIVED") for i in range(survived)]
    return spark.createDataFrame(rows, "subject_id long, outcome string")


def test_undersample_and_oversample_counts(spark):
    df = labelled(spark, 2, 8)
    under = sampling.undersample(df).groupBy("outcome").count().collect()
    assert {r.outcome: r["count"] for r in under} == {"DIED": 2, "SURVIVED": 2}
    over = sampling.oversample(df)
    assert {r.outcome: r["count"] for r in over.groupBy("outcome").count().collect()} == {
        "DIED": 8, "SURVIVED": 8}
    assert over.where(F.col("copy") == 0).count() == 10


def test_folds_are_balanced_and_disjoint(spark):
    df = labelled(spark, 13, 41)
    folds = sampling.stratified_folds(df, 5)
    assert folds.count() == 54 and folds.select("subject_id").distinct().count() == 54
    for cls in ("DIED", "SURVIVED"):
        sizes = [r["count"] for r in folds.where(F.col("outcome") == cls).groupBy("fold").count()
                 .collect()]
        assert max(sizes) - min(sizes) <= 1
    split = sampling.stratified_split(df, 0.2)
    got = {r.outcome: r["count"] for r in split.where(F.col("split") == "test")
           .groupBy("outcome").count().collect()}
    assert got == {"DIED": 2, "SURVIVED": 8}


def test_shuffle_positions(spark):
    df = labelled(spark, 5, 20)
    pos = sampling.seeded_shuffle(df)
    again = sampling.seeded_shuffle(df.repartition(3))
    assert sorted(r.position for r in pos.collect()) == list(range(25))
    assert sorted(pos.collect()) == sorted(again.select(*pos.columns).collect())


def test_holdout_takes_a_fifth_of_each_class(spark, sf001):
    rows = jobs.holdout_split(spark, sf001).toPandas()
    for _, group in rows.groupby(["tier", "outcome"]):
        assert group["held_out"].sum() == len(group) // 5
    assert not rows.duplicated(["tier", "subject_id"]).any() and len(rows)
