"""Nearest donors on one number equal a comparison of all pairs, and few pairs are met."""

from __future__ import annotations

import random

import pytest

from lacuna.operators.nearest_values import nearest_donors


@pytest.mark.parametrize("levels, count", [(7, 300), (10_000, 300), (3, 2)])
def test_equals_all_pairs(spark, levels, count):
    random.seed(levels)
    donors = [(random.randrange(levels) / 4, key, key * 1.5) for key in range(count)]
    asked = [(random.randrange(-2, levels + 3) / 4,) for _ in range(80)]
    got = nearest_donors(spark.createDataFrame(asked, "pred double"),
                         spark.createDataFrame(donors, "pred double, key long, value double"), 5)
    want = {x: sorted((abs(x - d), key, value) for d, key, value in donors)[:5] for x, in asked}
    assert {r["pred"]: [tuple(n) for n in r["near"]] for r in got.collect()} == want


def test_no_donors_or_nothing_asked(spark):
    donors = spark.createDataFrame([(1.0, 1, 1.0)], "pred double, key long, value double")
    asked = donors.select("pred")
    assert nearest_donors(asked, donors.limit(0), 3).isEmpty() and nearest_donors(asked.limit(0), donors, 3).isEmpty()


def test_each_number_meets_few_places(spark):
    numbers = spark.range(20_000).selectExpr("id * 0.5 as pred", "id as key", "1.0d as value")
    near = nearest_donors(numbers.select("pred"), numbers, 3).selectExpr("aggregate(near, 0d, (s, n) -> s + n.distance) as d")
    # Itself and its two neighbours, but for both ends.
    assert near.groupBy("d").count().orderBy("d").collect() == [(1.0, 19_998), (1.5, 2)]
