"""Exact nearest donors on one number, found by place in sorted order instead of by comparing all pairs.

Distinct donor numbers are counted through in order. The nearest donors of a number are among the
``k`` places up to it and the ``k`` places after it, so it meets at most ``2 k`` places in an equi-join,
however many donors there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.operators.prefix import running_sums
from lacuna.session import materialize


def nearest_donors(asked: DataFrame, donors: DataFrame, k: int, at: str = "pred") -> DataFrame:
    """``at, near`` for every distinct number ``at`` of ``asked``, when there are donors.

    ``donors`` has ``at``, ``key`` and ``value``. ``near`` lists the ``k`` nearest of them (all, if
    fewer) as ``distance, key, value``; of equally near donors those with smaller keys come first.
    """
    # Of donors that share a number only the k with the smallest keys can be chosen.
    ordered = donors.withColumn("_n", F.row_number().over(Window.partitionBy(at).orderBy("key")))
    own = ordered.where(F.col("_n") <= k).groupBy(at).agg(F.collect_list(F.struct("key", "value")).alias("own"))
    points = own.withColumn("asked", F.lit(False)).unionByName(
        asked.select(at, F.lit(True).alias("asked")).distinct(), allowMissingColumns=True)
    points = materialize(points.groupBy(at).agg(
        F.first("own", ignorenulls=True).alias("own"), F.max("asked").alias("asked"),
        F.count("own").alias("donor")), "points")
    placed = materialize(running_sums(points, at, ["donor"]), "placed")
    places = placed.where("donor = 1").select(F.col("cum_donor").alias("place"), F.col(at).alias("there"), "own")
    around = F.explode(F.sequence(F.col("cum_donor") - (k - 1), F.col("cum_donor") + k)).alias("place")
    met = placed.where("asked").select(at, around).join(places, "place")
    found = F.transform("own", lambda d: F.struct(
        F.abs(F.col(at) - F.col("there")).alias("distance"), d["key"].alias("key"), d["value"].alias("value")))
    return met.groupBy(at).agg(F.slice(F.array_sort(F.flatten(F.collect_list(found))), 1, k).alias("near"))
