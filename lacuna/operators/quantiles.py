"""Exact quantiles without a task that holds a whole column.

Equal values are counted first. Rough cut points, one short list per group, part the distinct
values; the parts' totals tell in which part each wanted rank lies, and only those parts are
sorted and counted through. Results equal the linearly interpolated percentile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.operators.reshape import to_long

PARTS = 64


def exact_quantiles(rows: DataFrame, by: list[str], value: str, wanted: dict[str, float]) -> DataFrame:
    """One row per group of ``by`` with a column for each of ``wanted`` (name: share); nulls are ignored."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_value")).agg(
        F.count(F.lit(1)).alias("_n"))
    shares = [k / PARTS for k in range(1, PARTS)]
    groups = counts.groupBy(*by).agg(F.percentile_approx("_value", shares, 10 * PARTS).alias("_cuts"),
                                     F.sum("_n").alias("_total"))
    parted = counts.join(groups, by).withColumn("_part", F.size(F.filter("_cuts", lambda cut: cut < F.col("_value"))))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parted.groupBy(*by, "_part", "_total").agg(F.sum("_n").alias("_size")).withColumn(
        "_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    ranks = {name: share * (F.col("_total") - 1) for name, share in wanted.items()}
    holds = F.lit(False)
    for rank in ranks.values():
        holds |= (F.ceil(rank) >= F.col("_before")) & (F.floor(rank) < F.col("_before") + F.col("_size"))
    upto = Window.partitionBy(*by, "_part").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    counted = parted.drop("_cuts", "_total").join(parts.where(holds), [*by, "_part"]).withColumn(
        "_end", F.col("_before") + F.sum("_n").over(upto))

    def at(rank):
        return F.max(F.when((rank >= F.col("_end") - F.col("_n")) & (rank < F.col("_end")), F.col("_value")))

    found = counted.groupBy(*by, "_total").agg(
        *[x for name, rank in ranks.items() for x in (at(F.floor(rank)).alias(f"_low_{name}"), at(F.ceil(rank)).alias(f"_high_{name}"))])
    return found.select(*by, *[
        (F.col(f"_low_{name}") + (rank - F.floor(rank)) * (F.col(f"_high_{name}") - F.col(f"_low_{name}"))).alias(name)
        for name, rank in ranks.items()])


def column_quantiles(df: DataFrame, columns: list[str], wanted: dict[str, float]) -> DataFrame:
    """``feature`` and the wanted quantiles of each column that has values."""
    return exact_quantiles(to_long(df, [], columns), ["feature"], "value", wanted)
