"""Connected components of a link table, by alternating large and small stars.

Each round ties every node to the smallest one in reach, first through its larger neighbours
and then through its smaller ones, until each component is a star around its smallest node.
The number of rounds grows with the logarithm of the longest path. Links stay in tables; a
node with very many links is one row in each aggregate and can be split in each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a``, ``b``) but the smallest of each component.

    The component is named by its smallest node. Links from a node to itself and repeated
    links have no effect.
    """
    stars = materialize(_down(links), "links")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        stars = materialize(_down(small.select("link.*")), "links")


def _down(links: DataFrame) -> DataFrame:
    """Distinct links, each from the larger node ``a`` to the smaller ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
