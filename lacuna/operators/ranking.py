"""Exact ranks by a keyed draw without a single-partition window.

A global rank by draw would need one sorted partition. Instead the draw's high bits pick a
bucket; a small table of per-(group, bucket) counts gives each bucket's offset by a prefix
sum, and rows are ranked only inside their bucket. Buckets hold about ``target`` rows each,
and the hash spreads hot groups evenly over them, so no task holds more than a bucket.
The result equals ``row_number() over (partition by group order by draw, ties) - 1`` and
does not depend on the physical partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lacuna.functions.values import DRAW_BITS

TARGET_BUCKET_ROWS = 50_000


def bucket_bits(rows: int, target: int = TARGET_BUCKET_ROWS) -> int:
    """High draw bits giving buckets of about ``target`` rows."""
    if rows <= target:
        return 0
    return min(24, int(math.ceil(math.log2(rows / target))))


def rank_by_draw(df: DataFrame, draw: str, ties: list[str], groups: list[str] | None = None,
                 rank_col: str = "rank", bits: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row in (draw, ties) order per group."""
    groups = groups or []
    if bits is None:
        bits = bucket_bits(df.count())
    bucket = F.shiftright(F.col(draw), DRAW_BITS - bits) if bits else F.lit(0)
    tagged = df.withColumn("_bucket", bucket.cast("long"))
    counts = tagged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # Prefix sums over the per-bucket counts: at most 2^bits rows per group.
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*groups, "_bucket").orderBy(draw, *ties)
    ranked = tagged.join(offsets, [*groups, "_bucket"], "inner").withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(inner) - 1).cast("long"))
    return ranked.drop("_bucket", "_offset")
