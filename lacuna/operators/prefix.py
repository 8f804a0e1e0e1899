"""Running sums in a global order without a single-partition window.

Rows are cut into ordered buckets at approximate quantiles of the order column (only the cut
points reach the driver). Bucket totals give each bucket's offset by a prefix sum over a
table of at most ``buckets`` rows, and running sums are taken only inside each bucket. The
result is exact; only the bucket sizes depend on the approximate quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKETS = 256


def running_sums(df: DataFrame, order: str, columns: list[str],
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows with ``order`` <= this row's (ascending).

    ``order`` must be unique per row (aggregate ties first).
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(order, probs, 10 * buckets).alias("q")).first()["q"] or []
    cuts = sorted(set(float(c) for c in cuts))
    arr = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    tagged = df.withColumn("_b", F.size(F.filter(arr, lambda c: c < F.col(order))))
    totals = tagged.groupBy("_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    # Prefix over bucket totals: one row per bucket.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0))
                                    .alias(f"_o_{c}") for c in columns])
    inside = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), "_b")
    for c in columns:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(inside))
    return out.drop("_b", *[f"_o_{c}" for c in columns])
