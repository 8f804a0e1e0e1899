"""Join helpers: broadcast a side only when its size is checked and bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is hinted for broadcast; above it the join shuffles.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``row_limit`` rows, else ``df`` unchanged.

    The count is one cheap job over a dimension table; a side above the limit is joined by a
    shuffle (AQE may still turn it into a broadcast from runtime statistics).
    """
    n = df.limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df
