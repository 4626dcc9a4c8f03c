"""Joins with a side that may be small enough to send to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_ROWS = 2_000_000
MOST_BROADCAST_BYTES = 32 << 20


def small_side(df: DataFrame, most_rows: int = MOST_BROADCAST_ROWS, most_bytes: int = MOST_BROADCAST_BYTES) -> DataFrame:
    """Ask for a broadcast of a stored table if its files and its rows are few enough; else Spark joins by shuffle."""
    stored_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(df) if stored_bytes <= most_bytes and df.count() <= most_rows else df
