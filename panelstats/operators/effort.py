"""Providers grouped by their full-time-equivalent share.

Buckets are cut from exact global positions (`ordering.positions`), so the
cut never depends on a single task seeing every provider. Box-plot
statistics per bucket reuse the exact quantiles; the fences then come from
a four-row table, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.functions.arith import order_key
from panelstats.operators.ordering import exact_quantiles, positions


def equal_buckets(pos: Column, n: Column, buckets: int) -> Column:
    """1-based bucket of 1-based position `pos` among `n`: sizes as equal as
    possible, earlier buckets larger by one (n=10, 4 buckets: 3,3,2,2)."""
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((pos - big - 1) / q) + 1
    ).cast("int")


def effort_quartile(effort: DataFrame, buckets: int = 4) -> DataFrame:
    """Each id with a known fte and its fte bucket 1..`buckets`, numbered
    by fte ascending, ties by id."""
    known = effort.where(F.col("fte").isNotNull()).select("id", "fte")
    ranked = positions(known, [order_key("fte"), F.col("id")])
    return ranked.select(
        "id", "fte",
        equal_buckets(F.col("pos"), F.col("group_n"), buckets).alias(f"fte_{buckets}tile"),
    )


def effort_boxplot(full: DataFrame, buckets: int = 4, value: str = "psh_sys_ib_hrs") -> DataFrame:
    """Per fte bucket over its providers' rows: n, quartiles, whiskers (the
    most extreme values within 1.5 IQR of the quartiles) and outliers."""
    bucket = f"fte_{buckets}tile"
    per_id = full.groupBy("id").agg(F.first("fte").alias("fte"))
    tiles = effort_quartile(per_id, buckets).select("id", bucket)
    rows = full.where(F.col(value).isNotNull()).select("id", value).join(tiles, "id")
    q = exact_quantiles(rows, value, [0.25, 0.5, 0.75], group=[bucket], names=["q1", "median", "q3"])
    fences = q.select(
        bucket, "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    # One row per bucket: a proven-size broadcast.
    marked = rows.join(F.broadcast(fences.select(bucket, "_lo", "_hi")), bucket)
    inside = (F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))
    whiskers = marked.groupBy(bucket).agg(
        F.min(F.when(inside, F.col(value))).alias("lower_whisker"),
        F.max(F.when(inside, F.col(value))).alias("upper_whisker"),
        F.count(F.when(~inside, F.lit(1))).alias("outliers"),
    )
    return fences.join(whiskers, bucket).select(
        bucket, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        "lower_whisker", "upper_whisker", F.col("outliers").cast("long").alias("outliers"),
    )
