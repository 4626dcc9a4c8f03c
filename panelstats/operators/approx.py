"""Approximate distribution summaries for panels too large to sort.

Spark's `percentile_approx` keeps a bounded quantile sketch per group and
merges sketches map-side, and `approx_count_distinct` keeps a HyperLogLog++
register set, so memory per group is fixed however many rows it holds.
Counts (`n`, `panel_rows`) stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9)
QUANTILE_NAMES: tuple[str, ...] = ("q1", "median", "q3", "p90")
# Sketch accuracy: rank error about 1/ACCURACY of the group size.
ACCURACY = 10000
# Measures whose sketches one task merges.
MEASURES_AT_ONCE = 8
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _quantile_columns(arr: str) -> list:
    return [F.col(arr)[i].alias(name) for i, name in enumerate(QUANTILE_NAMES)]


def grouped_quantiles(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: exact n of non-null values and approximate quartiles and
    90th percentile (null when n is 0)."""
    agg = df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(QUANTILES), ACCURACY).alias("_q"),
    )
    return agg.select(*by, F.col("n").cast("long").alias("n"), *_quantile_columns("_q"))


def measure_quantiles(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per measure (metric): exact n and approximate quartiles and 90th
    percentile, from an aggregation over the wide rows per few measures, so
    that no one task merges the sketches of all."""
    parts = [measures[i : i + MEASURES_AT_ONCE] for i in range(0, len(measures), MEASURES_AT_ONCE)]
    return reduce(DataFrame.unionByName, [_wide_quantiles(df, part) for part in parts])


def _wide_quantiles(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    aggs = []
    for i, m in enumerate(measures):
        aggs.append(F.count(m).alias(f"_n{i}"))
        aggs.append(F.percentile_approx(m, list(QUANTILES), ACCURACY).alias(f"_q{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"_n{i}").cast("long").alias("n"),
                *[F.col(f"_q{i}")[j].alias(name) for j, name in enumerate(QUANTILE_NAMES)],
            )
            for i, m in enumerate(measures)
        ]
    )
    return wide.select(F.inline(rows))


def median(df: DataFrame, value: str) -> DataFrame:
    """One row: exact n of non-null values and their approximate median."""
    return df.agg(
        F.count(value).cast("long").alias("n"),
        F.percentile_approx(value, 0.5, ACCURACY).alias("median"),
    )


def distinct_providers(panel: DataFrame) -> DataFrame:
    """Per (login_dept, month): approximate distinct ids, exact rows."""
    return panel.groupBy("login_dept", "month").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).alias("providers"),
        F.count(F.lit(1)).alias("panel_rows"),
    )
