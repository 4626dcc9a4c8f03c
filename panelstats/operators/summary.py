"""Descriptive statistics of panel measures.

`describe` computes, per measure and optional group, the count, sum,
range, mean, sample SD, quartiles and CV. Moments come from one partial
aggregate of the measures in long form. For the quartiles, a sketch of
fixed size first tells between which values each one lies. Only those few
values are ordered; of all others it is enough to count them, which happens
before anything is shuffled. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats import catalog
from panelstats.functions.arith import div, null_nan
from panelstats.operators.joins import attach_row, join_on_keys
from panelstats.operators.ordering import exact_quantiles
from panelstats.sources.storage import materialize

STAT_COLUMNS: tuple[str, ...] = ("n", "sum", "min", "max", "mean", "sd", "median", "iqr", "cv")


def to_long(df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., metric, value) rows: one per input row and measure, nulls kept."""
    return df.select(*by, *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        list(by), list(measures), "metric", "value"
    )


def merge_far_values(
    df: DataFrame, measures: Sequence[str], by: Sequence[str], probs: Sequence[float], accuracy: int = 1000
) -> DataFrame:
    """As `to_long`, but values that can't decide a quantile of `probs` are replaced by one that sorts alike.

    A sketch is off by at most 1 / `accuracy` of a group's values, so each
    quantile lies between the sketch's values three times that to either side
    (which leaves room for interpolation from `accuracy` values on; groups with
    fewer stay as they are). A value between two such ranges becomes the lower end of the
    next range, and one beyond the last becomes infinite: the positions of all
    values inside of the ranges stay the same.
    """
    margin = 3.0 / accuracy
    around = [min(max(p + d, 0.0), 1.0) for p in sorted(probs) for d in (-margin, margin)]
    sketches = [
        F.when(F.count(null_nan(m)) >= accuracy, F.percentile_approx(null_nan(m), around, accuracy)).alias(m)
        for m in measures
    ]
    ranges = df.groupBy(*by).agg(*sketches).unpivot(list(by), list(measures), "metric", "ends")
    # Stored, so that Spark knows its size: a row per group and measure, sent to all tasks if small.
    ranges = materialize(ranges, "quantile_ranges")
    value, ends = F.col("value"), F.col("ends")
    merged = F.when(ends.isNull() | F.isnan(value), value)
    for i in range(0, len(around), 2):
        merged = merged.when(value < ends[i], ends[i]).when(value <= ends[i + 1], value)
    merged = merged.when(value.isNotNull(), F.lit(float("inf")))
    return join_on_keys(to_long(df, measures, by), ranges, [*by, "metric"], "left").select(*by, "metric", merged.alias("value"))


def describe(df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per (by..., metric) with n, sum (0 when there is nothing to
    add), min, max, mean, sd (sample), median, iqr (q3 - q1, linear
    interpolation) and cv = 100 * sd / mean. Every statistic skips nulls;
    an undefined one is null."""
    by = list(by)
    long = to_long(df, measures, by)
    moments = long.groupBy(*by, "metric").agg(
        F.count("value").alias("n"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("sum"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
    )
    probs = [0.25, 0.5, 0.75]
    near = merge_far_values(df, measures, by, probs)
    quart = exact_quantiles(near, "value", probs, group=[*by, "metric"], names=["q1", "median", "q3"]).drop("n")
    keys = [*by, "metric"]
    joined = join_on_keys(moments, quart, list(keys), "left")
    sd = F.when(F.col("n") >= 2, F.col("sd"))
    return joined.select(
        *keys,
        "n",
        "sum",
        "min",
        "max",
        "mean",
        sd.alias("sd"),
        "median",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.lit(100.0) * div(sd, "mean")).alias("cv"),
    )


def _block_rows(blocks) -> list[tuple[int, str, str, str | None, bool]]:
    rows, ord_ = [], 0
    for block, measures, base, has_sum in blocks:
        for m in measures:
            ord_ += 1
            rows.append((ord_, block, m, base, has_sum))
    return rows


def summary_statistics(
    panel: DataFrame,
    calendar: DataFrame | None,
    by: Sequence[str] = (),
    blocks=catalog.SUMMARY_BLOCKS,
) -> DataFrame:
    """The descriptive summary table: one row per (by..., measure) with its
    ordinal, block, sum, share of the block base, range, mean, SD, median,
    IQR and CV.

    The first block (period lengths) reads `calendar`, one row per month;
    with `calendar=None` it is left out and the other ordinals are kept.
    """
    by = list(by)
    rows = _block_rows(blocks)
    first_block = blocks[0][0]
    if calendar is None:
        rows = [r for r in rows if r[1] != first_block]
    elif by:
        raise ValueError("grouped summaries leave the monthly block out")
    panel_measures = [m for _, b, m, _, _ in rows if b != first_block]
    stats = describe(panel, panel_measures, by)
    if calendar is not None:
        cal_measures = [m for _, b, m, _, _ in rows if b == first_block]
        stats = stats.unionByName(describe(calendar, cal_measures))
    meta = panel.sparkSession.createDataFrame(
        rows, "ord int, block string, metric string, base string, has_sum boolean"
    )
    # One metadata row per configured measure: a bounded broadcast.
    with_meta = stats.join(F.broadcast(meta), "metric")
    # The summary has one row per measure and group, so this window is tiny.
    block = Window.partitionBy(*by, "block")
    base_sum = F.max(F.when(F.col("metric") == F.col("base"), F.col("sum"))).over(block)
    total = F.when(F.col("has_sum"), F.col("sum"))
    pct = F.when(F.col("has_sum") & F.col("base").isNotNull(), F.lit(100.0) * div("sum", base_sum))
    return with_meta.select(
        *by, "ord", "block", "metric", total.alias("sum"), pct.alias("pct"),
        "min", "max", "mean", "sd", "median", "iqr", "cv",
    )


def headcount_stats(full: DataFrame) -> DataFrame:
    """Statistics of the monthly headcount `prv_n` over panel rows, so each
    month is weighted by its number of active providers."""
    d = describe(full, ["prv_n"])
    return d.select(
        F.col("n").cast("long").alias("n"), "min", "max", "mean", "sd", "median", "iqr", "cv"
    )


def provider_mix(panel: DataFrame) -> DataFrame:
    """Distinct providers per type and their percent of all providers, plus
    an 'All' row. A provider with two types counts under both."""
    pairs = panel.select("type", "id").distinct()
    by_type = pairs.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    overall = panel.agg(F.count_distinct("id").alias("total"))
    rows = attach_row(by_type, overall)
    types = rows.select(
        F.col("type").alias("metric"),
        F.col("n").cast("long").alias("n"),
        (F.lit(100.0) * div("n", "total")).alias("pct"),
    )
    all_row = overall.select(
        F.lit("All").alias("metric"),
        F.col("total").cast("long").alias("n"),
        F.when(F.col("total") > 0, F.lit(100.0)).alias("pct"),
    )
    return types.unionByName(all_row)


def provider_level_summary(panel: DataFrame, measures: Sequence[str] = catalog.PANEL_MEASURES) -> DataFrame:
    """Per measure: each provider's mean of its non-null values, then n,
    range, mean, SD, median and IQR across those provider means."""
    # Averaged before the measures become rows: one row per provider is shuffled, not one per value.
    means = panel.groupBy("id").agg(*[F.avg(F.col(m).cast("double")).alias(m) for m in measures])
    per_id = to_long(means, measures).where(F.col("value").isNotNull())
    moments = per_id.groupBy("metric").agg(
        F.count("value").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
    )
    quart = exact_quantiles(
        per_id, "value", [0.25, 0.5, 0.75], group=["metric"], names=["q1", "median", "q3"]
    ).drop("n")
    names = [(m,) for m in measures]
    spark = panel.sparkSession
    all_metrics = F.broadcast(spark.createDataFrame(names, "metric string"))
    out = all_metrics.join(moments, "metric", "left").join(quart, "metric", "left")
    return out.select(
        "metric",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "min",
        "max",
        "mean",
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
        "median",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    )
