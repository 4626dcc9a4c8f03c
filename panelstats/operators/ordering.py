"""Exact positions and running sums in a global (or per-group) order,
without funnelling a table through one task.

An unpartitioned window sorts everything in a single task. Here the rows
are range-partitioned on (group, order) instead: Spark samples the sort
key, so every task holds one contiguous slice of roughly equal size, even
when one group or one value holds a large share of the rows (the order
columns end in a unique key, which splits hot values). Each task numbers
its slice and keeps running sums; a small table of per-slice counts and
sums, at most (slices + groups) rows, then supplies the offset of every
slice within its group. The result is exact and independent of how the
boundaries fall.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.sources import storage

# Slices default to the session's shuffle partition count, so the ordering
# is as wide as the rest of the job.
DEFAULT_SLICES: int | None = None

# Ship this module's task code by value, so executors need only pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number_slices(batches, value: bool):
    # Rows arrive sorted by (_gk, order) within one slice; number them per
    # group and keep a running sum, carrying state across Arrow batches.
    last_key, count, running = None, 0, 0.0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        keys = pdf["_gk"].to_numpy()
        starts = np.empty(n, dtype=bool)
        starts[0] = keys[0] != last_key
        starts[1:] = keys[1:] != keys[:-1]
        idx = np.arange(n)
        start_at = np.maximum.accumulate(np.where(starts, idx, -1))
        carried = start_at < 0
        pos = np.where(carried, idx + 1 + count, idx - start_at + 1)
        out = {"_li": pos.astype("int64")}
        if value:
            vals = pdf["_v"].fillna(0.0).to_numpy(dtype="float64")
            csum = np.cumsum(vals)
            safe = np.where(carried, 0, start_at)
            before_start = csum[safe] - vals[safe]
            out["_lc"] = np.where(carried, running + csum, csum - before_start)
            running = float(out["_lc"][-1])
        last_key, count = keys[-1], int(pos[-1])
        yield pdf.assign(**out)


def positions(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    value: str | None = None,
    slices: int | None = DEFAULT_SLICES,
) -> DataFrame:
    """Adds `pos` (1-based position within its group in `order`), `group_n`
    (rows in the group) and, with `value`, `cum` (running sum of `value`
    up to and including the row; nulls add 0) and `group_total`.

    `order` should end in a unique key so positions are deterministic.
    """
    group = list(group)
    if slices is None:
        slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [_as_col(c) for c in order]
    gk = F.to_json(F.struct(*[F.col(g) for g in group])) if group else F.lit("")
    base = df.withColumn("_gk", gk)
    if value is not None:
        base = base.withColumn("_v", F.col(value).cast("double"))
    ranged = (
        base.repartitionByRange(slices, F.col("_gk"), *order_cols)
        .sortWithinPartitions(F.col("_gk"), *order_cols)
        .withColumn("_pid", F.spark_partition_id())
    )
    out_fields = list(ranged.schema.fields) + [T.StructField("_li", T.LongType())]
    if value is not None:
        out_fields.append(T.StructField("_lc", T.DoubleType()))
    has_value = value is not None
    numbered = ranged.mapInPandas(
        lambda it: _number_slices(it, has_value), T.StructType(out_fields)
    )
    # Stored once: the slice sums and the rows must come from the same
    # numbering, and the Python pass should run only once.
    numbered = storage.materialize(numbered, "positions")
    slice_aggs = [F.count(F.lit(1)).alias("_sn")]
    if has_value:
        slice_aggs.append(F.sum(F.coalesce(F.col("_v"), F.lit(0.0))).alias("_ss"))
    per_slice = numbered.groupBy("_gk", "_pid").agg(*slice_aggs)
    before = Window.partitionBy("_gk").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_gk")
    offs = {
        "_off_n": F.coalesce(F.sum("_sn").over(before), F.lit(0)),
        "group_n": F.sum("_sn").over(whole),
    }
    if has_value:
        offs["_off_s"] = F.coalesce(F.sum("_ss").over(before), F.lit(0.0))
        offs["group_total"] = F.sum("_ss").over(whole)
    offsets = per_slice.withColumns(offs).drop("_sn", "_ss")
    if not group:
        # At most `slices` rows: a proven bound, so broadcast.
        offsets = F.broadcast(offsets)
    joined = numbered.join(offsets, ["_gk", "_pid"])
    result = joined.withColumn("pos", F.col("_off_n") + F.col("_li"))
    if has_value:
        result = result.withColumn("cum", F.col("_off_s") + F.col("_lc"))
    drop = ["_gk", "_pid", "_li", "_off_n"] + (["_v", "_lc", "_off_s"] if has_value else [])
    return result.drop(*drop)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group: Sequence[str] = (),
    names: Sequence[str] | None = None,
    slices: int | None = DEFAULT_SLICES,
) -> DataFrame:
    """Quantiles of non-null `value` per group by linear interpolation
    between order statistics (position 1 + p(n-1)), exact. One row per
    group with `n` and one column per probability; groups without values
    are absent.

    Rows are first counted per distinct (group, value), with map-side
    partial counts, so repeated values (and a hot value) shrink to one row
    before anything is ordered; the distinct values are then ordered with
    exact running counts, and each order statistic is the value whose
    count range covers its position.
    """
    group = list(group)
    names = list(names) if names is not None else [f"q{int(round(p * 100))}" for p in probs]
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    counted = vals.groupBy(*group, value).agg(F.count(F.lit(1)).cast("double").alias("_c"))
    ranked = positions(counted, [F.col(value)], group, "_c", slices)
    # This value holds the order statistics first..last of its group.
    first = F.col("cum") - F.col("_c") + 1
    last = F.col("cum")
    n = F.col("group_total")
    wanted = []
    for p in probs:
        h = F.lit(1.0) + F.lit(float(p)) * (n - 1)
        wanted.append((F.floor(h), F.ceil(h), h))
    keep = None
    for lo, hi, _ in wanted:
        cond = ((first <= lo) & (lo <= last)) | ((first <= hi) & (hi <= last))
        keep = cond if keep is None else keep | cond
    picked = ranked.where(keep)
    aggs = [F.first(n).cast("long").alias("n")]
    for (lo, hi, h), name in zip(wanted, names):
        v_lo = F.max(F.when((first <= lo) & (lo <= last), F.col(value)))
        v_hi = F.max(F.when((first <= hi) & (hi <= last), F.col(value)))
        frac = F.first(h - F.floor(h))
        aggs.append((v_lo + (v_hi - v_lo) * frac).alias(name))
    if group:
        return picked.groupBy(*group).agg(*aggs)
    return picked.agg(*aggs)


def gini_from_positions(ranked: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """Gini coefficient (2*sum(i*x_i)/sum(x) - (n+1))/n from `positions`
    output ordered ascending by `value`; null when n or sum(x) is 0."""
    n = F.count(F.lit(1))
    s = F.sum(value)
    gini = F.try_divide(2.0 * F.sum(F.col("pos") * F.col(value)), s) - (n + 1)
    aggs = [
        n.alias("n"),
        s.alias("total"),
        F.when((n > 0) & (s != 0), F.try_divide(gini, n.cast("double"))).alias("gini"),
    ]
    if group:
        return ranked.groupBy(*group).agg(*aggs)
    return ranked.agg(*aggs)
