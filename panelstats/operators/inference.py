"""Regression, correlation and two-sample tests.

All statistics are built from single-pass aggregates that Spark combines
map-side (count, mean, var_samp, covar_samp), so each is one shuffle of
partial results however many rows there are. The correlation matrix uses
Spark ML's distributed Pearson correlation (a tree aggregation of the
covariance), which returns one small matrix, its size fixed by the number
of measures. One-row results are attached to other rows through an
equi-join on a constant key with a broadcast of the single row.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.functions.arith import div
from panelstats.functions.distributions import normal_two_sided_p, t_quantile, t_two_sided_p
from panelstats.operators.joins import attach_row
from panelstats.functions import distributions
from panelstats.operators.ordering import positions
from panelstats.sources.storage import materialize

# Ship the task code of this module and of the distribution functions by
# value, so executors need only pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(distributions)


def _null_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def line_fit(rows: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, slope, intercept, r2, mean_x, mean_y of the least-squares
    line of y on x over rows where both are known, with min_x, max_x and
    the residual variance s2 for confidence bands."""
    used = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    m = used.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
        F.covar_samp(x, y).alias("_cxy"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(defined, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(defined, _null_nan(F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy"))))
    # Residual sum of squares over n - 2: (n-1)(vy - cxy^2/vx)/(n-2).
    s2 = F.when(
        defined & (F.col("n") >= 3),
        F.greatest(F.lit(0.0), (F.col("n") - 1) * (F.col("_vy") - F.col("_cxy") ** 2 / F.col("_vx")))
        / (F.col("n") - 2),
    )
    return m.select(
        F.col("n").cast("long").alias("n"),
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        r2.alias("r2"),
        "mean_x", "mean_y", "min_x", "max_x",
        F.when(defined, (F.col("n") - 1) * F.col("_vx")).alias("sxx"),
        s2.alias("s2"),
    )


@F.pandas_udf(T.DoubleType())
def _t975(dof: pd.Series) -> pd.Series:
    return dof.map(lambda v: t_quantile(0.975, float(v)) if pd.notna(v) and v > 0 else None)


def fit_band(fit: DataFrame, points: int = 80, level_t: Column | None = None) -> DataFrame:
    """`points` evenly spaced x values from min_x to max_x with the fitted
    value, its standard error and the 95% confidence band."""
    grid = fit.sparkSession.range(points).select(F.col("id").cast("int").alias("k"))
    row = fit.withColumn("_t", level_t if level_t is not None else _t975(F.col("n") - 2.0))
    g = attach_row(grid, row)
    ok = (F.col("n") >= 3) & F.col("sxx").isNotNull() & (F.col("sxx") > 0)
    x = F.col("min_x") + F.col("k") * (F.col("max_x") - F.col("min_x")) / float(points - 1)
    g = g.withColumn("x", F.when(ok, x))
    fitv = F.col("intercept") + F.col("slope") * F.col("x")
    se = F.sqrt(F.col("s2")) * F.sqrt(1.0 / F.col("n") + (F.col("x") - F.col("mean_x")) ** 2 / F.col("sxx"))
    g = g.withColumn("fit", F.when(ok, fitv)).withColumn("se", F.when(ok, se))
    return g.select(
        "k", "x", "fit", "se",
        (F.col("fit") - F.col("_t") * F.col("se")).alias("lower"),
        (F.col("fit") + F.col("_t") * F.col("se")).alias("upper"),
    )


def welch_columns(n1: Column, n2: Column, m1: Column, m2: Column, v1: Column, v2: Column) -> list[Column]:
    """t, Welch-Satterthwaite dof and two-sided p from two samples' sizes,
    means and sample variances; null where undefined."""
    a, b = v1 / n1, v2 / n2
    ok = (n1 >= 2) & (n2 >= 2) & ((v1 > 0) | (v2 > 0))
    t = F.when(ok, (m1 - m2) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) ** 2 / (a * a / (n1 - 1) + b * b / (n2 - 1)))
    return [t.alias("t"), dof.alias("dof"), t_two_sided_p(t, dof).alias("p")]


def welch_by(samples: DataFrame, value: str, label: str, first: str, second: str, by: Sequence[str] = ()) -> DataFrame:
    """Welch's t-test of `value` between rows labelled `first` and `second`
    (per `by` group), in one aggregation."""
    def part(tag: str, name: str):
        v = F.when(F.col(label) == name, F.col(value))
        return [
            F.count(v).alias(f"n{tag}"),
            F.avg(v).alias(f"mean{tag}"),
            F.var_samp(v).alias(f"var{tag}"),
        ]
    known = samples.where(F.col(value).isNotNull() & F.col(label).isin(first, second))
    aggs = part("1", first) + part("2", second)
    stats = known.groupBy(*by).agg(*aggs) if by else known.agg(*aggs)
    stats = stats.select(
        *by,
        F.col("n1").cast("long").alias("n1"), F.col("n2").cast("long").alias("n2"),
        "mean1", "mean2", _null_nan(F.col("var1")).alias("var1"), _null_nan(F.col("var2")).alias("var2"),
    )
    return stats.select(
        "*", *welch_columns(F.col("n1"), F.col("n2"), F.col("mean1"), F.col("mean2"), F.col("var1"), F.col("var2"))
    )


def rank_sum(samples: DataFrame, value: str, label: str, first: str, second: str) -> DataFrame:
    """Wilcoxon rank-sum test of `first` against `second`: u, the
    tie-corrected normal z with continuity correction, and its p-value.

    Rows are grouped by distinct value (a hot value is one partial
    aggregate), and mid-ranks come from exact running counts over the
    distinct values in order.
    """
    known = samples.where(F.col(value).isNotNull() & F.col(label).isin(first, second))
    by_value = known.groupBy(value).agg(
        F.count(F.lit(1)).cast("double").alias("c"),
        F.count(F.when(F.col(label) == first, F.lit(1))).cast("double").alias("c1"),
    )
    ranked = positions(by_value, [F.col(value)], value="c")
    # `cum` counts rows up to and including this value: mid-rank follows.
    mid = F.col("cum") - F.col("c") + (F.col("c") + 1.0) / 2.0
    s = ranked.agg(
        F.sum(F.col("c1")).alias("n1"),
        F.sum(F.col("c") - F.col("c1")).alias("n2"),
        F.sum(mid * F.col("c1")).alias("r1"),
        F.sum(F.col("c") ** 3 - F.col("c")).alias("ties"),
    )
    n1, n2 = F.coalesce(F.col("n1"), F.lit(0.0)), F.coalesce(F.col("n2"), F.lit(0.0))
    big_n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2.0
    var = n1 * n2 / 12.0 * ((big_n + 1) - div(F.col("ties"), big_n * (big_n - 1)))
    d = u - n1 * n2 / 2.0
    ok = (n1 > 0) & (n2 > 0) & (var > 0)
    z = F.when(ok, (d - F.signum(d) * 0.5) / F.sqrt(var))
    return s.select(
        n1.cast("long").alias("n1"), n2.cast("long").alias("n2"),
        F.when((n1 > 0) & (n2 > 0), u).alias("u"), z.alias("z"), normal_two_sided_p(z).alias("p"),
    )


def correlations(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of `measures` over the rows where all
    are known, with n; r is null for a constant column or fewer than two
    rows."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer

    measures = list(measures)
    spark = rows.sparkSession
    # Rows with a null or NaN are skipped. The others are stored as vectors,
    # as they are read several times.
    doubles = rows.select(*[F.col(m).cast("double").alias(m) for m in measures])
    assembler = VectorAssembler(inputCols=measures, outputCol="_v", handleInvalid="skip")
    vectors = materialize(assembler.transform(doubles).select("_v"), "correlations")
    n = vectors.count()
    varies = [False] * len(measures)
    if n >= 2:
        # A constant column has no correlation, not even with itself.
        ends = vectors.select(Summarizer.metrics("min", "max").summary(F.col("_v")).alias("_s")).first()["_s"]
        varies = [bool(low < high) for low, high in zip(ends["min"].toArray(), ends["max"].toArray())]
    values: list[tuple[str, str, float | None, int]] = []
    if any(varies):
        matrix = Correlation.corr(vectors, "_v", "pearson").head()[0].toArray()
    for i, a in enumerate(measures):
        for j, b in enumerate(measures):
            r = None
            if varies[i] and varies[j]:
                x = float(matrix[i, j])
                r = None if x != x else max(-1.0, min(1.0, x))
            values.append((a, b, r, n))
    return spark.createDataFrame(values, "var1 string, var2 string, r double, n bigint")


def group_mean_comparison(
    panel: DataFrame, measures: Sequence[str], label: str, first: str, second: str, key: str = "id"
) -> DataFrame:
    """Welch's t-test per measure between per-`key` means of the rows
    labelled `first` and those labelled `second` (a key with both labels
    contributes a mean to each sample)."""
    measures = list(measures)
    means = panel.where(F.col(label).isin(first, second)).groupBy(key, label).agg(
        *[F.avg(m).alias(m) for m in measures]
    )
    long = means.select(
        label,
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in measures])),
    )
    return welch_by(long, "value", label, first, second, by=["metric"])
