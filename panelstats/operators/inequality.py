"""Lorenz curves and Gini coefficients of provider workload.

Exact forms order the providers with `ordering.positions` (range
partitioned, skew-safe). Approximate forms never sort: they cut the values
at approximate quantiles into about a thousand bins, sum each bin exactly,
and evaluate the curve on the bins, which bounds the error by the spread
inside one bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.functions.arith import div, order_key
from panelstats.operators.joins import attach_row, join_on_keys
from panelstats.operators.ordering import gini_from_positions, positions
from panelstats.operators.providers import strict_provider_total


def gini(totals: DataFrame, value: str, group: Sequence[str] = (), key: str = "id") -> DataFrame:
    """n, total and Gini coefficient (2*sum(i*x_i)/sum(x) - (n+1))/n of the
    non-null `value`s per group, with no small-sample correction."""
    vals = totals.where(F.col(value).isNotNull())
    ranked = positions(vals, [order_key(value), F.col(key)], group)
    return gini_from_positions(ranked, value, group)


def lorenz_curve(totals: DataFrame, value: str, group: Sequence[str] = (), key: str = "id") -> DataFrame:
    """Per group, the non-null values in ascending order (ties by `key`)
    with i, cum_prov_pct = i/n and cum_hours_pct = running share of the sum
    (null when the sum is 0)."""
    vals = totals.where(F.col(value).isNotNull())
    ranked = positions(vals, [order_key(value), F.col(key)], group, value=value)
    return ranked.withColumns(
        {
            "i": F.col("pos").cast("long"),
            "cum_prov_pct": div("pos", "group_n"),
            "cum_hours_pct": div("cum", "group_total"),
        }
    )


def inbasket_inequality(panel: DataFrame) -> DataFrame:
    """Lorenz points and the Gini coefficient of yearly in-basket hours over
    providers whose months are all reported."""
    totals = strict_provider_total(panel).select("id", "total_sys_ib_hrs")
    curve = lorenz_curve(totals, "total_sys_ib_hrs")
    g = gini(totals, "total_sys_ib_hrs").select("gini")
    # One row: a proven-size broadcast.
    return attach_row(curve, g).select(
        "id", "total_sys_ib_hrs", "i", "cum_prov_pct", "cum_hours_pct", "gini"
    )


def inbasket_gini(panel: DataFrame) -> DataFrame:
    """n, total and Gini of yearly in-basket hours over complete providers."""
    totals = strict_provider_total(panel)
    g = gini(totals, "total_sys_ib_hrs")
    one = panel.sparkSession.range(1).select(F.lit(0).alias("_j"))
    return one.join(g.withColumn("_j", F.lit(0)), "_j", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("total"),
        F.col("gini"),
    )


def lorenz_by_value(full: DataFrame, value: str = "sys_ib_hrs") -> DataFrame:
    """Lorenz points over panel rows grouped by their value: each distinct
    value (null is one group) has s = the sum of its rows (0 for null);
    groups are ordered by s, then value with null last."""
    groups = full.groupBy(value).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("s"))
    ranked = positions(groups, [order_key("s"), F.col(value).asc_nulls_last()], value="s")
    return ranked.select(
        value,
        "s",
        F.col("pos").cast("long").alias("i"),
        div("pos", "group_n").alias("cum_prov_pct"),
        div("cum", "group_total").alias("cum_hours_pct"),
    )


def department_totals(panel: DataFrame, value: str = "sys_ib_hrs") -> DataFrame:
    """Per (login_dept, id): strict total of the id's rows in that department."""
    return (
        panel.groupBy("login_dept", "id")
        .agg(F.when(F.count(value) == F.count(F.lit(1)), F.sum(value)).alias("total"))
    )


def department_gini(panel: DataFrame, departments: DataFrame) -> DataFrame:
    """Per login department: n complete providers, their total in-basket
    hours and its Gini coefficient."""
    totals = department_totals(panel)
    depts = totals.select("login_dept").distinct()
    g = gini(totals, "total", ["login_dept"])
    names = departments.select(F.col("dept_id").alias("login_dept"), F.rtrim("dept_name").alias("dept_name"))
    out = join_on_keys(join_on_keys(depts, g, ["login_dept"], "left"), names, ["login_dept"], "left")
    return out.select(
        "login_dept",
        "dept_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "total",
        "gini",
    )


def department_lorenz(panel: DataFrame) -> DataFrame:
    """Lorenz points of complete provider totals within each department."""
    curve = lorenz_curve(department_totals(panel), "total", ["login_dept"])
    return curve.select("login_dept", "i", "id", "cum_prov_pct", "cum_hours_pct")


APPROX_BINS = 1000


def _binned(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Exact count, sum, min and max of `value` in bins cut at approximate
    quantiles; one row per non-empty bin with its bin number."""
    probs = [k / bins for k in range(1, bins)]
    cuts = values.agg(F.percentile_approx(value, probs, 10 * bins).alias("_cuts"))
    # One row holding `bins - 1` cut points: a proven-size broadcast.
    tagged = attach_row(values, cuts).withColumn(
        "_bin", F.size(F.filter("_cuts", lambda c: c < F.col(value)))
    )
    return tagged.groupBy("_bin").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(value).alias("s"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
    )


def _cumulative_bins(binned: DataFrame) -> DataFrame:
    # At most APPROX_BINS rows: a single-task window is bounded.
    before = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    return binned.withColumns(
        {
            "o": F.coalesce(F.sum("c").over(before), F.lit(0)),
            "so": F.coalesce(F.sum("s").over(before), F.lit(0.0)),
            "n": F.sum("c").over(whole),
            "total": F.sum("s").over(whole),
        }
    )


def approx_gini(panel: DataFrame, bins: int = APPROX_BINS) -> DataFrame:
    """Gini of complete yearly in-basket totals from quantile bins: n and
    total are exact; rows inside a bin are taken at its mean value."""
    totals = strict_provider_total(panel).where(F.col("total_sys_ib_hrs").isNotNull())
    cum = _cumulative_bins(_binned(totals, "total_sys_ib_hrs", bins))
    # Sum over the bin's positions o+1..o+c of i * (s / c).
    weighted = F.col("s") * (F.col("o") + (F.col("c") + 1) / 2.0)
    agg = cum.agg(
        F.sum("c").alias("n"),
        F.sum("s").alias("total"),
        F.sum(weighted).alias("_w"),
    )
    one = panel.sparkSession.range(1).select(F.lit(0).alias("_j"))
    out = one.join(agg.withColumn("_j", F.lit(0)), "_j", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    g = F.when(
        (n > 0) & (F.col("total") != 0),
        (F.lit(2.0) * div("_w", "total") - (n + 1)) / n,
    )
    return out.select(n.alias("n"), "total", g.alias("gini"))


def approx_lorenz_deciles(panel: DataFrame, bins: int = APPROX_BINS) -> DataFrame:
    """Share of yearly in-basket hours held by the lowest 10%, 20%, ... of
    complete providers, interpolated inside quantile bins; decile 10 is 1."""
    totals = strict_provider_total(panel).where(F.col("total_sys_ib_hrs").isNotNull())
    cum = _cumulative_bins(_binned(totals, "total_sys_ib_hrs", bins))
    spark = panel.sparkSession
    deciles = spark.range(1, 11).select(F.col("id").cast("int").alias("decile"))
    # Each bin emits the deciles whose cut position k falls inside it.
    at = F.explode(F.sequence(F.lit(1), F.lit(10))).alias("decile")
    k = F.floor(F.col("decile") * F.col("n") / 10.0)
    inside = (F.col("o") < k) & (k <= F.col("o") + F.col("c"))
    held = F.col("so") + (k - F.col("o")) * div("s", "c")
    picked = cum.select("*", at).where(inside).select(
        "decile", div(held, "total").alias("share")
    )
    overall = cum.agg(F.max("total").alias("total"))
    out = attach_row(deciles, overall).join(picked, "decile", "left")
    share = F.when(
        F.col("total") != 0,
        F.when(F.col("decile") == 10, F.lit(1.0)).otherwise(F.coalesce(F.col("share"), F.lit(0.0))),
    )
    return out.select("decile", share.alias("cum_hours_pct"))


def decomposition(panel: DataFrame, departments: DataFrame) -> DataFrame:
    """How much of the Theil index of monthly in-basket hours lies between
    sites, between a site's departments, between a department's providers, and
    between one provider's months: level, groups, theil and pct of the whole.

    Negative and missing hours are left out. Departments without a site form
    one site, and rows without a department one department. `theil` is null if
    the mean is 0 or unknown, and `pct` also if all hours are equal.

    Each level is summed up from the groups of the level below, so rows are
    shuffled once, as partial sums per provider.
    """
    hours = panel.where(F.col("sys_ib_hrs") >= 0).select("login_dept", "id", "sys_ib_hrs")
    mean = hours.agg(F.avg("sys_ib_hrs").alias("mean"))
    share = attach_row(hours, mean).select("login_dept", "id", div("sys_ib_hrs", "mean").alias("share"))

    def term(x: Column) -> Column:
        return F.when(x == 0, 0.0).otherwise(x * F.ln(x))

    def between(level: str) -> Column:
        return F.sum(F.col("rows") * term(F.col("share") / F.col("rows"))).alias(level)

    summed = [F.sum("share").alias("share"), F.sum("rows").alias("rows")]
    by_provider = share.groupBy("login_dept", "id").agg(
        F.sum("share").alias("share"), F.count(F.lit(1)).alias("rows"), F.sum(term(F.col("share"))).alias("month")
    )
    by_department = by_provider.groupBy("login_dept").agg(
        *summed, F.sum("month").alias("month"), between("provider"), F.count(F.lit(1)).alias("providers")
    )
    sites = departments.select(F.col("dept_id").alias("login_dept"), "site")
    by_site = by_department.join(sites, "login_dept", "left").groupBy("site").agg(
        *summed, F.sum("month").alias("month"), F.sum("provider").alias("provider"), between("department"),
        F.sum("providers").alias("providers"), F.count(F.lit(1)).alias("departments"),
    )
    whole = by_site.agg(
        F.sum("rows").alias("months"), F.sum("providers").alias("providers"), F.sum("departments").alias("departments"),
        F.count(F.lit(1)).alias("sites"), between("site"), *[F.sum(c).alias(c) for c in ("department", "provider", "month")],
    )
    levels = ["site", "department", "provider", "month"]
    parts = []
    for level, above in zip(levels, [None, *levels]):
        inside = F.col(level) - (F.col(above) if above else 0.0)
        # Adding 0.0 turns a rounded -0.0 into 0.0.
        theil = F.round(inside / F.col("months"), 12) + 0.0
        parts.append(F.struct(F.lit(level).alias("level"), F.coalesce(f"{level}s", F.lit(0)).alias("groups"), theil.alias("theil")))
    total = F.round(F.col("month") / F.col("months"), 12)
    return whole.select(total.alias("total"), F.inline(F.array(*parts))).select(
        "level", "groups", "theil", (100.0 * div("theil", "total")).alias("pct")
    )
