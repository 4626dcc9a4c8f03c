"""Provider-level workload: yearly totals, rates, rankings and shares.

Every operator here is one aggregation keyed by provider id (map-side
partial aggregation, one shuffle of panel rows), optionally followed by an
exact global ordering from `ordering.positions`, which never funnels the
providers through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats import catalog
from panelstats.functions.arith import div, order_key, strict_total, total
from panelstats.operators.joins import attach_row
from panelstats.operators.ordering import exact_quantiles, positions

YEAR_TOTALS: tuple[str, ...] = (
    "apt_n", "sch_days", "sch_hrs", "sys_hrs", "sys_aft_hrs", "sys_ib_hrs", "msg_all", "msg_all_inc",
)


def first_role() -> Column:
    """The (type, login_dept) of the provider's panel row whose earliest
    contributing sheet row comes first in source order."""
    return F.min_by(F.struct("type", "login_dept"), F.col("first_seen"))


def provider_year_totals(panel: DataFrame, measures: Sequence[str] = YEAR_TOTALS) -> DataFrame:
    """One row per id: first role and department, distinct months, and the
    yearly total of each measure (nulls skipped, 0 when empty)."""
    agg = panel.groupBy("id").agg(
        first_role().alias("_r"),
        F.count_distinct("month").alias("months"),
        *[total(m).alias(f"total_{m}") for m in measures],
    )
    return agg.select(
        "id",
        F.col("_r.type").alias("type"),
        F.col("_r.login_dept").alias("login_dept"),
        F.col("months").cast("long").alias("months"),
        *[f"total_{m}" for m in measures],
    )


def weekly_rate(hours: Column | str, days: Column | str, days_per_week: int = catalog.DAYS_PER_WEEK) -> Column:
    """Hours per scheduled working week: days_per_week * hours / days."""
    return div(F.lit(float(days_per_week)) * (F.col(hours) if isinstance(hours, str) else hours), days)


def weekly_rates(panel: DataFrame) -> DataFrame:
    """Per id: first role, yearly in-basket hours and scheduled days, and
    in-basket hours per scheduled five-day week (null without days)."""
    totals = panel.groupBy("id").agg(
        first_role().alias("_r"),
        total("sys_ib_hrs").alias("total_sys_ib_hrs"),
        total("sch_days").alias("total_sch_days"),
    )
    return totals.select(
        "id",
        F.col("_r.type").alias("type"),
        "total_sys_ib_hrs",
        "total_sch_days",
        weekly_rate("total_sys_ib_hrs", "total_sch_days").alias("sys_ib_hrs_per_sch_week"),
    )


def provider_ranking(panel: DataFrame) -> DataFrame:
    """Every provider ranked 1..n by ascending in-basket hours per scheduled
    week, nulls last, ties by id as text."""
    rated = weekly_rates(panel)
    ranked = positions(rated, [order_key("sys_ib_hrs_per_sch_week").asc_nulls_last(), F.col("id")])
    return ranked.select(
        "id", "type", "total_sys_ib_hrs", "total_sch_days", "sys_ib_hrs_per_sch_week",
        F.col("pos").cast("long").alias("rank"),
    )


def rate_median(ranking: DataFrame, rate: str = "sys_ib_hrs_per_sch_week") -> DataFrame:
    """n non-null rates and their exact median (the mean of the two middle
    values when n is even); null median when n is 0."""
    q = exact_quantiles(ranking, rate, [0.5], names=["median"])
    spark = ranking.sparkSession
    one = spark.range(1).select(F.lit(0).alias("_j"))
    return one.join(q.withColumn("_j", F.lit(0)), "_j", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "median"
    )


def high_burden_providers(ranking: DataFrame, prob: float = 0.9) -> DataFrame:
    """Providers whose weekly rate is strictly above the `prob` quantile of
    all non-null rates (linear interpolation)."""
    rate = "sys_ib_hrs_per_sch_week"
    q = exact_quantiles(ranking, rate, [prob], names=["threshold"])
    # One row: a proven-size broadcast on a constant key.
    joined = attach_row(ranking.where(F.col(rate).isNotNull()), q.select("threshold"))
    return joined.where(F.col(rate) > F.col("threshold")).select(
        "id", "type", F.col(rate).alias("rate"), "threshold", "rank"
    )


def strict_provider_total(panel: DataFrame, value: str = "sys_ib_hrs") -> DataFrame:
    """Per id: panel rows, rows with a null value, and the total of the
    value, null as soon as any row's value is null."""
    return panel.groupBy("id").agg(
        F.count(F.lit(1)).cast("long").alias("panel_rows"),
        F.count_if(F.col(value).isNull()).cast("long").alias("null_rows"),
        strict_total(value).alias(f"total_{value}"),
    )


def standardize_workload(
    panel: DataFrame,
    measures: Sequence[str] = ("sys_hrs", "sys_aft_hrs", "sys_ib_hrs", "msg_all"),
    basis: float = 40.0,
) -> DataFrame:
    """Per id: yearly totals per `basis` scheduled hours."""
    agg = panel.groupBy("id").agg(
        total("sch_hrs").alias("sch_hrs_total"), *[total(m).alias(f"_t_{m}") for m in measures]
    )
    return agg.select(
        "id",
        "sch_hrs_total",
        *[(F.lit(basis) * div(f"_t_{m}", "sch_hrs_total")).alias(f"{m}_per_{int(basis)}h") for m in measures],
    )


def intensity_rates(panel: DataFrame, measures: Sequence[str] = ("sys_ib_hrs", "msg_all")) -> DataFrame:
    """Per id: ratios of yearly sums of each measure over observed weeks,
    appointments and scheduled hours."""
    agg = panel.groupBy("id").agg(
        total("obs_weeks").alias("obs_weeks_total"),
        total("apt_n").alias("apt_total"),
        total("sch_hrs").alias("sch_hrs_total"),
        *[total(m).alias(f"_t_{m}") for m in measures],
    )
    rates = []
    for m in measures:
        rates += [
            div(f"_t_{m}", "obs_weeks_total").alias(f"{m}_per_week"),
            div(f"_t_{m}", "apt_total").alias(f"{m}_per_appointment"),
            div(f"_t_{m}", "sch_hrs_total").alias(f"{m}_per_sch_hr"),
        ]
    return agg.select("id", "obs_weeks_total", "apt_total", "sch_hrs_total", *rates)


MESSAGE_CATEGORIES: tuple[str, ...] = ("mar", "pcm", "res", "rxa", "all")


def minutes_per_message(panel: DataFrame, categories: Sequence[str] = MESSAGE_CATEGORIES) -> DataFrame:
    """Per id and message category: yearly in-basket minutes per message."""
    agg = panel.groupBy("id").agg(
        (F.lit(60.0) * total("sys_ib_hrs")).alias("minutes"),
        *[total(f"msg_{c}").alias(c) for c in categories],
    )
    long = agg.unpivot(["id", "minutes"], list(categories), "category", "messages")
    return long.select(
        "id", "category", "messages", "minutes", div("minutes", "messages").alias("minutes_per_message")
    )


def _paired_total(a: str, b: str) -> tuple[Column, Column]:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    return (
        F.sum(F.when(both, F.col(a))),
        F.sum(F.when(both, F.col(b))),
    )


def after_hours_share(panel: DataFrame) -> DataFrame:
    """Per id: after-hours share of system hours and of system days, each
    over rows where both parts are present."""
    aft, sys = _paired_total("sys_aft_hrs", "sys_hrs")
    wah, days = _paired_total("sys_days_wah", "sys_days")
    agg = panel.groupBy("id").agg(
        aft.alias("aft_hrs"), sys.alias("sys_hrs"), wah.alias("_wah"), days.alias("_days")
    )
    return agg.select(
        "id",
        "aft_hrs",
        "sys_hrs",
        div("aft_hrs", "sys_hrs").alias("hours_share"),
        div("_wah", "_days").alias("days_share"),
    )


def burden_by_role(panel: DataFrame) -> DataFrame:
    """Per type: providers, messages and in-basket hours, each as a share of
    the panel's total."""
    by_type = panel.groupBy("type").agg(
        F.count_distinct("id").alias("providers"),
        F.sum("msg_all").alias("msg_all"),
        F.sum("sys_ib_hrs").alias("sys_ib_hrs"),
    )
    overall = panel.agg(
        F.count_distinct("id").alias("_ids"),
        F.sum("msg_all").alias("_msg"),
        F.sum("sys_ib_hrs").alias("_ib"),
    )
    joined = attach_row(by_type, overall)
    return joined.select(
        "type",
        F.col("providers").cast("long").alias("providers"),
        "msg_all",
        "sys_ib_hrs",
        (F.lit(100.0) * div("msg_all", "_msg")).alias("msg_share"),
        (F.lit(100.0) * div("sys_ib_hrs", "_ib")).alias("ib_share"),
        (F.lit(100.0) * div("providers", "_ids")).alias("provider_share"),
    )


def time_composition(panel: DataFrame) -> DataFrame:
    """Total system hours split into in-basket, after-hours and the
    remainder, with each part's percent of all system hours."""
    sums = panel.agg(
        F.sum("sys_ib_hrs").alias("in_basket"),
        F.sum("sys_aft_hrs").alias("after_hours"),
        F.sum("sys_hrs").alias("all"),
    )
    parts = sums.select(
        F.inline(
            F.array(
                F.struct(F.lit("in_basket").alias("part"), F.col("in_basket").alias("hours")),
                F.struct(F.lit("after_hours").alias("part"), F.col("after_hours").alias("hours")),
                F.struct(
                    F.lit("other").alias("part"),
                    (F.col("all") - F.coalesce("in_basket", F.lit(0.0)) - F.coalesce("after_hours", F.lit(0.0))).alias("hours"),
                ),
                F.struct(F.lit("all").alias("part"), F.col("all").alias("hours")),
            )
        ),
        F.col("all").alias("_all"),
    )
    return parts.select("part", "hours", (F.lit(100.0) * div("hours", "_all")).alias("pct"))


def cost_equivalents(
    panel: DataFrame,
    weeks: float = catalog.COST_WEEKS,
    hours_per_week: float = catalog.COST_HOURS_PER_WEEK,
    clinical_effort: float = catalog.COST_CLINICAL_EFFORT,
    rate: float = catalog.COST_RATE_PER_HOUR,
    visit_minutes: float = catalog.COST_VISIT_MINUTES,
) -> DataFrame:
    """Total in-basket hours as clinician FTEs, revenue and visits."""
    hours = panel.agg(F.coalesce(F.sum("sys_ib_hrs"), F.lit(0.0)).alias("hours"))
    return hours.select(
        "hours",
        (F.col("hours") / F.lit(float(weeks) * hours_per_week * clinical_effort)).alias("fte"),
        (F.col("hours") * F.lit(float(rate))).alias("revenue"),
        (F.col("hours") * F.lit(60.0 / visit_minutes)).alias("appointments"),
    )


def role_change_providers(panel: DataFrame) -> DataFrame:
    """(id, type) rows for providers seen under two or more types, with the
    months and rows of each."""
    per_type = panel.groupBy("id", "type").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("long").alias("panel_rows"),
    )
    multi = (
        per_type.groupBy("id")
        .agg(F.count(F.lit(1)).alias("_types"))
        .where(F.col("_types") >= 2)
        .select("id")
    )
    return per_type.join(multi, "id", "left_semi")
