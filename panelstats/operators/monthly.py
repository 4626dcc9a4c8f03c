"""Month-level trends of the panel.

A month-level result has at most one row per period of the extract (a
fixed set of twelve), or per (role, month) or (department, month), so the
aggregation is one hash aggregation with map-side partial sums, and the
running totals are windows over already-aggregated rows. Windows without
a partition only ever run over the month-level result, which is bounded by
the period set, never over panel rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats import catalog
from panelstats.functions.arith import div, total
from panelstats.functions.labels import month_label

ROLE_TOTALS: tuple[str, ...] = (
    "sch_hrs", "apt_n", "sys_hrs", "sys_aft_hrs", "sys_ib_hrs", "msg_all", "msg_all_inc",
)


def month_spine(panel: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last panel month, with a
    display label and its panel rows and distinct providers (0 in gaps)."""
    per_month = panel.groupBy("month").agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.count_distinct("id").alias("active_providers"),
    )
    bounds = per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    # Both sides have one row per month of the bounded period range.
    spine = months.join(F.broadcast(per_month), "month", "left")
    return spine.select(
        "month",
        month_label("month").alias("label"),
        F.coalesce("panel_rows", F.lit(0)).cast("long").alias("panel_rows"),
        F.coalesce("active_providers", F.lit(0)).cast("long").alias("active_providers"),
    )


def monthly_overview(panel: DataFrame, measures: Sequence[str] = catalog.MONTHLY_TOTALS) -> DataFrame:
    """Per month: the sum of each measure, distinct providers, business
    days, running totals, and headcount, business days and scheduled hours
    as a percent of their peak month."""
    sums = panel.groupBy("month").agg(
        *[total(m).alias(m) for m in measures],
        F.count_distinct("id").alias("prov_n"),
        F.max("sch_days").alias("bsn_days"),
    )
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy(F.lit(0))
    peak = {
        "pct_active_providers": ("prov_n",),
        "pct_business_days": ("bsn_days",),
        "pct_scheduled_hours": ("sch_hrs",),
    }
    return sums.select(
        "month", *measures, "prov_n", "bsn_days",
        *[F.sum(m).over(upto).alias(f"cum_{m}") for m in measures],
        *[
            (F.lit(100.0) * div(c, F.max(c).over(every))).alias(name)
            for name, (c,) in peak.items()
        ],
    )


def monthly_totals_by_role(panel: DataFrame, measures: Sequence[str] = ROLE_TOTALS) -> DataFrame:
    """Per (type, month): distinct providers and the sum of each measure."""
    return panel.groupBy("type", "month").agg(
        F.count_distinct("id").alias("providers"),
        *[total(m).alias(m) for m in measures],
    )


def pooled_completion(done_part: str, received: Sequence[str], incomplete: str) -> tuple:
    """Sums of incomplete and received counts over rows where all are known."""
    known = F.col(incomplete).isNotNull()
    for r in received:
        known = known & F.col(r).isNotNull()
    recv = F.col(received[0])
    for r in received[1:]:
        recv = recv + F.col(r)
    return (
        F.sum(F.when(known, F.col(incomplete))).alias(f"_{done_part}_inc"),
        F.sum(F.when(known, recv)).alias(f"_{done_part}_recv"),
    )


def completion_rates_by_role(panel: DataFrame) -> DataFrame:
    """Per (type, month): pooled completion rates 1 - incomplete/received
    for advice requests, patient calls, results and the three together."""
    parts = {
        "mar": (["msg_mar"], "msg_mar_inc"),
        "pcm": (["msg_pcm"], "msg_pcm_inc"),
        "res": (["msg_res"], "msg_res_inc"),
        "all": (["msg_mar", "msg_pcm", "msg_res"], "msg_all_inc"),
    }
    aggs = [a for name, (recv, inc) in parts.items() for a in pooled_completion(name, recv, inc)]
    sums = panel.groupBy("type", "month").agg(*aggs)
    return sums.select(
        "type", "month",
        *[(1.0 - div(f"_{n}_inc", f"_{n}_recv")).alias(f"{n}_crt") for n in parts],
    )


def department_monthly_trends(panel: DataFrame) -> DataFrame:
    """Per (login_dept, month): distinct providers, in-basket hours,
    messages and scheduled hours, with running totals within the department."""
    sums = panel.groupBy("login_dept", "month").agg(
        F.count_distinct("id").alias("providers"),
        total("sys_ib_hrs").alias("sys_ib_hrs"),
        total("msg_all").alias("msg_all"),
        total("sch_hrs").alias("sch_hrs"),
    )
    upto = (
        Window.partitionBy("login_dept").orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sums.select(
        "login_dept", "month", "providers", "sys_ib_hrs", "msg_all", "sch_hrs",
        F.sum("sys_ib_hrs").over(upto).alias("cum_sys_ib_hrs"),
        F.sum("msg_all").over(upto).alias("cum_msg_all"),
    )


def percent_of_peak_series(overview: DataFrame) -> DataFrame:
    """The overview's three shares of the peak month in long form, one row
    per month and metric, as grouped bar charts take them."""
    names = {
        "pct_active_providers": "Active Providers",
        "pct_business_days": "Business Days",
        "pct_scheduled_hours": "Scheduled Hours",
    }
    renamed = overview.select("month", *[F.col(c).alias(label) for c, label in names.items()])
    return renamed.unpivot("month", list(names.values()), "metric", "pct")


#: Measures compared with the same month a year earlier.
YEARLY_MEASURES: tuple[str, ...] = ("sch_hrs", "sys_hrs", "sys_aft_hrs", "sys_ib_hrs", "msg_all")


def year_over_year(panel: DataFrame) -> DataFrame:
    """Per month the providers and workload totals, and each one's ratio to the same month a year earlier.

    A ratio is null if the panel lacks the earlier month or its value is 0. The
    window sees one row per month.
    """
    names = ("providers", *YEARLY_MEASURES)
    months = panel.groupBy("month").agg(F.count_distinct("id").alias("providers"), *[total(m).alias(m) for m in YEARLY_MEASURES])
    number = 12 * F.year("month") + F.month("month")
    year_before = Window.orderBy(number).rangeBetween(-12, -12)
    return months.select("month", *names, *[div(m, F.max(m).over(year_before)).alias(f"{m}_ratio") for m in names])
