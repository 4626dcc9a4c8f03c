"""Workload by login department and site.

The department table is a small lookup table; it is joined without a
broadcast hint so Spark broadcasts it only when its measured size is under
the automatic broadcast threshold, and falls back to a shuffle join
otherwise. Per-department medians and top lists never gather a department
into one task: medians come from range-partitioned positions, and the top
list is a row_number window with a limit, which Spark turns into a
per-partition top-k before the shuffle, so a department holding a third of
all rows costs no more than its top ten per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats.functions.arith import div, order_key, total
from panelstats.operators.joins import join_on_keys
from panelstats.operators.ordering import exact_quantiles
from panelstats.operators.providers import weekly_rate


def _departments(departments: DataFrame) -> DataFrame:
    return departments.select(
        F.col("dept_id").alias("login_dept"),
        F.rtrim("dept_name").alias("dept_name"),
        "site",
        "specialty",
    )


def department_summary(panel: DataFrame, departments: DataFrame) -> DataFrame:
    """Per login department: providers, rows, in-basket hours, messages,
    pooled completion, in-basket hours per scheduled hour and the median
    monthly in-basket hours per scheduled hour."""
    all_known = (
        F.col("msg_all_inc").isNotNull() & F.col("msg_mar").isNotNull()
        & F.col("msg_pcm").isNotNull() & F.col("msg_res").isNotNull()
    )
    both = F.col("sys_ib_hrs").isNotNull() & F.col("sch_hrs").isNotNull()
    sums = panel.groupBy("login_dept").agg(
        F.count_distinct("id").alias("providers"),
        F.count(F.lit(1)).alias("panel_rows"),
        total("sys_ib_hrs").alias("sys_ib_hrs"),
        total("msg_all").alias("msg_all"),
        F.sum(F.when(all_known, F.col("msg_all_inc"))).alias("_inc"),
        F.sum(F.when(all_known, F.col("msg_mar") + F.col("msg_pcm") + F.col("msg_res"))).alias("_recv"),
        F.sum(F.when(both, F.col("sys_ib_hrs"))).alias("_ib"),
        F.sum(F.when(both, F.col("sch_hrs"))).alias("_sch"),
    )
    medians = exact_quantiles(
        panel, "psh_sys_ib_hrs", [0.5], group=["login_dept"], names=["median_psh_ib"]
    ).drop("n")
    out = join_on_keys(
        join_on_keys(sums, _departments(departments), ["login_dept"], "left"),
        medians, ["login_dept"], "left",
    )
    return out.select(
        "login_dept", "dept_name", "site", "specialty", "providers", "panel_rows",
        "sys_ib_hrs", "msg_all",
        (1.0 - div("_inc", "_recv")).alias("completion"),
        div("_ib", "_sch").alias("ib_per_sch_hr"),
        "median_psh_ib",
    )


def department_top_providers(panel: DataFrame, top: int = 10) -> DataFrame:
    """The `top` providers by in-basket hours per scheduled week within each
    department (ties by id), over each id's rows in that department."""
    per_id = panel.groupBy("login_dept", "id").agg(
        total("sys_ib_hrs").alias("total_sys_ib_hrs"),
        total("sch_days").alias("total_sch_days"),
    )
    rated = per_id.withColumn("rate", weekly_rate("total_sys_ib_hrs", "total_sch_days")).where(
        F.col("rate").isNotNull()
    )
    order = Window.partitionBy("login_dept").orderBy(order_key("rate").desc(), F.col("id"))
    ranked = rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "login_dept", F.col("rank").cast("int").alias("rank"), "id", "rate",
        "total_sys_ib_hrs", "total_sch_days",
    )


def site_role_rollup(panel: DataFrame, departments: DataFrame) -> DataFrame:
    """Providers and hours/message sums per (site, type), per site over all
    types ('All'), and overall ('All', 'All')."""
    sites = _departments(departments).select("login_dept", "site")
    rows = panel.join(sites, "login_dept", "left").withColumn(
        "site", F.coalesce(F.col("site"), F.lit("Unknown"))
    )
    measures = ["sys_hrs", "sys_aft_hrs", "sys_ib_hrs", "msg_all"]
    rolled = rows.rollup("site", "type").agg(
        F.grouping("site").alias("_gs"),
        F.grouping("type").alias("_gt"),
        F.count_distinct("id").alias("providers"),
        *[total(m).alias(m) for m in measures],
    )
    return rolled.select(
        F.when(F.col("_gs") == 1, F.lit("All")).otherwise(F.col("site")).alias("site"),
        F.when(F.col("_gt") == 1, F.lit("All")).otherwise(F.col("type")).alias("type"),
        "providers", *measures,
    )
