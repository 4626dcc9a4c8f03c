"""How in-basket work is spread within departments, month by month.

A null department is a department of its own. Department totals are aggregated
first and joined back, so that a department with a large part of all rows is
never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats.functions.arith import div, total
from panelstats.operators.joins import join_on_keys

DEPARTMENT_MONTH = ["login_dept", "month"]


def cross_coverage_load(panel: DataFrame) -> DataFrame:
    """In-basket hours against a provider's usual ones, beside how many colleagues are present and absent.

    Providers are present in a department in months with scheduled days. They are
    absent in the months between two present ones. One row per provider,
    department and month present.
    """
    own = ["id", "login_dept"]
    # A fixed number of tasks: merged by shuffled size, which is small for
    # months that look alike, a task would have to sort far more than it reads.
    tasks = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    months = panel.repartition(tasks, *own).groupBy(*own, "month").agg(F.sum("sch_days").alias("days"), F.sum("sys_ib_hrs").alias("ib_hrs"))
    by_provider = Window.partitionBy(*own)
    present = months.where("days > 0").select(
        *own, "month", "ib_hrs",
        F.median("ib_hrs").over(by_provider).alias("usual_hrs"),
        F.lead("month").over(by_provider.orderBy("month")).alias("next"),
    )
    here = present.select(*DEPARTMENT_MONTH, F.lit(1).alias("present"), F.lit(0).alias("absent"))
    gaps = present.where(F.col("next") > F.add_months("month", 1)).select(
        "login_dept",
        F.explode(F.sequence(F.add_months("month", 1), F.add_months("next", -1), F.expr("interval 1 month"))).alias("month"),
        F.lit(0).alias("present"), F.lit(1).alias("absent"),
    )
    counts = here.unionByName(gaps).groupBy(*DEPARTMENT_MONTH).agg(
        F.sum("present").alias("present_providers"), F.sum("absent").alias("absent_providers")
    )
    return join_on_keys(present, counts, DEPARTMENT_MONTH).select(
        *own, "month", "ib_hrs", "usual_hrs", div("ib_hrs", "usual_hrs").alias("load_ratio"), "present_providers", "absent_providers"
    )


def workload_rebalancing(panel: DataFrame) -> DataFrame:
    """The hours each provider would hand over (above 0) or take on (below) for equal in-basket hours per scheduled hour.

    Only rows with both kinds of hours count. `even_hrs` is null where a
    department has no scheduled hours in a month.
    """
    known = panel.where("sys_ib_hrs is not null and sch_hrs is not null")
    own = known.groupBy("id", *DEPARTMENT_MONTH).agg(total("sch_hrs").alias("sch_hrs"), total("sys_ib_hrs").alias("ib_hrs"))
    sums = known.groupBy(*DEPARTMENT_MONTH).agg(F.sum("sch_hrs").alias("all_sch"), F.sum("sys_ib_hrs").alias("all_ib"))
    even = div(F.col("all_ib") * F.col("sch_hrs"), "all_sch")
    return join_on_keys(own, sums, DEPARTMENT_MONTH).select(
        "id", *DEPARTMENT_MONTH, "sch_hrs", "ib_hrs", even.alias("even_hrs"), F.round(F.col("ib_hrs") - even, 9).alias("transfer_hrs")
    )
