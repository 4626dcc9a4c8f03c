"""Month and provider context for panel rows.

The monthly calendar has at most one row per period column of the extract
(twelve), whatever the number of providers, so it is always broadcast.
Provider-level sums use a window partitioned by id, which needs one shuffle
of panel rows and no join back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats.functions.arith import div


def monthly_calendar(panel: DataFrame) -> DataFrame:
    """Per month: distinct providers, and the highest period length,
    scheduled days (business days) and scheduled hours (business hours)."""
    return panel.groupBy("month").agg(
        F.count_distinct("id").alias("prv_n"),
        F.max("obs_days").alias("obs_days"),
        F.max("sch_days").alias("bsn_days"),
        F.max("sch_hrs").alias("bsn_hrs"),
    )


def _calendar_for_join(panel: DataFrame) -> DataFrame:
    # Bounded by the fixed period set of the extract: safe to broadcast.
    return F.broadcast(monthly_calendar(panel).select("month", "prv_n", "bsn_days", "bsn_hrs"))


def provider_effort(panel: DataFrame) -> DataFrame:
    """Full-time-equivalent share per id: its scheduled hours over the
    business hours of the months it was active, over all its rows."""
    rows = panel.select("id", "month", "sch_hrs").join(_calendar_for_join(panel), "month", "left")
    totals = rows.groupBy("id").agg(
        F.coalesce(F.sum("sch_hrs"), F.lit(0.0)).alias("sch_hrs_total"),
        F.coalesce(F.sum("bsn_hrs"), F.lit(0.0)).alias("bsn_hrs_total"),
    )
    return totals.withColumn("fte", div("sch_hrs_total", "bsn_hrs_total"))


def full_panel(panel: DataFrame) -> DataFrame:
    """Every panel row with its month's `prv_n` and `bsn_days` and its
    provider's `fte`; the row count is unchanged."""
    by_id = Window.partitionBy("id")
    rows = panel.join(_calendar_for_join(panel), "month", "left")
    scheduled = F.coalesce(F.sum("sch_hrs").over(by_id), F.lit(0.0))
    fte = div(scheduled, F.sum("bsn_hrs").over(by_id))
    cols = [c for c in panel.columns]
    return rows.select(*cols, "prv_n", "bsn_days", fte.alias("fte"))
