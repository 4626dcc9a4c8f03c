"""Every past state of the panel, as rows with the time for which they held.

A report can then be repeated with the data known on its date: take the rows
with valid_from at or before that moment, and valid_to after it or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats import catalog
from panelstats.functions.labels import cohort, provider_id
from panelstats.operators.panel import GROUP_KEYS, LATEST_DELIVERED, derive_measures, measure_rows, months_in_rows


def panel_history(extract: DataFrame) -> DataFrame:
    """The panel's columns with valid_from and valid_to, one row per key and span of equal measures.

    A moment's state is the panel of all rows delivered until then, where the
    latest delivery of a metric wins. Deliveries that change no measure begin
    no new row. `valid_to` is null for rows that still hold.

    The rows of each delivery are summed up first, so that only one row per
    provider, role, department and delivery is ordered. All steps keep the
    partitioning by provider and department that the extract is read into.
    """
    measures = catalog.INPUT_MEASURES
    keys = ["id", "type", "login_dept"]
    rows = measure_rows(extract, LATEST_DELIVERED, keep=["delivered_at"]).repartition("id", "login_dept")
    # One winner a row: an aggregate per measure would copy the values of all measures for every row.
    won = rows.groupBy(*keys, "delivered_at", "place").agg(F.min(F.struct("order", "values")).alias("row"))
    delivered = won.groupBy(*keys, "delivered_at").agg(F.map_from_entries(F.collect_list(F.struct("place", "row"))).alias("rows"))

    until_then = Window.partitionBy(*keys).orderBy("delivered_at")
    winners = delivered.select(*keys, "delivered_at", *[F.col("rows")[i].alias(m) for i, m in enumerate(measures)])
    known = winners.select(
        *keys, cohort("type").alias("group"), "delivered_at", *[F.min(m).over(until_then)["values"].alias(m) for m in measures]
    )
    states = derive_measures(months_in_rows(known, measures, keep=["delivered_at"]), keep=["delivered_at"])

    # A month without scheduled days has no panel row: its state is null.
    state = F.when(F.col("sch_days").isNotNull(), F.struct(*catalog.PANEL_MEASURES))
    in_turn = Window.partitionBy(*keys, "month").orderBy("delivered_at")
    states = states.select(*GROUP_KEYS, "month", "delivered_at", state.alias("state"))
    changes = states.withColumn("before", F.lag("state").over(in_turn)).where(~F.col("state").eqNullSafe(F.col("before")))
    spans = changes.withColumn("valid_to", F.lead("delivered_at").over(in_turn)).where(F.col("state").isNotNull())
    spans = spans.withColumn("id", provider_id("id"))
    return spans.select(*GROUP_KEYS, "month", "state.*", F.col("delivered_at").alias("valid_from"), "valid_to").select(
        *catalog.PANEL_COLUMNS, "valid_from", "valid_to"
    )
