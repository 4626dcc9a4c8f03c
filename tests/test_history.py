"""Past states of the panel must equal a panel built from what was delivered until then."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import same_frames
from panelstats import catalog
from panelstats.operators import panel as panel_ops
from panelstats.operators.history import panel_history
from panelstats.plans import jobs
from panelstats.sources import extract as ex
from panelstats.streaming.incremental import WINNER_SCHEMA

KEYS = ["id", "type", "login_dept", "month"]


@pytest.mark.parametrize("part", [0.1, 0.6, 1.0])
def test_state_of_a_moment(spark, data_root, part):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = ex.read_extract(spark, data_dir)
    moments = sorted(r.delivered_at for r in rows.select("delivered_at").distinct().collect())
    moment = F.lit(moments[int(part * (len(moments) - 1))])
    history = jobs.panel_history(spark, data_dir)
    held = history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    want = panel_ops.public_panel(panel_ops.build_panel(rows.where(F.col("delivered_at") <= moment), panel_ops.LATEST_DELIVERED))
    assert same_frames(held.select(*catalog.PANEL_COLUMNS).toPandas(), want.toPandas(), KEYS) == []


def test_spans(spark):
    """Made-up deliveries of one provider: a repeat changes nothing, a blank removes the row, and it returns."""
    periods = len(catalog.PERIODS)
    metric = next(key for key, measure in catalog.METRIC_MEASURES.items() if measure == "sch_days")
    sheet = next(i for i, name in enumerate(catalog.SHEETS) if metric in catalog.SHEET_METRICS[name])
    days = [datetime(2025, 1, d) for d in range(1, 6)]
    given = [20.0, 20.0, None, 20.0, 21.0]
    rows = [
        (catalog.SHEETS[sheet], sheet, i, 7, "Physician", 1, metric, value, *[None] * (periods - 1), day)
        for i, (value, day) in enumerate(zip(given, days))
    ]
    extract = spark.createDataFrame(rows, WINNER_SCHEMA)
    got = panel_history(extract).orderBy("valid_from").collect()
    assert [(r.sch_days, r.valid_from, r.valid_to) for r in got] == [
        (20.0, days[0], days[2]), (20.0, days[3], days[4]), (21.0, days[4], None),
    ]
