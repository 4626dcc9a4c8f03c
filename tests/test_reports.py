"""The report's main table, its headlines, and the published snapshots."""

import os
import statistics

import numpy as np
import pytest

from panelstats.operators import report
from panelstats.plans import jobs
from panelstats.sources import storage


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    """Tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def panel(spark, odd):
    return storage.materialize(jobs.clean_panel(spark, odd), "test_panel")


def _value(rows, section: str, metric: str) -> float | None:
    """A provider's value from its panel rows."""
    hours = rows.sch_hrs.sum()
    if section in ("workload", "messages"):
        if metric == "other_hrs":
            amount = rows.sys_hrs.sum() - rows.sys_ib_hrs.sum() - rows.sys_aft_hrs.sum()
        else:
            amount = rows[metric].sum()
        return 40 * amount / hours if hours else None
    if section == "minutes_per_message":
        messages = rows[f"msg_{metric}"].sum()
        return 60 * rows.sys_ib_hrs.sum() / messages if messages else None
    return rows[metric].mean() if rows[metric].notna().any() else None


def test_characteristics_equal_plain_python(panel):
    rows = [row for _, row in panel.toPandas().groupby("id")]
    found = sorted(report.characteristics(panel).collect())
    assert [row.ord for row in found] == list(range(1, 27))
    assert [row.metric for row in found] == [m for ms in report.CHARACTERISTICS.values() for m in ms]
    totals = {(row.section, row.metric): row.total for row in found}
    for row in found:
        values = [v for v in (_value(r, row.section, row.metric) for r in rows) if v is not None]
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        assert row.n == len(values)
        assert [row.min, row.max, row.mean, row.sd, row.median, row.iqr] == pytest.approx(
            [min(values), max(values), statistics.fmean(values), statistics.stdev(values), median, q3 - q1], rel=1e-9, abs=1e-9
        )
        whole = totals[row.section, report.CHARACTERISTICS[row.section][-1]]
        expected = 100 * row.total / whole if whole and row.metric not in ("apt_n", "sch_hrs") else None
        assert row.pct == (None if expected is None else pytest.approx(expected))
    assert totals["per_appointment", "mpa_ib"] == pytest.approx(sum(r.mpa_ib.mean() for r in rows if r.mpa_ib.notna().any()))
    assert totals["turnaround", "msg_all_dtc"] is None


def test_characteristics_of_nothing(panel):
    found = report.characteristics(panel.limit(0)).collect()
    assert len(found) == 26 and all(row.n == 0 and row.mean is None and row.pct is None for row in found)


def test_headlines_as_text(spark):
    costs = spark.createDataFrame([(1941.2, 0.99856, 265944.4, None)], "hours double, fte double, revenue double, appointments double")
    gini = spark.createDataFrame([(0.3701,)], "gini double")
    parts = spark.createDataFrame([("in_basket", 1.0, 12.4444), ("after_hours", 2.0, 20.0), ("all", 9.0, 100.0)], "part string, hours double, pct double")
    assert {row.headline: row.display for row in report.headlines(costs, gini, parts).collect()} == {
        "hours": "1,941", "fte": "1.0", "revenue": "$265,944", "appointments": "—",
        "gini": "g = 0.37", "in_basket_share": "12.4%", "after_hours_share": "20.0%",
    }


def test_effort_is_the_same_in_both_tables(spark, odd):
    effort = {row.id: row.fte for row in jobs.provider_effort(spark, odd).collect()}
    full = {row.id: row.fte for row in jobs.full_panel(spark, odd).select("id", "fte").distinct().collect()}
    assert full.keys() == effort.keys() and 0 in effort.values()
    assert all(full[i] == (None if fte is None else pytest.approx(fte)) for i, fte in effort.items())


def test_exporting_again_replaces_what_readers_see(spark, odd, data_root, tmp_path):
    jobs.export_snapshots(spark, odd, str(tmp_path))
    smaller = os.path.join(data_root, "sf0.001")
    counts = {row.name: row.rows for row in jobs.export_snapshots(spark, smaller, str(tmp_path)).collect()}
    for name, view in jobs.SNAPSHOT_VIEWS.items():
        assert spark.table(view).count() == counts[name]
    assert counts["clean"] == jobs.clean_panel(spark, smaller).count()
    assert spark.table("workload_panel").dtypes == jobs.clean_panel(spark, smaller).dtypes
