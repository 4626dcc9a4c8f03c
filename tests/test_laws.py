"""Properties the jobs promise, checked on the sf0.01 tables, and worked
examples on hand-built rows."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstats import catalog
from panelstats.operators import effort, summary
from panelstats.plans import jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def panel(spark, data_dir):
    return jobs.clean_panel(spark, data_dir).toPandas()


def test_approx_measure_quantiles_within_rank_error(spark, data_dir, panel):
    got = jobs.approx_measure_quantiles(spark, data_dir).toPandas().set_index("metric")
    for m in ("sys_ib_hrs", "msg_all", "psh_sys_ib_hrs", "sch_hrs"):
        vals = np.sort(panel[m].dropna().to_numpy())
        n = len(vals)
        assert got.loc[m, "n"] == n
        for col, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("p90", 0.9)):
            lo = vals[max(0, int(math.floor((q - 0.01) * n)) - 1)]
            hi = vals[min(n - 1, int(math.ceil((q + 0.01) * n)))]
            assert lo <= got.loc[m, col] <= hi, (m, col)


def test_approx_distinct_providers_close(spark, data_dir, panel):
    got = jobs.approx_distinct_providers(spark, data_dir).toPandas()
    exact = panel.groupby(["login_dept", "month"], dropna=False).agg(p=("id", "nunique"), r=("id", "size"))
    assert len(got) == len(exact)
    assert got.panel_rows.sum() == len(panel)
    merged = got.merge(exact.reset_index(), on=["login_dept", "month"])
    within = (abs(merged.providers - merged.p) <= 0.05 * merged.p).mean()
    assert within >= 0.95


def test_panel_coverage_active_months_equal_panel_rows(spark, data_dir, panel):
    cov = jobs.panel_coverage(spark, data_dir).toPandas()
    rows = panel.groupby(["id", "type", "login_dept"], dropna=False).size()
    cov = cov.set_index(["id", "type", "login_dept"])
    for key, n in rows.items():
        assert cov.loc[key, "months_active"] == n
    assert (cov.months_reported >= cov.months_active).all()


def test_monthly_overview_running_totals(spark, data_dir, panel):
    got = jobs.monthly_overview(spark, data_dir).orderBy("month").toPandas()
    for m in ("sys_ib_hrs", "msg_all", "sch_hrs"):
        assert got[f"cum_{m}"].is_monotonic_increasing
        assert math.isclose(got[f"cum_{m}"].iloc[-1], panel[m].sum(), rel_tol=1e-9)
    assert got.pct_active_providers.max() == pytest.approx(100.0)


def test_month_spine_has_every_month(spark, data_dir):
    got = jobs.month_spine(spark, data_dir).orderBy("month").toPandas()
    assert len(got) == len(catalog.PERIODS)
    assert got.label.iloc[0] == "Jul 2024"


def test_boxplot_example(spark):
    # One provider per bucket; the lowest-effort one has the example values.
    rows = [("a", 0.1, v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)]
    rows += [("b", 0.2, 5.0), ("c", 0.3, 6.0), ("d", 0.4, 7.0)]
    full = spark.createDataFrame(rows, "id string, fte double, psh_sys_ib_hrs double")
    got = effort.effort_boxplot(full).where(F.col("fte_4tile") == 1).first()
    assert (got["n"], got["q1"], got["median"], got["q3"]) == (5, 2.0, 3.0, 4.0)
    assert (got["lower_whisker"], got["upper_whisker"], got["outliers"]) == (1.0, 4.0, 1)


def test_headcount_example(spark):
    counts = [51, 52, 52, 53, 53, 54, 54, 55, 55, 55, 55, 56]
    # Each month's headcount appears once per active provider.
    rows = [(float(c),) for c in counts for _ in range(c)]
    full = spark.createDataFrame(rows, "prv_n double")
    got = summary.headcount_stats(full).first()
    assert (got["min"], got["max"], got["median"], got["iqr"]) == (51.0, 56.0, 54.0, 2.0)
    assert round(got["mean"], 2) == 53.79
    assert round(got["sd"], 2) == 1.47
    assert round(got["cv"], 2) == 2.74
