"""Jobs compared with their plain SQL statement on the same tables."""

import os

import pytest

from helpers import run_sql, same_frames
from panelstats.plans import jobs
from panelstats.plans import sql_statements as R

CASES = [
    ("clean_panel", R.CLEAN_PANEL_SQL, ["id", "type", "login_dept", "month"]),
    ("monthly_calendar", R.MONTHLY_CALENDAR_SQL, ["month"]),
    ("provider_effort", R.PROVIDER_EFFORT_SQL, ["id"]),
    ("strict_provider_total", R.STRICT_PROVIDER_TOTAL_SQL, ["id"]),
    ("inbasket_gini", R.INBASKET_GINI_SQL, []),
    ("monthly_totals_by_role", R.MONTHLY_TOTALS_BY_ROLE_SQL, ["type", "month"]),
    ("full_panel", R.FULL_PANEL_SQL, ["id", "type", "login_dept", "month"]),
    ("summary_statistics", R.SUMMARY_STATISTICS_SQL, ["metric"]),
    ("headcount_stats", R.HEADCOUNT_STATS_SQL, []),
    ("provider_mix", R.PROVIDER_MIX_SQL, ["metric"]),
    ("provider_ranking", R.PROVIDER_RANKING_SQL, ["id"]),
    ("lorenz_by_value", R.LORENZ_BY_VALUE_SQL, ["sys_ib_hrs"]),
    ("inbasket_inequality", R.INBASKET_INEQUALITY_SQL, ["id"]),
    ("department_gini", R.DEPARTMENT_GINI_SQL, ["login_dept"]),
    ("completion_rates_by_role", R.COMPLETION_RATES_BY_ROLE_SQL, ["type", "month"]),
    ("department_top_providers", R.DEPARTMENT_TOP_PROVIDERS_SQL, ["login_dept", "rank"]),
    ("inequality_decomposition", R.INEQUALITY_DECOMPOSITION_SQL, ["level"]),
    ("site_role_rollup", R.SITE_ROLE_ROLLUP_SQL, ["site", "type"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, sql, keys):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    got = getattr(jobs, name)(spark, data_dir).toPandas()
    want = run_sql(data_dir, sql)
    assert list(got.columns) == list(want.columns)
    if not keys:
        got["_k"] = 0
        want["_k"] = 0
        keys = ["_k"]
    assert same_frames(got, want, keys, rel=1e-9) == []
