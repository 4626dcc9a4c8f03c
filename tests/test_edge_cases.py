"""Rows that are easy to lose or misread: null keys, sheets stored as folders,
very high row numbers, constant measures and fractional sums."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import same_frames
from panelstats.functions.distributions import t_quantile
from panelstats.operators import inference, monthly, report
from panelstats.operators import panel as panel_ops
from panelstats.plans import jobs
from panelstats.sources import extract as ex
from panelstats.sources import storage

KEYS = ["id", "type", "login_dept", "month"]


@pytest.fixture(scope="module")
def folder_data(spark, data_root) -> str:
    """The smallest data with some roles and departments blanked for the
    test, each sheet stored as a folder of several files."""
    base = storage.run_folder(spark, "test_folder_sheets")
    for table in ex.SHEET_TABLES.values():
        rows = ex.read_sheet(spark, ex.table_path(os.path.join(data_root, "sf0.001"), table))
        rows = rows.withColumn("grouper", F.when(F.col("de_id") % 7 != 0, F.col("grouper")))
        rows = rows.withColumn("login_dept", F.when(F.col("de_id") % 5 != 0, F.col("login_dept")))
        rows.repartition(3).write.parquet(ex.table_path(base, table))
    return base


@pytest.mark.parametrize("job", [jobs.panel_upsert, jobs.incremental_panel_load])
def test_incremental_panels_keep_null_roles_and_departments(spark, folder_data, job):
    rows = ex.read_extract(spark, folder_data)
    want = panel_ops.public_panel(panel_ops.build_panel(rows, panel_ops.LATEST_DELIVERED)).toPandas()
    assert want.type.isna().any() and want.login_dept.isna().any()
    assert same_frames(job(spark, folder_data).toPandas(), want, KEYS) == []


def test_delivery_counts_read_sheet_folders(spark, folder_data):
    counts = jobs.streaming_delivery_counts(spark, folder_data)
    assert counts.agg(F.sum("rows")).first()[0] == ex.read_extract(spark, folder_data).count()


def test_messages_come_first_at_any_row_number(spark):
    rows = spark.createDataFrame([(0, (1 << 41) + 5), (1, 3)], "sheet_ord int, row_no long")
    assert rows.orderBy(panel_ops.packed_order()).first()["sheet_ord"] == 0


def test_fit_of_a_constant_measure(spark):
    rows = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "x double, y double")
    fit = inference.line_fit(rows, "x", "y").first()
    assert (fit["slope"], fit["intercept"], fit["r2"]) == (0.0, 4.0, None)


def test_sums_keep_two_decimals(spark):
    none = F.lit(None).cast("double")
    stats = {k: none for k in ("min", "max", "cv", "mean", "sd", "median", "iqr")}
    cells = report._cells(F.lit(0), F.lit("m"), F.col("total"), F.col("pct"), stats)
    rows = spark.createDataFrame([(7398.88, 47.2), (251.0, 69.0)], "total double, pct double").select(*cells)
    assert [r["n (%)"] for r in rows.collect()] == ["7398.88 (47.2)", "251 (69)"]


@pytest.mark.parametrize("dof, expected", [(1, 12.7062047362), (5, 2.5705818356), (30, 2.0422724563), (1e6, 1.9599663568)])
def test_t_quantile(dof, expected):
    assert t_quantile(0.975, dof) == pytest.approx(expected, rel=1e-9)


def test_percent_of_peak_series(spark):
    overview = spark.createDataFrame(
        [("2024-07", 50.0, 100.0, None)], "month string, pct_active_providers double, pct_business_days double, pct_scheduled_hours double"
    )
    got = {(r["metric"], r["pct"]) for r in monthly.percent_of_peak_series(overview).collect()}
    assert got == {("Active Providers", 50.0), ("Business Days", 100.0), ("Scheduled Hours", None)}
