"""Plan shape of the panel build: the extract is shuffled once, on the
provider and department, and nothing is broadcast that grows with it."""

import os

import pytest

from panelstats import catalog
from panelstats.operators import approx, inference
from panelstats.operators import panel as panel_ops
from panelstats.operators.history import panel_history
from panelstats.operators.quality import restatement_audit
from panelstats.operators.staffing import cross_coverage_load
from panelstats.operators.summary import provider_level_summary
from panelstats.plans import jobs
from panelstats.sources import extract as ex
from panelstats.sources import storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_pivot_shuffles_once_on_provider_and_department(spark, data_root):
    extract = ex.read_extract(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(panel_ops.build_panel(extract))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1, plan
    assert "hashpartitioning(id" in exchanges[0] and "login_dept" in exchanges[0], plan
    assert "BroadcastExchange" not in plan


def test_panel_pivot_keeps_one_winner_a_row(spark, data_root):
    """An aggregate per measure would copy the values of all measures for every row of the extract."""
    extract = ex.read_extract(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(panel_ops.build_panel(extract))
    final = [line for line in plan.splitlines() if "Aggregate" in line and "functions=[min_by(" in line]
    assert final and all(line.count("min_by(") == 1 for line in final), plan


def test_history_keeps_one_winner_a_row(spark, data_root):
    """Deliveries are summed up without an aggregate per measure, and the extract is shuffled once."""
    extract = ex.read_extract(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(panel_history(extract))
    final = [line for line in plan.splitlines() if "Aggregate" in line and "functions=[min(" in line]
    assert final and all(line.count(" min(") + line.count("[min(") == 1 for line in final), plan
    assert len([line for line in plan.splitlines() if "Exchange" in line]) == 1, plan


def test_provider_means_are_taken_before_measures_become_rows(spark, data_root):
    extract = ex.read_extract(spark, os.path.join(data_root, "sf0.001"))
    panel = storage.materialize(panel_ops.build_panel(extract), "test_provider_means")
    lines = _plan(provider_level_summary(panel)).splitlines()
    assert not [line for line in lines if "hashpartitioning(metric" in line and " id#" in line], lines


def test_dedup_shuffles_once(spark, data_root):
    extract = ex.read_extract(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(panel_ops.dedup_extract(extract))
    assert len([line for line in plan.splitlines() if "Exchange" in line]) == 1, plan


def test_scan_prunes_columns_and_filters_labels_before_the_shuffle(spark, data_root):
    extract = ex.read_extract(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(panel_ops.build_panel(extract).select("id", "month", "sys_ib_hrs"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2, plan
    for line in scans:
        output = line.split("Batched:")[0]
        # Source order under the first-delivered rule needs no delivery time.
        assert "delivered_at" not in output, line
        assert "metric" in output and "row_no" in output, line
        # Rows of metrics the panel does not use are dropped in the scan.
        assert "DataFilters: [" in line and "DataFilters: []" not in line, line


def test_restatement_audit_shuffles_rows_once(spark, data_root):
    extract = ex.read_extract(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(restatement_audit(extract))
    assert len([line for line in plan.splitlines() if "Exchange" in line]) == 1, plan


def test_cross_coverage_keeps_its_number_of_tasks(spark, data_root):
    """Tasks merged by shuffled size would sort many times what they read."""
    extract = ex.read_extract(spark, os.path.join(data_root, "sf0.001"))
    panel = storage.materialize(panel_ops.build_panel(extract), "test_cross_coverage")
    exchanges = [line for line in _plan(cross_coverage_load(panel)).splitlines() if "hashpartitioning(id" in line]
    assert exchanges and all("REPARTITION_BY_NUM" in line for line in exchanges), exchanges


def test_no_task_merges_the_sketches_of_all_measures(spark, data_root):
    extract = ex.read_extract(spark, os.path.join(data_root, "sf0.001"))
    panel = storage.materialize(panel_ops.build_panel(extract), "test_sketches")
    plan = _plan(approx.measure_quantiles(panel, catalog.PANEL_MEASURES))
    most = max(line.count("percentile_approx(") for line in plan.splitlines())
    assert 0 < most <= approx.MEASURES_AT_ONCE, plan


def test_correlations_store_complete_rows_once(spark, monkeypatch):
    stored = []
    keep = storage.materialize
    monkeypatch.setattr(inference, "materialize", lambda df, job: stored.append(keep(df, job)) or stored[-1], raising=False)
    nan = float("nan")
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (nan, 1.0)], "a double, b double")
    got = {(r.var1, r.var2): (r.r, r.n) for r in inference.correlations(rows, ["a", "b"]).collect()}
    assert got["a", "b"] == (pytest.approx(1.0), 2)
    assert [df.count() for df in stored] == [2]


def _stored(monkeypatch) -> list:
    """Path and columns of each table that a job stores from now on."""
    seen = []
    write = jobs._write_read

    def noted(df, path, partition_by=None):
        seen.append((path, df.columns))
        return write(df, path, partition_by)

    monkeypatch.setattr(jobs, "_write_read", noted)
    return seen


@pytest.mark.parametrize("job", ["department_gini", "department_lorenz", "provider_year_totals"])
def test_panel_is_stored_with_needed_columns_only(spark, data_root, monkeypatch, job):
    seen = _stored(monkeypatch)
    getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001"))
    assert seen and all(len(columns) <= 13 for _, columns in seen), seen


def test_clean_panel_writes_the_raw_snapshot_once(spark, data_root, monkeypatch):
    seen = _stored(monkeypatch)
    jobs.clean_panel(spark, os.path.join(data_root, "sf0.001"))
    assert [path.rsplit("/", 1)[1] for path, _ in seen] == ["raw_extract", "panel"]
