"""Named jobs: each reads the delivered tables in a data folder and returns
one result DataFrame.

Every job takes (spark, data_dir), where `data_dir` holds the two usage
sheets and the department table as Parquet. The jobs are thin: they read,
build the panel (or the full panel) and hand it to the operators, so the
whole plan stays one declarative query that Catalyst can prune and push
filters through. Jobs that persist tables write below a fresh folder in
the session's shared checkpoint directory and return what they wrote,
read back, which also cuts the lineage for whatever runs next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats import catalog
from panelstats.functions.labels import cohort
from panelstats.operators import approx, coverage, departments, effort, enrich, fixed_effects, history, inequality
from panelstats.operators import inference, monthly, providers, quality, report, staffing, summary
from panelstats.operators import panel as panel_ops
from panelstats.sources import extract as ex
from panelstats.sources import storage, workbooks
from panelstats.streaming import incremental


def _write_read(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.read_extract(spark, data_dir)


def _panel(spark: SparkSession, data_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """The panel, built once and stored in this run's folder: most jobs use
    it several times (month calendar, provider sums, the rows themselves),
    and reading the stored columns is far cheaper than repeating the pivot.

    With `columns`, all rows are stored with only these."""
    built = panel_ops.build_panel(_extract(spark, data_dir))
    if columns:
        built = built.select(*columns)
    return _write_read(built, f"{storage.run_folder(spark, 'panel')}/panel")


def _full(spark: SparkSession, data_dir: str) -> DataFrame:
    full = enrich.full_panel(_panel(spark, data_dir))
    return _write_read(full, f"{storage.run_folder(spark, 'full_panel')}/full_panel")


# Reading and reshaping the extract.


def ingest_usage_extract(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Both sheets stacked into the raw extract, every row kept, written as
    a snapshot table (to a new folder `path`, if given) and read back from it."""
    path = path or f"{storage.run_folder(spark, 'raw_extract')}/raw"
    return _write_read(ex.raw_extract(_extract(spark, data_dir)), path)


def head_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first `n` rows of the raw extract in source order."""
    ordered = _extract(spark, data_dir).orderBy("sheet_ord", "row_no")
    return ex.raw_extract(ordered.limit(n))


def dedup_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered row per provider, role, department and metric key."""
    return panel_ops.dedup_extract(_extract(spark, data_dir))


def long_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated extract with one row per period."""
    return panel_ops.long_metrics(panel_ops.dedup_extract(_extract(spark, data_dir)))


# The panel and its snapshots.


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel, saving the raw extract snapshot and the panel
    (partitioned by month), and return the saved panel."""
    folder = storage.run_folder(spark, "clean_panel")
    ingest_usage_extract(spark, data_dir, f"{folder}/raw_extract")
    panel = panel_ops.public_panel(panel_ops.build_panel(_extract(spark, data_dir)))
    return _write_read(panel, f"{folder}/panel", partition_by="month")


def full_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the full panel, and return the saved table."""
    folder = storage.run_folder(spark, "full_panel")
    full = enrich.full_panel(panel_ops.public_panel(_panel(spark, data_dir)))
    return _write_read(full.select(*catalog.FULL_PANEL_COLUMNS), f"{folder}/full_panel")


def monthly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.monthly_calendar(_panel(spark, data_dir))


def provider_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.provider_effort(_panel(spark, data_dir)).select(
        "id", "sch_hrs_total", "bsn_hrs_total", "fte"
    )


# Descriptive tables.


def provider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.provider_mix(_panel(spark, data_dir))


def headcount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.headcount_stats(enrich.full_panel(_panel(spark, data_dir)))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _panel(spark, data_dir)
    return summary.summary_statistics(panel, enrich.monthly_calendar(panel))


def summary_statistics_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_statistics(_panel(spark, data_dir), None, by=["type"])


def provider_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.provider_level_summary(_panel(spark, data_dir))


# Provider-level totals and rates.


def provider_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["id", "type", "login_dept", "month", "first_seen", *providers.YEAR_TOTALS]
    return providers.provider_year_totals(_panel(spark, data_dir, columns))


def strict_provider_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.strict_provider_total(_panel(spark, data_dir))


def provider_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.provider_ranking(_panel(spark, data_dir))


def median_weekly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.rate_median(providers.provider_ranking(_panel(spark, data_dir)))


def high_burden_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.high_burden_providers(providers.provider_ranking(_panel(spark, data_dir)))


def standardize_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.standardize_workload(_panel(spark, data_dir))


def intensity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.intensity_rates(_panel(spark, data_dir))


def minutes_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.minutes_per_message(_panel(spark, data_dir))


def after_hours_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.after_hours_share(_panel(spark, data_dir))


def burden_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.burden_by_role(_panel(spark, data_dir))


def time_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.time_composition(_panel(spark, data_dir))


def cost_equivalents(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.cost_equivalents(_panel(spark, data_dir))


def role_change_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.role_change_providers(_panel(spark, data_dir))


# Inequality.

DEPARTMENT_HOURS = ("login_dept", "id", "sys_ib_hrs")

def inbasket_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return inequality.inbasket_gini(_panel(spark, data_dir))


def inbasket_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    return inequality.inbasket_inequality(_panel(spark, data_dir))


def lorenz_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return inequality.lorenz_by_value(_panel(spark, data_dir))


def inequality_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return inequality.decomposition(_panel(spark, data_dir), ex.read_departments(spark, data_dir))


def department_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return inequality.department_gini(_panel(spark, data_dir, DEPARTMENT_HOURS), ex.read_departments(spark, data_dir))


def department_lorenz(spark: SparkSession, data_dir: str) -> DataFrame:
    return inequality.department_lorenz(_panel(spark, data_dir, DEPARTMENT_HOURS))


def approx_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return inequality.approx_gini(_panel(spark, data_dir))


def approx_lorenz_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return inequality.approx_lorenz_deciles(_panel(spark, data_dir))


# Months, coverage and roles.


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.month_spine(_panel(spark, data_dir))


def monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_overview(_panel(spark, data_dir))


def percent_of_peak_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, business days and scheduled hours per month as percent of
    their peak month, in long form."""
    return monthly.percent_of_peak_series(monthly_overview(spark, data_dir))


def monthly_totals_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_totals_by_role(_panel(spark, data_dir))


def completion_rates_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.completion_rates_by_role(_panel(spark, data_dir))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.panel_coverage(panel_ops.dedup_extract(_extract(spark, data_dir)))


def provider_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.provider_roles(_extract(spark, data_dir))


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract of all delivered workbooks, with each row's place in them."""
    return workbooks.scan_workbooks(spark.read.parquet(ex.table_path(data_dir, "workbooks")))


def year_over_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly workload from the delivered workbooks, against the same month a year earlier."""
    rows = panel_ops.pivot_months(workbook_rows(spark, data_dir)).where(F.col("sch_days").isNotNull())
    return monthly.year_over_year(panel_ops.derive_measures(rows))


# Departments and sites.


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments.department_summary(_panel(spark, data_dir), ex.read_departments(spark, data_dir))


def department_top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments.department_top_providers(_panel(spark, data_dir))


def department_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.department_monthly_trends(_panel(spark, data_dir))


def site_role_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments.site_role_rollup(_panel(spark, data_dir), ex.read_departments(spark, data_dir))


def cross_coverage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.cross_coverage_load(_panel(spark, data_dir))


def workload_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.workload_rebalancing(_panel(spark, data_dir))


# Effort buckets.


def effort_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    return effort.effort_quartile(enrich.provider_effort(_panel(spark, data_dir)))


def effort_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    return effort.effort_boxplot(_full(spark, data_dir))


# Regression, correlation and group comparisons.


def _fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-months for the after-hours line: in-basket outliers out."""
    panel = _panel(spark, data_dir)
    x = F.col("sys_ib_hrs")
    return panel.where(x.isNull() | (x <= catalog.INBASKET_OUTLIER_HOURS))


def after_hours_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = inference.line_fit(_fit_rows(spark, data_dir), "sys_ib_hrs", "sys_aft_hrs")
    return fit.select("n", "slope", "intercept", "r2", "mean_x", "mean_y")


def after_hours_fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = inference.line_fit(_fit_rows(spark, data_dir), "sys_ib_hrs", "sys_aft_hrs")
    return inference.fit_band(fit)


def after_hours_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """After-hours hours that come with one more in-basket or scheduled hour of the same provider, apart from differences between months."""
    terms = ["sys_ib_hrs", "sch_hrs"]
    known = _fit_rows(spark, data_dir).dropna(subset=["sys_aft_hrs", *terms])
    fit = fixed_effects.fit_with_constants(known, "sys_aft_hrs", terms, unit="id", period="month")
    return fit.withColumnRenamed("units", "providers")


def workload_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    measures = list(catalog.PANEL_MEASURES) + ["prv_n", "bsn_days", "fte"]
    return inference.correlations(enrich.full_panel(_panel(spark, data_dir)), measures)


def _rates_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    ranking = providers.weekly_rates(_panel(spark, data_dir))
    return ranking.select("id", F.col("sys_ib_hrs_per_sch_week").alias("rate"), cohort("type").alias("group"))


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.welch_by(_rates_by_cohort(spark, data_dir), "rate", "group", "Staff", "Trainee")


def rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.rank_sum(_rates_by_cohort(spark, data_dir), "rate", "group", "Staff", "Trainee")


def staff_trainee_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.group_mean_comparison(
        _panel(spark, data_dir), catalog.PANEL_MEASURES, "group", "Staff", "Trainee"
    )


# Approximate summaries for very large panels.


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.measure_quantiles(_panel(spark, data_dir), catalog.PANEL_MEASURES)


def approx_department_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.grouped_quantiles(_panel(spark, data_dir), "psh_sys_ib_hrs", ["login_dept"])


def approx_median_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = providers.weekly_rates(_panel(spark, data_dir))
    return approx.median(rates, "sys_ib_hrs_per_sch_week")


def approx_distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_providers(_panel(spark, data_dir))


# Extract checks.


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.metric_catalog(_extract(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {
        table: spark.read.parquet(ex.table_path(data_dir, table))
        for table in (*ex.SHEET_TABLES.values(), ex.DEPARTMENTS_TABLE)
    }
    return quality.table_profile(tables)


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.extract_quality_report(_extract(spark, data_dir))


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.restatement_audit(_extract(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that fail a check to their own table, build the panel
    from the valid rows only, and return the quarantined rows."""
    folder = storage.run_folder(spark, "quarantine")
    bad, good = quality.split_invalid(_extract(spark, data_dir))
    columns = ["sheet", "reason"] + [c for c in ex.RAW_COLUMNS if c != "sheet"]
    saved = _write_read(bad.select(*columns), f"{folder}/quarantined")
    valid_panel = panel_ops.public_panel(panel_ops.build_panel(good))
    valid_panel.write.partitionBy("month").parquet(f"{folder}/panel")
    return saved


# Snapshots.


SNAPSHOT_VIEWS = {"raw": "usage_extract", "clean": "workload_panel", "full": "workload_full_panel"}


def export_snapshots(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Save the raw extract, the panel (partitioned by month) and the full
    panel as typed Parquet snapshots below `target` (default: a snapshots
    folder in the shared checkpoint directory), and return the row count of
    each.

    The catalog's views of SNAPSHOT_VIEWS show the new snapshots from then on,
    so any tool that reads tables by name sees them instead of the earlier ones."""
    target = target or f"{storage.checkpoint_root(spark).rstrip('/')}/panelstats_snapshots"
    raw = ex.raw_extract(_extract(spark, data_dir))
    panel = _panel(spark, data_dir)
    clean = panel_ops.public_panel(panel)
    full = enrich.full_panel(clean).select(*catalog.FULL_PANEL_COLUMNS)
    saved = {}
    for name, df, part in (("raw", raw, None), ("clean", clean, "month"), ("full", full, None)):
        saved[name] = storage.new_version(f"{target}/{name}"), df.columns
        _write_read(df, saved[name][0], part)
    # Only when all are complete does a reader see any.
    counts = [(name, storage.publish(spark, SNAPSHOT_VIEWS[name], *table).count()) for name, table in saved.items()]
    return spark.createDataFrame(counts, "name string, rows bigint")


def read_snapshot(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """The latest saved snapshot `name` ('raw', 'clean' or 'full')."""
    path = storage.latest_version(spark, f"{target}/{name}")
    return None if path is None else spark.read.parquet(path)


# Incremental loads.


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into a stored panel as they arrived in two
    batches: every earlier delivery day, then the last delivery day;
    returns the stored panel."""
    base = storage.run_folder(spark, "panel_upsert")
    rows = _extract(spark, data_dir)
    day = F.to_date("delivered_at")
    last_day = rows.agg(F.max(day)).first()[0]
    latest = rows.where(day == F.lit(last_day))
    earlier = rows.where(day < F.lit(last_day))
    return incremental.upsert_deliveries(spark, base, [earlier, latest])


def panel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every past state of the panel with the time for which it held, and return the saved table."""
    folder = storage.run_folder(spark, "panel_history")
    return _write_read(history.panel_history(_extract(spark, data_dir)), f"{folder}/history")


def incremental_panel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both sheets into the stored panel; returns the panel."""
    base = storage.run_folder(spark, "incremental_panel_load")
    incremental.run_stream(spark, data_dir, base)
    return incremental.read_panel(spark, base)


def streaming_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both sheets, publishing revised monthly totals per batch."""
    base = storage.run_folder(spark, "streaming_monthly_totals")
    publish = incremental.publisher("monthly_totals", incremental.monthly_totals)
    incremental.run_stream(spark, data_dir, base, publish)
    return incremental.read_table(spark, base, "monthly_totals")


def streaming_provider_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both sheets, publishing provider totals per batch."""
    base = storage.run_folder(spark, "streaming_provider_totals")
    publish = incremental.publisher("provider_totals", incremental.provider_totals)
    incremental.run_stream(spark, data_dir, base, publish)
    return incremental.read_table(spark, base, "provider_totals")


def streaming_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both sheets, counting rows per sheet and delivery day."""
    base = storage.run_folder(spark, "streaming_delivery_counts")
    incremental.delivery_counts_stream(spark, data_dir, base)
    counts = incremental.read_table(spark, base, "delivery_counts")
    if counts is None:  # no rows have arrived
        counts = spark.createDataFrame([], "sheet string, delivery_day date, rows bigint, unknown_metric_rows bigint")
    return counts.groupBy("sheet", "delivery_day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_row_no"),
        F.sum("unknown_metric_rows").cast("long").alias("unknown_metric_rows"),
    )


# The formatted report table.


def summary_table(spark: SparkSession, data_dir: str, csv_folder: str | None = None) -> DataFrame:
    """The formatted descriptive table: role mix, headcount and the 33
    measure rows as text, also written as a CSV file below `csv_folder`
    (default: a new folder in this run's shared storage)."""
    panel = _panel(spark, data_dir)
    table = report.summary_table(
        summary.provider_mix(panel),
        summary.headcount_stats(enrich.full_panel(panel)),
        summary.summary_statistics(panel, enrich.monthly_calendar(panel)),
    )
    folder = csv_folder or f"{storage.run_folder(spark, 'summary_table')}/csv"
    report.write_csv(table, folder)
    return spark.read.option("header", True).csv(folder).select(*report.HEADER)


def report_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.characteristics(_panel(spark, data_dir))


def report_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _panel(spark, data_dir)
    return report.headlines(providers.cost_equivalents(panel), inequality.inbasket_gini(panel), providers.time_composition(panel))
