"""Checks of the delivered extract before it becomes a panel.

Every report here is a hash aggregation over the raw rows, keyed by sheet
(or by sheet and metric key), with map-side partial counts. Exact repeats
are recognised by (sheet, row_no): a delivered row that repeats keeps its
row number, so counting distinct row numbers counts distinct rows without
comparing whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats import catalog
from panelstats.functions.labels import metric_key

RESTATEMENT_KEYS: tuple[str, ...] = ("de_id", "grouper", "login_dept", "metric_key")


def known_metric(sheet: Column | str = "sheet", key: Column | str = "metric_key") -> Column:
    """True when the metric key is one listed for the row's sheet."""
    s = F.col(sheet) if isinstance(sheet, str) else sheet
    k = F.col(key) if isinstance(key, str) else key
    out = None
    for name, metrics in catalog.SHEET_METRICS.items():
        hit = k.isin(list(metrics))
        out = F.when(s == name, hit) if out is None else out.when(s == name, hit)
    return F.coalesce(out.otherwise(F.lit(False)), F.lit(False))


def metric_catalog(extract: DataFrame) -> DataFrame:
    """Every distinct metric label, as spelled, with its cleaned key and
    row counts on each sheet, in binary label order."""
    counts = extract.groupBy("metric").agg(
        F.count(F.when(F.col("sheet") == "Messages", F.lit(1))).alias("messages_rows"),
        F.count(F.when(F.col("sheet") == "Time", F.lit(1))).alias("time_rows"),
    )
    return counts.select(
        "metric", metric_key("metric").alias("metric_key"), "messages_rows", "time_rows"
    ).orderBy("metric")


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, type, rows, non-null
    values and exact distinct non-null values.

    Each column is scanned alone and counted per value first, so a value is
    shuffled once per task at most, and no row is copied for other columns."""
    out = None
    for name, df in tables.items():
        for position, f in enumerate(df.schema.fields, 1):
            value = F.col(f"`{f.name}`")
            per_value = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            part = per_value.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("non_null"),
                F.count("value").alias("distinct_values"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                "rows", "non_null", "distinct_values",
            )
            out = part if out is None else out.unionByName(part)
    return out


def _keyed(extract: DataFrame) -> DataFrame:
    return extract.withColumn("metric_key", metric_key("metric"))


def extract_quality_report(extract: DataFrame) -> DataFrame:
    """Per sheet: rows, distinct rows, repeats, restated keys, misspelled
    and unknown labels, missing roles, blank period cells and providers."""
    keyed = _keyed(extract)
    null_cells = sum((F.col(p).isNull().cast("int") for p in catalog.PERIODS), F.lit(0))
    per_sheet = keyed.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_no").alias("distinct_rows"),
        F.count(F.when(F.col("metric").contains("Recieved"), F.lit(1))).alias("typo_label_rows"),
        F.count(F.when(~known_metric(), F.lit(1))).alias("unknown_metric_rows"),
        F.count(F.when(F.col("grouper").isNull(), F.lit(1))).alias("null_grouper_rows"),
        F.sum(null_cells).alias("null_cells"),
        F.count_distinct("de_id").alias("providers"),
    )
    versions = keyed.groupBy("sheet", *RESTATEMENT_KEYS).agg(F.count_distinct("row_no").alias("v"))
    restated = versions.groupBy("sheet").agg(
        F.count(F.when(F.col("v") > 1, F.lit(1))).alias("restated_keys")
    )
    out = per_sheet.join(restated, "sheet", "left")
    return out.select(
        "sheet",
        F.col("rows").cast("long").alias("rows"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.coalesce(F.col("restated_keys"), F.lit(0)).cast("long").alias("restated_keys"),
        F.col("typo_label_rows").cast("long").alias("typo_label_rows"),
        F.col("unknown_metric_rows").cast("long").alias("unknown_metric_rows"),
        F.col("null_grouper_rows").cast("long").alias("null_grouper_rows"),
        F.coalesce(F.col("null_cells"), F.lit(0)).cast("long").alias("null_cells"),
        F.col("providers").cast("long").alias("providers"),
    )


def invalid_reason() -> Column:
    """The first failed check of a raw row, or null for a valid row:
    unknown metric label, a negative period value, or no values at all."""
    negative = F.greatest(*[F.coalesce(F.col(p) < 0, F.lit(False)) for p in catalog.PERIODS])
    empty = F.least(*[F.col(p).isNull() for p in catalog.PERIODS])
    return (
        F.when(~known_metric("sheet", metric_key("metric")), F.lit("unknown_metric"))
        .when(negative, F.lit("negative_value"))
        .when(empty, F.lit("empty_row"))
    )


def split_invalid(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, valid): distinct raw rows that fail a check, with the
    reason, and every raw row that passes (repeats kept for the panel's
    own duplicate rule)."""
    tagged = extract.withColumn("reason", invalid_reason())
    bad = tagged.where(F.col("reason").isNotNull()).dropDuplicates(["sheet", "row_no"])
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def restatement_audit(extract: DataFrame) -> DataFrame:
    """Per sheet and (de_id, grouper, login_dept, metric key) sent with more
    than one row number: the versions, the first and last delivery times
    and how many periods the last version changed.

    The rows are shuffled once as they are: hardly any are restated, so
    summing up before the shuffle would only add a second copy of the values."""
    rows = extract.select("sheet", "de_id", "grouper", "login_dept", "metric", "row_no", "delivered_at", *catalog.PERIODS)
    keyed = _keyed(rows.repartition("de_id", "login_dept"))
    order = F.struct("delivered_at", "row_no")
    values = F.struct(*catalog.PERIODS)
    agg = keyed.groupBy("sheet", *RESTATEMENT_KEYS).agg(
        F.count_distinct("row_no").alias("versions"),
        F.min_by(F.struct(F.col("delivered_at").alias("at"), values.alias("v")), order).alias("_first"),
        F.max_by(F.struct(F.col("delivered_at").alias("at"), values.alias("v")), order).alias("_last"),
    ).where(F.col("versions") > 1)
    changed = sum(
        (
            (~F.col(f"_first.v.{p}").eqNullSafe(F.col(f"_last.v.{p}"))).cast("int")
            for p in catalog.PERIODS
        ),
        F.lit(0),
    )
    return agg.select(
        "sheet", *RESTATEMENT_KEYS,
        F.col("versions").cast("long").alias("versions"),
        F.col("_first.at").alias("first_delivered_at"),
        F.col("_last.at").alias("last_delivered_at"),
        changed.cast("int").alias("changed_periods"),
    )
