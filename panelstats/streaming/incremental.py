"""Keeping the panel current as extract rows keep arriving.

State is a `winners` table: a row per (id, type, login_dept) that holds, for
every measure, the period values of the sheet row that wins under the
latest-delivery rule (Messages before Time, then the latest delivered_at,
then the higher row_no), and that row's place in this order. Because the
winner is a minimum under a total order, merging a batch is commutative
and idempotent: replaying a batch, splitting deliveries differently or
receiving them in another order ends in the same table. As all measures of
a provider's role and department are in one row, the panel follows from the
winners row by row, without another shuffle.

Winners and panel are stored in buckets by a hash of the provider's id. A
batch reads and rewrites only the buckets of the providers in it; all other
files stay as they are, so a small delivery costs its buckets and not the
panel. Within these buckets only the providers of the batch are shuffled. An
index names the folder that holds each bucket. It is written last,
so a batch that fails halfway leaves the previous state readable, readers
never see winners and panel of different batches, and nothing is deleted.

Structured Streaming drives the merge through `foreachBatch`; its checkpoint
records which files were consumed, so a restart resumes without loss, and a
replayed batch is harmless because the merge is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from panelstats import catalog
from panelstats.functions.labels import cohort, provider_id
from panelstats.operators import panel as panel_ops
from panelstats.operators.joins import join_on_keys
from panelstats.sources import extract as ex
from panelstats.sources import storage

WINNERS = "winners"
PANEL = "panel"
INDEX = "index"
RAW_FIELDS: tuple[str, ...] = tuple(f.name for f in ex.SHEET_SCHEMA.fields)
# A sheet row as batches bring it, from which winners are chosen.
WINNER_SCHEMA = StructType([StructField("sheet", StringType()), StructField("sheet_ord", IntegerType()), *ex.SHEET_SCHEMA.fields])

KEYS: tuple[str, ...] = ("id", "type", "login_dept")
# Up to so many providers of a batch (some 150 MB) are sent to every executor that reads stored winners.
FEW_PROVIDERS = 3_000_000


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    path = storage.latest_version(spark, f"{base}/{name}")
    return None if path is None else spark.read.parquet(path)


def write_table(df: DataFrame, base: str, name: str) -> DataFrame:
    path = storage.new_version(f"{base}/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _candidates(batch: DataFrame) -> DataFrame:
    """The rows of a batch that feed a measure, with their place in the delivery order."""
    rows = panel_ops.measure_rows(batch, panel_ops.LATEST_DELIVERED)
    names = F.array(*[F.lit(m) for m in catalog.INPUT_MEASURES])
    return rows.select(*KEYS, names[F.col("place")].alias("measure"), F.struct("order", "values").alias("row"))


def _winners(candidates: DataFrame, buckets: int) -> DataFrame:
    """A row per (id, type, login_dept) with the winning row of each measure."""
    # One task a bucket, whose file it writes; both groupings keep this partitioning.
    won = candidates.repartition(buckets, "id").groupBy(*KEYS, "measure").agg(F.min_by("row", "row.order").alias("row"))
    return won.groupBy(*KEYS).agg(F.map_from_entries(F.collect_list(F.struct("measure", "row"))).alias("rows"))


def _build(winners: DataFrame) -> DataFrame:
    """The panel of stored winners, row by row."""
    wide = winners.select(
        provider_id("id").alias("id"), "type", cohort("type").alias("group"), "login_dept",
        *[F.col("rows")[m]["values"].alias(m) for m in catalog.INPUT_MEASURES],
    )
    months = panel_ops.months_in_rows(wide, catalog.INPUT_MEASURES)
    return panel_ops.public_panel(panel_ops.derive_measures(months.where(F.col("sch_days").isNotNull())))


def _bucket(provider: str, buckets: int) -> Column:
    # The hash that `repartition` uses too, so that a task holds one bucket.
    return F.pmod(F.hash(F.col(provider).cast("long")), F.lit(buckets)).cast("int")


def _write_buckets(df: DataFrame, base: str, name: str, buckets: int) -> dict[int, str]:
    """Write `df` split by bucket below a new folder; returns the folder of each bucket that has rows."""
    path = storage.new_version(f"{base}/{name}")
    keyed = df.withColumn("bucket", _bucket("id", buckets))
    keyed.write.partitionBy("bucket").parquet(path, compression="zstd")
    held = df.sparkSession.read.schema(keyed.schema).parquet(path).select("bucket").distinct().collect()
    return {row.bucket: f"{path}/bucket={row.bucket}" for row in held}


def _read_buckets(spark: SparkSession, schema: StructType, folders: Iterable[str]) -> DataFrame:
    folders = list(folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def bucket_folders(spark: SparkSession, base: str) -> tuple[int | None, dict[str, dict[int, str]]]:
    """The number of buckets (None before the first batch), and for winners and panel the folder of each filled one."""
    index = read_table(spark, base, INDEX)
    folders: dict[str, dict[int, str]] = {WINNERS: {}, PANEL: {}}
    buckets = None
    for row in index.collect() if index is not None else []:  # at most two rows a bucket
        buckets = row.buckets
        folders[row.name][row.bucket] = row.folder
    return buckets, folders


def _winner_schema(spark: SparkSession) -> StructType:
    return _winners(_candidates(spark.createDataFrame([], WINNER_SCHEMA)), 1).schema


def read_panel(spark: SparkSession, base: str) -> DataFrame:
    """The stored panel; without rows before the first batch."""
    _, folders = bucket_folders(spark, base)
    schema = _build(spark.createDataFrame([], _winner_schema(spark))).schema
    return _read_buckets(spark, schema, folders[PANEL].values())


def _merged(old: DataFrame, batch: DataFrame, providers: int, buckets: int) -> DataFrame:
    """Stored winners with those of a batch of so many providers."""
    new = _candidates(batch)
    if providers > FEW_PROVIDERS:
        changed, others = old, None
    else:
        ids = F.broadcast(batch.select(F.col("de_id").alias("id")).distinct())
        changed, others = (join_on_keys(old, ids, ["id"], how) for how in ("left_semi", "left_anti"))
    stored = changed.select(*KEYS, F.explode("rows").alias("measure", "row"))
    won = _winners(stored.unionByName(new), buckets)
    return won if others is None else others.unionByName(won)


def merge_batch(spark: SparkSession, base: str, batch: DataFrame, buckets: int | None = None) -> DataFrame:
    """Merge one batch of raw extract rows (with `sheet` and `sheet_ord`)
    into the stored winners and panel; returns the new panel.

    `buckets` counts for a new panel; an existing one keeps its number. A
    bucket is the work of one task, so the default is the session's number of
    shuffle partitions, and 64 at least."""
    stored, folders = bucket_folders(spark, base)
    buckets = stored or buckets or max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    batch = batch.select("sheet", "sheet_ord", *RAW_FIELDS)
    schema = _winner_schema(spark)
    touched: dict[int, int] = {}
    if stored:
        ids = batch.select("de_id").distinct().groupBy(_bucket("de_id", buckets).alias("bucket")).agg(F.count(F.lit(1)).alias("ids"))
        touched = {row.bucket: row.ids for row in ids.collect()}
    old = [folders[WINNERS][b] for b in touched if b in folders[WINNERS]]
    if old:
        winners = _merged(_read_buckets(spark, schema, old), batch, sum(touched.values()), buckets)
    else:
        winners = _winners(_candidates(batch), buckets)

    new = {WINNERS: _write_buckets(winners, base, WINNERS, buckets)}
    if not new[WINNERS]:
        return read_panel(spark, base)
    new[PANEL] = _write_buckets(_build(_read_buckets(spark, schema, new[WINNERS].values())), base, PANEL, buckets)

    rows = []
    for name in (WINNERS, PANEL):
        kept = {b: folder for b, folder in folders[name].items() if b not in touched}
        rows += [(buckets, name, b, folder) for b, folder in (kept | new[name]).items()]
    write_table(spark.createDataFrame(rows, "buckets int, name string, bucket int, folder string").coalesce(1), base, INDEX)
    return read_panel(spark, base)


def upsert_deliveries(spark: SparkSession, base: str, batches: list[DataFrame]) -> DataFrame:
    """Merge batches of raw extract rows in order; returns the stored panel."""
    panel = None
    for batch in batches:
        panel = merge_batch(spark, base, batch)
    if panel is None:
        raise ValueError("no deliveries given")
    return panel


def sheet_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sheets as one append-only stream with the declared schema."""
    parts = []
    for ordinal, name in enumerate(catalog.SHEETS):
        # A sheet is one file, or a folder that is watched for new ones. A
        # stream reads a single file only if a pattern names it, so the last
        # letter is written as one; the pattern matches nothing else.
        path = ex.table_path(data_dir, ex.SHEET_TABLES[name])
        stream = spark.readStream.schema(ex.SHEET_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]")
        parts.append(stream.select(F.lit(name).alias("sheet"), F.lit(ordinal).alias("sheet_ord"), *RAW_FIELDS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_stream(
    spark: SparkSession,
    data_dir: str,
    base: str,
    publish: Callable[[SparkSession, str, DataFrame], None] | None = None,
) -> None:
    """Process every row available now: each micro-batch is merged into the
    panel under `base`, then `publish` (if given) derives its tables from
    the new panel. The checkpoint below `base` lets a rerun resume."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        panel = merge_batch(spark, base, batch)
        if publish is not None:
            publish(spark, base, panel)

    query = (
        sheet_streams(spark, data_dir)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def delivery_counts_stream(spark: SparkSession, data_dir: str, base: str) -> None:
    """Count arriving rows per (sheet, delivery day, row_no) with a
    checkpointed streaming aggregation; each micro-batch's updated counts
    replace their keys in the stored count table (an idempotent upsert)."""
    from panelstats.functions.labels import metric_key
    from panelstats.operators.quality import known_metric

    rows = sheet_streams(spark, data_dir).select(
        "sheet",
        # The UTC calendar day of the delivery instant.
        F.date_from_unix_date(F.floor(F.unix_micros("delivered_at") / 86_400_000_000).cast("int")).alias("delivery_day"),
        "row_no",
        (~known_metric("sheet", metric_key("metric"))).cast("long").alias("unknown"),
    )
    counts = rows.groupBy("sheet", "delivery_day", "row_no").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("unknown").alias("unknown_metric_rows")
    )
    keys = ["sheet", "delivery_day", "row_no"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        old = read_table(spark, base, "delivery_counts")
        merged = batch if old is None else old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        write_table(merged, base, "delivery_counts")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{base}/_checkpoint_counts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def monthly_totals(panel: DataFrame) -> DataFrame:
    """Per month: distinct providers and the sums of hours and messages."""
    from panelstats.functions.arith import total

    measures = ["sch_hrs", "sys_hrs", "sys_aft_hrs", "sys_ib_hrs", "msg_all", "msg_all_inc"]
    return panel.groupBy("month").agg(
        F.count_distinct("id").alias("prov_n"), *[total(m).alias(m) for m in measures]
    )


def provider_totals(panel: DataFrame) -> DataFrame:
    """Per id: yearly in-basket hours, scheduled days and the weekly rate."""
    from panelstats.functions.arith import total
    from panelstats.operators.providers import weekly_rate

    sums = panel.groupBy("id").agg(
        total("sys_ib_hrs").alias("total_sys_ib_hrs"), total("sch_days").alias("total_sch_days")
    )
    return sums.withColumn("rate", weekly_rate("total_sys_ib_hrs", "total_sch_days"))


def publisher(name: str, derive: Callable[[DataFrame], DataFrame]):
    """A publish step that stores `derive(panel)` as a new version of `name`."""

    def publish(spark: SparkSession, base: str, panel: DataFrame) -> None:
        write_table(derive(panel), base, name)

    return publish
