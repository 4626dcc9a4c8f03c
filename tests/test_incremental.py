"""The incremental panel: replays, batch splits and arrival order must not
change the result, and it must equal a one-shot build under the
latest-delivery rule."""

import os

from pyspark.sql import functions as F

from helpers import same_frames
from panelstats import catalog
from panelstats.operators import panel as panel_ops
from panelstats.plans import jobs
from panelstats.sources import extract as ex
from panelstats.sources import storage
from panelstats.streaming import incremental

KEYS = ["id", "type", "login_dept", "month"]


def one_shot(extract):
    return panel_ops.public_panel(panel_ops.build_panel(extract, panel_ops.LATEST_DELIVERED))


def test_merge_is_order_and_replay_independent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = ex.read_extract(spark, data_dir)
    # Three batches cut by row number, merged out of order with a replay.
    a = rows.where(F.col("row_no") % 3 == 0)
    b = rows.where(F.col("row_no") % 3 == 1)
    c = rows.where(F.col("row_no") % 3 == 2)
    base1 = storage.run_folder(spark, "test_merge_a")
    got1 = incremental.upsert_deliveries(spark, base1, [c, a, b, a]).toPandas()
    base2 = storage.run_folder(spark, "test_merge_b")
    got2 = incremental.upsert_deliveries(spark, base2, [rows]).toPandas()
    want = one_shot(rows).toPandas()
    assert same_frames(got1, want, KEYS) == []
    assert same_frames(got2, want, KEYS) == []


def test_stream_restart_gives_same_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    base = storage.run_folder(spark, "test_stream")
    incremental.run_stream(spark, data_dir, base)
    first = incremental.read_panel(spark, base).toPandas()
    # A restart with the same checkpoint finds nothing new to do.
    incremental.run_stream(spark, data_dir, base)
    second = incremental.read_panel(spark, base).toPandas()
    want = one_shot(ex.read_extract(spark, data_dir)).toPandas()
    assert same_frames(first, want, KEYS) == []
    assert same_frames(second, want, KEYS) == []


def test_panel_upsert_job(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = jobs.panel_upsert(spark, data_dir).toPandas()
    want = one_shot(ex.read_extract(spark, data_dir)).toPandas()
    assert list(got.columns) == list(catalog.PANEL_COLUMNS)
    assert same_frames(got, want, KEYS) == []


def test_delivery_counts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = jobs.streaming_delivery_counts(spark, data_dir).toPandas()
    raw = ex.read_extract(spark, data_dir).toPandas()
    day = raw.delivered_at.dt.tz_localize(None) if raw.delivered_at.dt.tz is not None else raw.delivered_at
    assert got.rows.sum() == len(raw)
    assert got.distinct_row_no.sum() == raw.groupby([raw.sheet, day.dt.date]).row_no.nunique().sum()


def test_small_batch_leaves_other_buckets_alone(spark, data_root):
    rows = ex.read_extract(spark, os.path.join(data_root, "sf0.001"))
    base = storage.run_folder(spark, "test_buckets")
    one = rows.agg(F.min("de_id")).first()[0]
    incremental.merge_batch(spark, base, rows.where((F.col("de_id") != one) | (F.col("row_no") % 2 == 0)), buckets=8)
    _, before = incremental.bucket_folders(spark, base)
    late = rows.where(F.col("de_id") == one)
    got = incremental.merge_batch(spark, base, late).toPandas()
    count, after = incremental.bucket_folders(spark, base)
    assert count == 8
    for name in (incremental.WINNERS, incremental.PANEL):
        assert len(before[name]) > 4
        assert sum(after[name][b] != folder for b, folder in before[name].items()) == 1
    assert same_frames(got, one_shot(rows).toPandas(), KEYS) == []


def test_batch_without_rows(spark):
    base = storage.run_folder(spark, "test_no_rows")
    none = spark.createDataFrame([], incremental.WINNER_SCHEMA)
    assert incremental.merge_batch(spark, base, none).columns == list(catalog.PANEL_COLUMNS)
    assert incremental.read_panel(spark, base).count() == 0


def test_panel_follows_from_winners_without_a_shuffle(spark, data_root):
    """Only the rows of a batch are shuffled, once; the panel needs no grouping of its own."""
    rows = ex.read_extract(spark, os.path.join(data_root, "sf0.001"))
    base = storage.run_folder(spark, "test_one_shuffle")
    incremental.merge_batch(spark, base, rows, buckets=8)
    _, folders = incremental.bucket_folders(spark, base)
    winners = spark.read.parquet(*folders[incremental.WINNERS].values())
    plan = incremental._build(winners)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan


def test_later_batch_with_many_or_few_providers(spark, data_root, monkeypatch):
    """Made-up ids: a provider without id is merged like any other, however many providers a batch has."""
    rows = ex.read_extract(spark, os.path.join(data_root, "sf0.001")).where("de_id % 4 = 0")
    one = rows.agg(F.min("de_id")).first()[0]
    rows = rows.withColumn("de_id", F.when(F.col("de_id") != one, F.col("de_id")))
    want = one_shot(rows).toPandas()
    for few in (0, 1000):
        monkeypatch.setattr(incremental, "FEW_PROVIDERS", few)
        base = storage.run_folder(spark, "test_few")
        incremental.merge_batch(spark, base, rows.where("row_no % 2 = 0"), buckets=4)
        got = incremental.merge_batch(spark, base, rows.where("row_no % 2 = 1")).toPandas()
        assert same_frames(got, want, KEYS) == []
