"""Operators on small hand-built rows, checked against worked examples
and brute-force computations."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelstats.functions.arith import null_nan
from panelstats.functions.labels import metric_key, recode_role
from panelstats.operators import effort, inference, ordering, summary
from panelstats.operators.inequality import gini


def rows(spark, schema, data):
    return spark.createDataFrame(data, schema)


def test_metric_key_cleaning(spark):
    # Made-up labels carrying the spelling and spacing faults of deliveries.
    labels = [
        "Count of Result Messages Recieved",
        "Count of Result Messages Received ",
        "COUNT OF RESULT MESSAGES RECIEVED",
        "Count of  Minutes Active Outside Scheduled Time (30 Min Buffer)",
        "Recieved Recieved",
        None,
    ]
    df = rows(spark, "metric string", [(x,) for x in labels])
    got = [r[0] for r in df.select(metric_key("metric")).collect()]
    assert got == [
        "count_of_result_messages_received",
        "count_of_result_messages_received",
        "count_of_result_messages_recieved",
        "count_of_minutes_active_outside_scheduled_time_30_min_buffer",
        "received_recieved",
        None,
    ]


def test_role_recode_passes_unknown_roles(spark):
    df = rows(spark, "g string", [("RESIDENT + FELLOW",), ("Nurse Practitioner",), (None,), ("OTHER",)])
    got = [r[0] for r in df.select(recode_role("g")).collect()]
    assert got == ["Resident/Fellow", "Nurse Practitioner", None, "OTHER"]


def test_positions_are_exact_with_a_hot_value(spark):
    # Many ties on one value and several groups: positions must be 1..n
    # per group in (value, key) order.
    random.seed(7)
    data = [(g, i, 5.0 if i % 3 == 0 else random.random() * 10) for g in ("a", "b") for i in range(3000)]
    df = rows(spark, "g string, k int, v double", data)
    got = ordering.positions(df, [F.col("v"), F.col("k")], ["g"], value="v", slices=16).toPandas()
    for g in ("a", "b"):
        part = sorted([(v, k) for gg, k, v in data if gg == g])
        expect_pos = {k: i + 1 for i, (v, k) in enumerate(part)}
        cums = np.cumsum([v for v, _ in part])
        expect_cum = {k: cums[i] for i, (v, k) in enumerate(part)}
        sub = got[got.g == g]
        assert all(sub.group_n == len(part))
        assert all(sub.pos == sub.k.map(expect_pos))
        assert np.allclose(sub.cum, sub.k.map(expect_cum))


def test_exact_quantiles_match_numpy(spark):
    random.seed(3)
    vals = [random.random() * 100 for _ in range(1001)] + [None] * 5
    df = rows(spark, "v double", [(v,) for v in vals])
    got = ordering.exact_quantiles(df, "v", [0.25, 0.5, 0.9], names=["q1", "med", "p90"]).first()
    clean = [v for v in vals if v is not None]
    assert got["n"] == len(clean)
    for name, q in (("q1", 0.25), ("med", 0.5), ("p90", 0.9)):
        assert math.isclose(got[name], float(np.quantile(clean, q)), rel_tol=1e-12)


def test_gini_brute_force(spark):
    xs = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = rows(spark, "id string, x double", [(str(i), x) for i, x in enumerate(xs)])
    got = gini(df, "x").first()
    mean_abs = sum(abs(a - b) for a in xs for b in xs) / (2 * len(xs) ** 2 * (sum(xs) / len(xs)))
    assert math.isclose(got["gini"], mean_abs, rel_tol=1e-12)


def test_equal_buckets_sizes(spark):
    df = rows(spark, "id string, fte double", [(f"p{i:02d}", i / 10) for i in range(10)] + [("z", None)])
    got = effort.effort_quartile(df).toPandas()
    assert sorted(got.groupby("fte_4tile").size().tolist(), reverse=True) == [3, 3, 2, 2]
    assert got.sort_values("fte").fte_4tile.tolist() == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_line_fit_example(spark):
    df = rows(spark, "x double, y double", [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0), (None, 1.0)])
    got = inference.line_fit(df, "x", "y").first()
    assert got["n"] == 5
    assert math.isclose(got["slope"], 0.6, rel_tol=1e-12)
    assert math.isclose(got["intercept"], 2.2, rel_tol=1e-12)
    assert math.isclose(got["r2"], 0.6, rel_tol=1e-12)


def test_fit_band_matches_formula(spark):
    pts = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)]
    df = rows(spark, "x double, y double", pts)
    band = inference.fit_band(inference.line_fit(df, "x", "y"), points=5).orderBy("k").toPandas()
    # s^2 = RSS/(n-2) with fit 2.2 + 0.6x; t(0.975, 3) = 3.182446305.
    rss = sum((y - (2.2 + 0.6 * x)) ** 2 for x, y in pts)
    s = math.sqrt(rss / 3)
    for _, r in band.iterrows():
        se = s * math.sqrt(1 / 5 + (r.x - 3.0) ** 2 / 10.0)
        assert math.isclose(r.se, se, rel_tol=1e-9)
        assert math.isclose(r.upper - r.fit, 3.182446305 * se, rel_tol=1e-6)


def test_welch_example(spark):
    data = [("A", float(v)) for v in range(1, 6)] + [("B", float(v)) for v in (2, 4, 6, 8, 10)]
    df = rows(spark, "g string, v double", data)
    got = inference.welch_by(df, "v", "g", "A", "B").first()
    assert math.isclose(got["t"], -1.897367, abs_tol=1e-6)
    assert math.isclose(got["dof"], 5.882353, abs_tol=1e-6)
    assert math.isclose(got["p"], 0.107531, abs_tol=1e-6)


def test_rank_sum_example(spark):
    data = [("A", float(v)) for v in range(1, 6)] + [("B", float(v)) for v in (2, 4, 6, 8, 10)]
    df = rows(spark, "g string, v double", data)
    got = inference.rank_sum(df, "v", "g", "A", "B").first()
    assert got["u"] == 5.0
    assert math.isclose(got["z"], -1.471196, abs_tol=1e-6)
    assert math.isclose(got["p"], 0.141238, abs_tol=1e-6)


def test_correlations_brute_force(spark):
    random.seed(11)
    data = [(random.random(), random.random() * 3, 1.0) for _ in range(50)] + [(None, 1.0, 1.0)]
    df = rows(spark, "a double, b double, c double", data)
    got = inference.correlations(df, ["a", "b", "c"]).toPandas().set_index(["var1", "var2"])
    kept = np.array([d for d in data if None not in d])
    r = np.corrcoef(kept[:, 0], kept[:, 1])[0, 1]
    assert math.isclose(got.loc[("a", "b"), "r"], r, rel_tol=1e-9)
    assert got.loc[("a", "a"), "r"] == pytest.approx(1.0)
    assert math.isnan(got.loc[("c", "c"), "r"]) or got.loc[("c", "c"), "r"] is None
    assert set(got.n) == {50}


def test_quartiles_of_many_values(spark):
    """Enough values for the sketch to leave most of them unordered, with ties, a skewed tail, nulls and a small group."""
    rng = np.random.default_rng(5)
    n = 30_000
    frame = pd.DataFrame({"type": np.where(np.arange(n) < 300, "few", "many"), "tail": rng.lognormal(0, 3, n), "tied": rng.integers(0, 4, n) * 1.0})
    frame.loc[::7, "tail"] = None
    df = spark.createDataFrame(frame).withColumn("tail", null_nan("tail")).repartition(5)
    got = summary.describe(df, ["tail", "tied"], ["type"]).toPandas()
    assert len(got) == 4
    for row in got.itertuples():
        values = frame.loc[frame.type == row.type, row.metric].dropna()
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        assert row.n == len(values)
        assert np.allclose([row.median, row.iqr], [median, q3 - q1], rtol=1e-12)
