"""The fit with constants per provider and month, against a dense solution."""

import datetime
import random

import numpy as np
import pytest

from panelstats.operators.fixed_effects import fit_with_constants

SCHEMA = "id string, month date, x double, z double, y double"


def _dense(rows: list) -> list:
    """Estimate and standard error of x and z by a column for each constant."""
    ids, months = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    model = np.array([[r[2], r[3], *(r[0] == i for i in ids), *(r[1] == m for m in months)] for r in rows], float)
    y = np.array([r[4] for r in rows])
    rank = np.linalg.matrix_rank(model)
    fitted, *_ = np.linalg.lstsq(model, y, rcond=None)
    variance = ((y - model @ fitted) ** 2).sum() / (len(rows) - rank) if len(rows) > rank else None
    spread = np.linalg.pinv(model.T @ model)
    out = []
    for k in range(2):
        if np.linalg.matrix_rank(np.delete(model, k, 1)) == rank:
            out.append((None, None))
        else:
            out.append((fitted[k], None if variance is None else np.sqrt(variance * spread[k, k])))
    return out


def _rows(seed: int, parts: int = 1, twice: bool = False) -> list:
    choose, rows = random.Random(seed), []
    for i in range(30):
        for m in range(1, 7):
            if choose.random() < 0.6 and m % parts == i % parts:  # parts share neither providers nor months
                for _ in range(1 + twice * choose.randrange(2)):
                    x, z = choose.uniform(0, 40), choose.uniform(50, 160)
                    rows.append((f"p{i}", datetime.date(2024, m, 1), x, z, 3 + 0.4 * x - 0.1 * z + i + m + choose.gauss(0, 2)))
    return rows


def _constant_z(rows):
    return [(i, m, x, 5.0 * int(i[1:]), y) for i, m, x, _, y in rows]


def _same_x_z(rows):
    return [(i, m, x, 2 * x + 7, y) for i, m, x, _, y in rows]


@pytest.mark.parametrize(
    "rows",
    [_rows(1), _rows(2, parts=2), _rows(3, twice=True), _constant_z(_rows(4)), _same_x_z(_rows(5)), _rows(6)[:3], _rows(7)[:1]],
    ids=["plain", "two parts", "repeated months", "constant per provider", "collinear", "three rows", "one row"],
)
def test_equals_dense_solution(spark, rows):
    found = fit_with_constants(spark.createDataFrame(rows, SCHEMA), "y", ["x", "z"], "id", "month").collect()
    assert [(row.term, row.n, row.units) for row in found] == [(t, len(rows), len({r[0] for r in rows})) for t in "xz"]
    for row, (estimate, error) in zip(found, _dense(rows)):
        assert (row.estimate, row.std_error) == (
            None if estimate is None else pytest.approx(estimate, rel=1e-6),
            None if error is None else pytest.approx(error, rel=1e-6),
        )


def test_shifts_of_a_provider_or_month_change_nothing(spark):
    rows = _rows(8)
    shifted = [(i, m, x, z, y + 500 * (i == "p3") + 70 * (m.month == 2)) for i, m, x, z, y in rows] + [("alone", rows[0][1], 9.0, 9.0, 1e3)]
    first, second = (fit_with_constants(spark.createDataFrame(r, SCHEMA), "y", ["x", "z"], "id", "month").collect() for r in (rows, shifted))
    assert [row.estimate for row in second] == pytest.approx([row.estimate for row in first])
    assert [row.std_error for row in second] == pytest.approx([row.std_error for row in first])


def test_no_rows(spark):
    found = fit_with_constants(spark.createDataFrame([], SCHEMA), "y", ["x"], "id", "month").collect()
    assert [tuple(row) for row in found] == [("x", None, None, 0, 0)]
