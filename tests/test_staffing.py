"""Coverage and balance within departments, against plain Python."""

import datetime
import random
import statistics
from collections import defaultdict

import pytest

from panelstats.operators.staffing import cross_coverage_load, workload_rebalancing

SCHEMA = "id string, login_dept int, month date, sch_days double, sch_hrs double, sys_ib_hrs double"


def _month(n: int) -> datetime.date:
    return datetime.date(2024 + n // 12, n % 12 + 1, 1)


def _panel(seed: int) -> list:
    choose = random.Random(seed)
    rows = []
    for i in range(25):
        for n in range(6, 16):
            for _ in range(choose.choice([0, 0, 1, 1, 1, 2])):
                rows.append((
                    f"p{i}", choose.choice([1, 1, 1, 2, None]), _month(n), choose.choice([None, 0.0, 5.0, 9.0]),
                    choose.choice([None, 0.0, 40.0, 90.0]), choose.choice([None, 0.0, 3.5, 8.0, 12.25]),
                ))
    return rows


def _total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_coverage_equals_plain_python(spark):
    rows = _panel(1)
    groups = defaultdict(list)
    for row in rows:
        groups[row[:3]].append(row)
    hours = {key: _total(r[5] for r in found) for key, found in groups.items() if (_total(r[3] for r in found) or 0) > 0}
    expected = {}
    for (i, dept, month), ib in hours.items():
        own = [h for (j, d, _), h in hours.items() if (j, d) == (i, dept) and h is not None]
        usual = statistics.median(own) if own else None
        absent = 0
        for j in {j for j, d, _ in hours if d == dept}:
            months = [m for k, d, m in hours if (k, d) == (j, dept)]
            absent += month not in months and min(months) < month < max(months)
        present = sum((d, m) == (dept, month) for _, d, m in hours)
        expected[i, dept, month] = (ib, usual, ib / usual if usual and ib is not None else None, present, absent)
    found = cross_coverage_load(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(expected)
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == expected


def test_absent_only_between_present_months(spark):
    rows = [("a", 1, _month(n), 5.0, 40.0, 1.0) for n in (6, 8)] + [("b", 1, _month(n), 5.0, 40.0, 1.0) for n in range(5, 10)]
    found = {row.month: row.absent_providers for row in cross_coverage_load(spark.createDataFrame(rows, SCHEMA)).where("id = 'b'").collect()}
    assert found == {_month(n): int(n == 7) for n in range(5, 10)}


def test_rebalancing_equals_plain_python(spark):
    rows = [row for row in _panel(2)]
    own, all_of = defaultdict(lambda: [0.0, 0.0]), defaultdict(lambda: [0.0, 0.0])
    for i, dept, month, _, sch, ib in rows:
        if sch is not None and ib is not None:
            for sums in (own[i, dept, month], all_of[dept, month]):
                sums[0] += sch
                sums[1] += ib
    found = {tuple(row)[:3]: tuple(row)[3:] for row in workload_rebalancing(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == own.keys()
    for (i, dept, month), (sch, ib) in own.items():
        all_sch, all_ib = all_of[dept, month]
        even = all_ib * sch / all_sch if all_sch else None
        expected = (sch, ib, even, None if even is None else ib - even)
        assert found[i, dept, month] == tuple(None if v is None else pytest.approx(v, abs=1e-8) for v in expected)
