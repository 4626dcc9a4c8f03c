"""Workbooks that name their own periods, and trends over years."""

import datetime

import pytest
from pyspark.sql import functions as F

from panelstats.operators import monthly, panel
from panelstats.sources.workbooks import header_month, scan_workbooks
from test_workbooks import _book, _sheet

FIXED = ["DE_ID", "Grouper", "Login Dept", "Metric"]
SCHEDULE = ["Count of Scheduled Days", "Scheduled Hours per Day"]


@pytest.mark.parametrize(
    "header, month",
    [("24-07", (2024, 7)), (" 31-Jan", (2031, 1)), ("23-dEC", (2023, 12)), ("24-13", None), ("24-7", None), ("Metric", None), ("24-", None), ("", None)],
)
def test_headers(header, month):
    assert header_month(header) == (month and datetime.date(*month, 1))


def _files(spark, books: dict[str, list[list]]):
    """Made-up workbooks with a Time sheet of these rows each."""
    rows = [(name, bytearray(_book(_sheet(sheet), []))) for name, sheet in books.items()]
    return spark.createDataFrame(rows, "file_name string, content binary")


def _trends(files) -> dict:
    rows = panel.pivot_months(scan_workbooks(files)).where(F.col("sch_days").isNotNull())
    return {(row.month.year, row.month.month): row for row in monthly.year_over_year(panel.derive_measures(rows)).collect()}


def test_months_come_from_headers_and_later_files_change_no_earlier_month(spark):
    first = [
        [*FIXED, "23-07", "23-Aug", "24-13", "Delivered At"],
        [1, "RESIDENT + FELLOW", 5, SCHEDULE[0], 10, None, 99, 45000.5],
        [1, "RESIDENT + FELLOW", 5, SCHEDULE[0], 20, 20, 99, 45000.5],  # the first row counts, its blank cell too
        [1, "RESIDENT + FELLOW", 5, SCHEDULE[1], 8, 8, 99, 45000.5],
    ]
    later = [
        [*FIXED, "24-07", "24-08", "Delivered At"],
        [1, "RESIDENT + FELLOW", 5, SCHEDULE[0], 5, 4, 45400],
        [1, "RESIDENT + FELLOW", 5, SCHEDULE[1], 8, 8, 45400],
        [2, None, None, SCHEDULE[0], 5, "n/a", 45400],
    ]
    alone = _trends(_files(spark, {"b.xlsx": first}))
    both = _trends(_files(spark, {"b.xlsx": first, "a.xlsx": later}))
    assert alone.keys() == {(2023, 7)} and both.keys() == {(2023, 7), (2024, 7), (2024, 8)}
    assert both[2023, 7] == alone[2023, 7]
    assert (both[2023, 7].providers, both[2023, 7].sch_hrs, both[2023, 7].sch_hrs_ratio) == (1, 80, None)
    july = both[2024, 7]
    assert (july.providers, july.providers_ratio, july.sch_hrs, july.sch_hrs_ratio, july.msg_all_ratio) == (2, 2, 40, 0.5, None)
    assert both[2024, 8].sch_hrs_ratio is None


def test_rows_keep_their_place_and_values(spark):
    sheet = [[*FIXED, "24-Feb", "Delivered At"], [7, "OTHER", 3, "X", 1.5, 45691.5], [8, "OTHER", "?", "X", None, None]]
    rows = sorted(scan_workbooks(_files(spark, {"f.xlsx": sheet})).collect(), key=lambda row: row.row_no)
    assert [(row.file_name, row.sheet, row.row_no, row.de_id, row.login_dept) for row in rows] == [("f.xlsx", "Time", 2, 7, 3), ("f.xlsx", "Time", 3, 8, None)]
    assert [row.periods[0].value for row in rows] == [1.5, None]
    assert rows[0].delivered_at is not None and rows[1].delivered_at is None
