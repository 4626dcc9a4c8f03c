"""Reading delivered workbooks: header matching, cell kinds, source order
and the cast to the declared sheet schema."""

import datetime
import io
import os
import tempfile
import zipfile

from panelstats.sources.workbooks import column_index, scan_workbook_folder, workbook_records


def _book(sheet_xml: str, shared: list[str]) -> bytes:
    buf = io.BytesIO()
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
            '<sheet name="Notes" sheetId="1" r:id="rId1"/>'
            '<sheet name="Time" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="x" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        items = "".join(f"<si><r><t>{s[:2]}</t></r><r><t>{s[2:]}</t></r></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{items}</sst>')
    return buf.getvalue()


def test_parser_matches_headers_and_reads_cell_kinds():
    # A made-up two-row sheet: columns out of order, an extra column, a
    # header with a trailing blank, a shared rich-text string, a blank cell.
    sheet = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>metric </t></is></c>'
        '<c r="B1" t="inlineStr"><is><t>extra</t></is></c>'
        '<c r="C1" t="inlineStr"><is><t>de_id</t></is></c>'
        '<c r="AA1" t="inlineStr"><is><t>m24_07</t></is></c></row>'
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3"><v>9</v></c>'
        '<c r="C3"><v>42</v></c><c r="AA3"><v>1.5</v></c></row>'
        '<row r="4"><c r="C4"><v>43</v></c><c r="AA4" t="e"><v>#N/A</v></c></row>'
    )
    frames = list(workbook_records("f.xlsx", _book(sheet, ["Count of X"]), ("Time",), ["de_id", "metric", "m24_07", "grouper"]))
    rows = [r for f in frames for r in f.itertuples(index=False)]
    assert [(r.sheet, r.sheet_index, r.sheet_row) for r in rows] == [("Time", 1, 3), ("Time", 1, 4)]
    assert [(r.de_id, r.metric, r.m24_07, r.grouper) for r in rows] == [
        ("42", "Count of X", "1.5", None),
        ("43", None, None, None),
    ]


def test_column_index():
    assert [column_index(r) for r in ("A1", "Z9", "AA10", "AZ1", "BA2")] == [0, 25, 26, 51, 52]


def _sheet(rows: list[list]) -> str:
    out = []
    for n, values in enumerate(rows, start=1):
        cells = []
        for i, v in enumerate(values):
            ref = f"{chr(ord('A') + i)}{n}"
            if v is None:
                continue
            if isinstance(v, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append(f'<row r="{n}">{"".join(cells)}</row>')
    return "".join(out)


def test_scan_casts_to_sheet_schema_in_source_order(spark):
    # Two made-up deliveries of two rows each; the second holds a cell that
    # is not a number, which becomes null rather than failing the read.
    header = ["row_no", "de_id", "grouper", "login_dept", "metric", "m24_07", "delivered_at"]
    first = [header, [1, 7, "RESIDENT + FELLOW", 12, "Count of Appointments", 3, "2025-01-02 08:00:00"],
             [2, 7, "RESIDENT + FELLOW", 12, "Count of Scheduled Days", 2.5, "2025-01-02 08:00:00"]]
    second = [header, [3, 8, None, None, "Count of Appointments", "n/a", "2025-02-03 09:30:00"],
              [4, 8, None, 5, "Count of Scheduled Days", 0, 45691.3958333333]]
    folder = tempfile.mkdtemp(prefix="workbooks-")
    for name, rows in (("a.xlsx", first), ("b.xlsx", second)):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(_book(_sheet(rows), []))
    got = scan_workbook_folder(spark, folder).collect()
    assert [(os.path.basename(r.source_file), r.sheet_row) for r in got] == [
        ("a.xlsx", 2), ("a.xlsx", 3), ("b.xlsx", 2), ("b.xlsx", 3)
    ]
    assert [r.row_no for r in got] == [1, 2, 3, 4]
    assert [r.m24_07 for r in got] == [3.0, 2.5, None, 0.0]
    assert [r.login_dept for r in got] == [12, 12, None, 5]
    assert got[0].delivered_at == datetime.datetime(2025, 1, 2, 8, 0)
    # A date serial (as spreadsheets store dates) reads as the same wall time.
    assert got[3].delivered_at == datetime.datetime(2025, 2, 3, 9, 30)
    assert {r.sheet for r in got} == {"Time"}
    assert got[2].m25_06 is None
