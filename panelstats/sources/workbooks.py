"""Reading a folder of delivered spreadsheet workbooks (.xlsx).

Deliveries may arrive as workbooks, each holding a "Messages" and a "Time"
sheet whose first row names the columns. Spark lists the folder with the
`binaryFile` source, so the files are spread over tasks and a folder of
many workbooks is read in parallel; each task unpacks its workbooks (a zip
of XML parts) with the standard library and streams the rows of every
sheet out in Arrow batches. Cell text is returned as delivered and cast to
the declared sheet schema on the JVM side, so a drifted cell fails the
cast the same way in every file.

Source order is kept: the file path, the sheet's position in its workbook
and the row's position in its sheet.
"""

from __future__ import annotations

import datetime
import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from panelstats import catalog
from panelstats.sources import extract as ex

# Namespaces of the spreadsheet and relationship parts of an .xlsx file.
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Rows handed to Arrow at a time, so a large sheet never sits in memory as
# one pandas frame.
BATCH_ROWS = 20_000

SOURCE_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_row", T.LongType()),
]

_CELL_REF = re.compile(r"([A-Z]+)")


def _tag(name: str) -> str:
    return f"{{{MAIN_NS}}}{name}"


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as 'C7' or 'AB12'."""
    letters = _CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(element: ElementTree.Element | None) -> str:
    """All text below an element (rich-text runs are joined)."""
    if element is None:
        return ""
    return "".join(t.text or "" for t in element.iter(_tag("t")))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    try:
        data = book.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ElementTree.fromstring(data)
    return [_text(si) for si in root.iter(_tag("si"))]


def sheet_parts(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    out = []
    for sheet in workbook.iter(_tag("sheet")):
        target = targets[sheet.get(f"{{{DOC_REL_NS}}}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
        out.append((sheet.get("name"), path))
    return out


def _cell_value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return _text(cell.find(_tag("is")))
    value = cell.find(_tag("v"))
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "true" if value.text == "1" else "false"
    if kind == "e":
        return None
    return value.text


def sheet_rows(book: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for each non-empty row, streamed."""
    with book.open(part) as stream:
        for _, element in ElementTree.iterparse(stream, events=("end",)):
            if element.tag != _tag("row"):
                continue
            cells = {}
            for position, cell in enumerate(element.iter(_tag("c"))):
                ref = cell.get("r")
                value = _cell_value(cell, shared)
                if value is not None:
                    cells[column_index(ref) if ref else position] = value
            yield int(element.get("r")), cells
            element.clear()


def workbook_records(
    path: str, content: bytes, sheets: tuple[str, ...], columns: list[str]
) -> Iterator[pd.DataFrame]:
    """Rows of the named sheets of one workbook as text columns, in batches.

    The first row of a sheet is its header; columns are matched by header
    name (surrounding blanks ignored), so column order may differ between
    files and columns not asked for are skipped."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(book)
    for sheet_index, (name, part) in enumerate(sheet_parts(book)):
        if name not in sheets:
            continue
        header: dict[int, str] | None = None
        batch: list[list] = []
        for row_number, cells in sheet_rows(book, part, shared):
            if header is None:
                wanted = {c.strip(): i for i, c in cells.items()} if cells else {}
                header = {wanted[c]: c for c in columns if c in wanted}
                continue
            if not cells:
                continue
            record = {col: cells.get(i) for i, col in header.items()}
            batch.append([path, sheet_index, name, row_number] + [record.get(c) for c in columns])
            if len(batch) >= BATCH_ROWS:
                yield pd.DataFrame(batch, columns=[f.name for f in SOURCE_FIELDS] + columns)
                batch = []
        if batch:
            yield pd.DataFrame(batch, columns=[f.name for f in SOURCE_FIELDS] + columns)


def read_workbook_cells(
    spark: SparkSession,
    folder: str,
    sheets: tuple[str, ...] = catalog.SHEETS,
    columns: list[str] | None = None,
) -> DataFrame:
    """Every row of the named sheets of every .xlsx file below `folder`, as
    text, with its file, sheet position and row number."""
    columns = [f.name for f in ex.SHEET_SCHEMA.fields] if columns is None else columns
    schema = T.StructType(SOURCE_FIELDS + [T.StructField(c, T.StringType()) for c in columns])
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for path, content in zip(frame["path"], frame["content"]):
                for out in workbook_records(path, bytes(content), sheets, columns):
                    yield out

    return files.mapInPandas(parse, schema)


# Spreadsheet dates are day counts from this day (serial 25569 is 1970-01-01).
EPOCH_SERIAL = 25569
MILLIS_PER_DAY = 86_400_000


def typed_cell(name: str, data_type: T.DataType, zone: str) -> Column:
    """Cell text cast to its declared type. A timestamp may arrive as text
    or as a spreadsheet date serial (days since 1899-12-30, the fraction
    being the time of day); a serial is read as wall-clock time in `zone`,
    as the text form is."""
    text = F.col(name)
    if not isinstance(data_type, T.TimestampType):
        return text.try_cast(data_type)
    serial = text.try_cast("double")
    millis = F.round((serial - F.lit(EPOCH_SERIAL)) * F.lit(MILLIS_PER_DAY)).cast("long")
    from_serial = F.to_utc_timestamp(F.timestamp_millis(millis), zone)
    return F.when(serial.isNotNull(), from_serial).otherwise(text.try_cast(data_type))


def scan_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The raw extract of a folder of workbooks: the sheet columns cast to
    the declared schema, plus the source file, the sheet's position in its
    workbook and the row's position in its sheet, in source order.

    A text that does not parse as its declared type becomes null here;
    `extract_quality_report` and `quarantine_invalid_rows` then see it
    like any other blank cell."""
    cells = read_workbook_cells(spark, folder)
    zone = spark.conf.get("spark.sql.session.timeZone")
    typed = cells.select(
        "sheet",
        *[typed_cell(f.name, f.dataType, zone).alias(f.name) for f in ex.SHEET_SCHEMA.fields],
        "source_file",
        "sheet_index",
        "sheet_row",
    )
    return typed.orderBy("source_file", "sheet_index", "sheet_row")


# Deliveries whose headers name their periods.

#: Columns beside the periods: header in the workbook and name in the extract.
USAGE_HEADERS = {"DE_ID": "de_id", "Grouper": "grouper", "Login Dept": "login_dept", "Metric": "metric", "Delivered At": "delivered_at"}

MONTH_NAMES = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Days between the first days of the 1900 and the 1904 date system.
DAYS_TO_1904 = 1462

USAGE_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()), ("sheet", pa.string()), ("sheet_ord", pa.int32()), ("row_no", pa.int64()),
        *[(name, pa.string()) for name in USAGE_HEADERS.values()],
        ("late_epoch", pa.bool_()), ("months", pa.list_(pa.date32())), ("cells", pa.list_(pa.string())),
    ]
)


def header_month(header: str) -> datetime.date | None:
    """The month that a period's header names ('24-07' or '24-Jul', in 20yy), or None for any other header."""
    year, _, month = header.strip().partition("-")
    if not re.fullmatch("[0-9]{2}", year):
        return None
    if month.lower() in MONTH_NAMES:
        return datetime.date(2000 + int(year), MONTH_NAMES.index(month.lower()) + 1, 1)
    return datetime.date(2000 + int(year), int(month), 1) if re.fullmatch("0[1-9]|1[0-2]", month) else None


def usage_records(file_name: str, content: bytes) -> Iterator[dict]:
    """The rows of a workbook's usage sheets as text, with the months of its headers beside the cells."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(book)
    properties = ElementTree.fromstring(book.read("xl/workbook.xml")).find(_tag("workbookPr"))
    late = properties is not None and properties.get("date1904") in ("1", "true")
    for name, part in sheet_parts(book):
        if name not in catalog.SHEETS:
            continue
        rows = sheet_rows(book, part, shared)
        _, header = next(rows, (0, {}))
        columns = {i: USAGE_HEADERS[text.strip()] for i, text in header.items() if text.strip() in USAGE_HEADERS}
        months = {i: month for i, text in header.items() if (month := header_month(text))}
        origin = {"file_name": file_name, "sheet": name, "sheet_ord": catalog.SHEETS.index(name), "late_epoch": late, "months": list(months.values())}
        for row_no, cells in rows:
            if cells:
                yield {**origin, "row_no": row_no, "cells": [cells.get(i) for i in months], **{c: cells.get(i) for i, c in columns.items()}}


def scan_workbooks(files: DataFrame) -> DataFrame:
    """The raw extract of delivered workbooks, whatever periods they cover.

    `files` has one row per workbook, with file_name and the file itself as
    binary `content`. They are spread over tasks and parsed there. A row of the
    result is a row of a sheet: its place (sheet, sheet_ord, file_name, row_no),
    the extract's columns, and `periods`, an array of month and value in the order
    of the headers. Blank cells and texts that aren't numbers have null values.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name"), batch.column("content")):
                records = usage_records(name.as_py(), content.as_py())
                while rows := list(itertools.islice(records, BATCH_ROWS)):
                    yield pa.RecordBatch.from_pylist(rows, USAGE_SCHEMA)

    spread = files.where("content is not null").select("file_name", "content").repartition("file_name")
    parsed = spread.mapInArrow(parse, from_arrow_schema(USAGE_SCHEMA))
    day = F.col("delivered_at").try_cast("double") + F.when(F.col("late_epoch"), DAYS_TO_1904).otherwise(0)
    periods = F.transform(
        F.arrays_zip("months", "cells"), lambda p: F.struct(p["months"].alias("month"), p["cells"].try_cast("double").alias("value"))
    )
    return parsed.select(
        "sheet", "sheet_ord", "file_name", "row_no",
        *[F.coalesce(F.col(c).try_cast(kind), F.col(c).try_cast("double").cast(kind)).alias(c) for c, kind in (("de_id", "long"), ("login_dept", "int"))],
        "grouper", "metric",
        F.timestamp_millis(F.round((day - EPOCH_SERIAL) * MILLIS_PER_DAY).cast("long")).alias("delivered_at"),
        periods.alias("periods"),
    )
