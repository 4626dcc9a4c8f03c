"""Reading the delivered wide usage sheets.

Each sheet is one table with one row per provider, role, department and
metric, and one double column per reporting period. Sheets are read with
a declared schema, so a file with drifted types fails loudly instead of
silently changing the panel.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats import catalog

SHEET_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("de_id", T.LongType()),
        T.StructField("grouper", T.StringType()),
        T.StructField("login_dept", T.IntegerType()),
        T.StructField("metric", T.StringType()),
    ]
    + [T.StructField(p, T.DoubleType()) for p in catalog.PERIODS]
    + [T.StructField("delivered_at", T.TimestampType())]
)

DEPARTMENT_SCHEMA = T.StructType(
    [
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

# Table names of the sheets inside a data folder, in source order.
SHEET_TABLES: dict[str, str] = {"Messages": "usage_messages", "Time": "usage_time"}
DEPARTMENTS_TABLE = "login_departments"

RAW_COLUMNS: tuple[str, ...] = ("sheet",) + tuple(f.name for f in SHEET_SCHEMA.fields)


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """One delivered sheet with the declared schema."""
    return spark.read.schema(SHEET_SCHEMA).parquet(path)


def read_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DEPARTMENT_SCHEMA).parquet(table_path(data_dir, DEPARTMENTS_TABLE))


def stack_sheets(sheets: dict[str, DataFrame]) -> DataFrame:
    """Stack sheets into the raw extract, keeping every row.

    Adds `sheet` (its name) and `sheet_ord` (its position in source order).
    Source order is (sheet_ord, row_no): all Messages rows, then all Time
    rows; equal row_no within a sheet marks exact repeats.
    """
    out = None
    for ordinal, name in enumerate(catalog.SHEETS):
        if name not in sheets:
            continue
        part = sheets[name].select(
            F.lit(name).alias("sheet"),
            *[F.col(f.name) for f in SHEET_SCHEMA.fields],
            F.lit(ordinal).alias("sheet_ord"),
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no sheets given")
    return out


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract of both sheets in `data_dir`, with `sheet_ord`."""
    return stack_sheets(
        {name: read_sheet(spark, table_path(data_dir, table)) for name, table in SHEET_TABLES.items()}
    )


def raw_extract(extract: DataFrame) -> DataFrame:
    """The public raw extract columns (drops the source-order helper)."""
    return extract.select(*RAW_COLUMNS)
