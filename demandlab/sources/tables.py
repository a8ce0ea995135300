"""Typed reads of the sales-report tables.

Every table is read with a declared schema so that a file with drifting types
fails loudly instead of silently changing the column types downstream, and so
that Parquet column pruning and filter pushdown apply from the first scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("item_desc", T.StringType()),
        T.StructField("pack_text", T.StringType()),
        T.StructField("n_case", T.DoubleType()),
        T.StructField("n_piece", T.DoubleType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("department", T.StringType()),
    ]
)

REPORT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("report_month", T.DateType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("uploaded_by", T.StringType()),
    ]
)

REPORT_CELLS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

REPORT_WORKBOOKS = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ITEM_ALIASES = T.StructType(
    [
        T.StructField("alias_desc", T.StringType()),
        T.StructField("item_desc", T.StringType()),
    ]
)

FORECAST_EXCLUSIONS = T.StructType(
    [
        T.StructField("item_desc", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("listed_on", T.DateType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "report_lines": REPORT_LINES,
    "report_files": REPORT_FILES,
    "report_cells": REPORT_CELLS,
    "report_workbooks": REPORT_WORKBOOKS,
    "item_aliases": ITEM_ALIASES,
    "forecast_exclusions": FORECAST_EXCLUSIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
