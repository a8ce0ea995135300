"""File sinks and sources: Parquet stages between jobs and CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect of written reports: RFC 4180 quoting, UTF-8, an unquoted empty field for null and a
# quoted empty field for the empty string.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": ""}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}


def write_stage(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the Parquet folder at ``path`` with ``df``, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet stage folder with a declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with ``df`` as CSV: a header row of column names, no index column.

    Doubles are written in their shortest round-trip form and decimals as plain
    text, so reading back with the declared schema restores the values exactly.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header row; with no schema the column types are inferred."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)
