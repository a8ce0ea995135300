"""Publishing result tables to a catalog database or a JDBC database.

Each table is replaced whole, with its column types (dates stay dates); the
target and its credentials are parameters.  There is no atomicity across
tables, but a rerun replaces every table again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class CatalogTarget:
    """Tables ``<database>.<name>`` in the session catalog; the database is created at ``location`` if missing."""

    database: str
    location: str | None = None


@dataclass(frozen=True)
class JdbcTarget:
    """Tables in a JDBC database; ``properties`` carries the driver, the credentials and other options.

    ``numPartitions`` among them bounds the connections that write at once.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)


PUBLISHED = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def _write(df: DataFrame, name: str, target) -> int:
    """Replace one table and return the rows it holds then."""
    spark = df.sparkSession
    if isinstance(target, CatalogTarget):
        where = f" LOCATION '{target.location}'" if target.location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.database}`{where}")
        full = f"`{target.database}`.`{name}`"
        # With its folder named, a table replaces what a stopped run left there before registering it.
        folder = spark.catalog.getDatabase(target.database).locationUri.rstrip("/")
        df.write.mode("overwrite").option("path", f"{folder}/{name}").saveAsTable(full)
        return spark.table(full).count()
    if isinstance(target, JdbcTarget):
        props = dict(target.properties)
        df.write.mode("overwrite").option("truncate", "false").jdbc(target.url, name, properties=props)
        # The database counts; only the number comes back.
        counted = spark.read.format("jdbc").options(**props).option("url", target.url)
        return int(counted.option("query", f"SELECT COUNT(*) AS n FROM {name}").load().first()[0])
    raise TypeError(f"unknown publish target {target!r}")


def publish(spark: SparkSession, tables: dict[str, DataFrame], target) -> DataFrame:
    """Replace each named table at ``target``; returns ``(table_name, rows)`` counted from the target."""
    counts = [(name, _write(df, name, target)) for name, df in tables.items()]
    return spark.createDataFrame(counts, PUBLISHED)
