"""Jobs that persist results: Parquet stages, CSV reports and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.operators import clean as C
from demandlab.operators import describe as D
from demandlab.operators import evaluate as E
from demandlab.operators import inventory as INV
from demandlab.operators import panel as P
from demandlab.plans import cleaning
from demandlab.plans.forecasting import fixed_ahead_forecast
from demandlab.plans.models import MODELS, backtest_models
from demandlab.plans.common import CALENDAR, inputs
from demandlab.plans.describing import PARETO_SQL
from demandlab.session import materialize, scratch_path
from demandlab.sources.files import read_csv, read_stage, write_csv, write_stage
from demandlab.sources.sinks import CatalogTarget, JdbcTarget, publish

CLEAN_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("item_desc", T.StringType()),
        T.StructField("n_case", T.DoubleType()),
        T.StructField("n_piece", T.DoubleType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("department", T.StringType()),
        T.StructField("pcs_per_case", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("sale_year", T.IntegerType()),
    ]
)

PARETO = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 2)),
        T.StructField("share", T.DoubleType()),
        T.StructField("cum_share_pct", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def stage_clean_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the clean lines to ``folder`` partitioned by sale year, replacing it, and read them back."""
    clean, _ = inputs(spark, data_dir).clean()
    write_stage(clean.withColumn("sale_year", F.year("sale_date")), folder, ("sale_year",))
    return read_stage(spark, folder, CLEAN_LINES)


def write_stage_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines persisted as a year-partitioned Parquet stage and read back unchanged."""
    return stage_clean_lines(spark, data_dir, scratch_path(spark, "clean-stage"))


WRITE_STAGE_PARQUET_SQL = (
    cleaning.CLEAN_REPORT_LINES_SQL.rsplit("SELECT", 1)[0]
    + """SELECT line_id, loaded_at, sale_date, item_desc, n_case, n_piece, amount, department, pcs_per_case, item,
       CAST(year(sale_date) AS INTEGER) AS sale_year
FROM clean"""
)


def export_pareto_csv(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the Pareto report to ``folder`` as CSV, replacing it, and read it back with its types."""
    panel, _ = inputs(spark, data_dir).panel()
    write_csv(D.pareto(panel), folder)
    return read_csv(spark, folder, PARETO)


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Pareto report after a CSV round trip: identical rows and types."""
    return export_pareto_csv(spark, data_dir, scratch_path(spark, "pareto-csv"))


EXPORT_REPORT_CSV_SQL = PARETO_SQL


def published_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five published tables; the small inputs that they share are written once.

    The clean lines, by far the largest table, are left to be computed when they are published, so they are
    written once; the panel sums up the exported lines instead of reading them back.
    """
    src = inputs(spark, data_dir)
    panel, dictionary = src.panel()
    dictionary = materialize(dictionary)
    clean = C.encode_items(src.kept(), dictionary).select(*C.CLEAN_COLUMNS)
    fpanel = materialize(P.forecast_items(panel, dictionary, src.exclusions))
    bt = materialize(backtest_models(fpanel, CALENDAR))
    plan = INV.replenishment_plan(INV.annual_demand(fixed_ahead_forecast(fpanel)), INV.latest_unit_price(fpanel), INV.Policy())
    return {
        "item_dictionary": dictionary,
        "clean_report_lines": clean,
        "forecast_comparison": E.comparison_table(bt, list(MODELS)),
        "metrics_report": E.metrics_table(E.forecast_errors(bt), list(MODELS)),
        "replenishment_plan": plan,
    }


def publish_results(spark: SparkSession, data_dir: str, target: CatalogTarget | JdbcTarget | None = None) -> DataFrame:
    """Replace the five published tables at ``target`` and report the rows written per table.

    Without a target the tables go to a new catalog database under the shared
    checkpoint folder.
    """
    if target is None:
        folder = scratch_path(spark, "published")
        target = CatalogTarget(database=folder.rsplit("/", 1)[-1].replace("-", "_"), location=folder)
    return publish(spark, published_tables(spark, data_dir), target)
