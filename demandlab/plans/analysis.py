"""The monthly run in stages: ingest, describe, forecast and publish.

Each stage reads only the persisted outputs of earlier stages and writes its own
outputs as Parquet folders under a run folder, then a ``_DONE`` marker.  A rerun
skips stages whose marker exists and rewrites the outputs of any stage that was
interrupted, so a run restarted after a stop ends with the same outputs as an
uninterrupted one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.functions.rounding import round_half_even_long
from demandlab.operators import describe as D
from demandlab.operators import evaluate as E
from demandlab.operators import ingest as IG
from demandlab.operators import inventory as INV
from demandlab.operators import panel as P
from demandlab.plans.common import CALENDAR, inputs
from demandlab.plans.models import MODELS, backtest_models, holt_winters_estimated
from demandlab.plans.sql_fragments import FORECAST_CTES
from demandlab.session import materialize, path_exists, scratch_path, touch
from demandlab.sources.files import write_stage
from demandlab.sources.sinks import CatalogTarget, JdbcTarget, publish

DESCRIBE_OUTPUTS = ("monthly_panel", "volatility_report", "zero_demand_share", "pareto", "forecast_panel")
FORECAST_OUTPUTS = ("forecast_comparison", "metrics_report", "forecast_calendar", "replenishment_plan")


def _save(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}"
    write_stage(df, path)
    return df.sparkSession.read.parquet(path)


def describe_panel(
    panel: DataFrame,
    dictionary: DataFrame,
    exclusions: DataFrame,
    out_dir: str,
    cal: P.Calendar = CALENDAR,
) -> dict[str, DataFrame]:
    """Write the panel, the descriptive reports and the forecast panel.

    Excluded items stay in every report; only the forecast panel drops them.
    """
    panel = _save(panel, out_dir, "monthly_panel")
    out = {"monthly_panel": panel}
    reports = {
        "volatility_report": D.volatility_report(panel, cal),
        "zero_demand_share": D.zero_demand_share(panel),
        "pareto": D.pareto(panel),
        "seasonal_profile": D.seasonal_profile(panel),
        "month_profile": D.month_profile(panel),
        "forecast_panel": P.forecast_items(panel, dictionary, exclusions),
    }
    for name, df in reports.items():
        out[name] = _save(df, out_dir, name)
    return out


def forecast_and_plan(fpanel: DataFrame, out_dir: str, cal: P.Calendar = CALENDAR) -> dict[str, DataFrame]:
    """Backtest three models, score them, forecast next year and derive order quantities.

    The forecast year uses Holt-Winters with weights and start state estimated on
    all history.
    """
    fpanel = materialize(fpanel)
    bt = _save(backtest_models(fpanel, cal), out_dir, "backtest")
    ahead = holt_winters_estimated(fpanel, cal, fit_months=cal.n_months, steps=cal.ahead_months, estimate_start=True)
    ahead = _save(ahead.withColumn("forecast_units", round_half_even_long("forecast")), out_dir, "forecast_ahead")
    months = [P.add_months(cal.ahead_start, k) for k in range(cal.ahead_months)]
    calendar = ahead.groupBy("item").agg(
        *[F.max(F.when(F.col("month") == F.lit(m), F.col("forecast_units"))).alias(f"m_{m.year}_{m.month:02d}") for m in months]
    )
    plan = INV.replenishment_plan(INV.annual_demand(ahead), INV.latest_unit_price(fpanel), INV.Policy())
    outputs = {
        "forecast_comparison": E.comparison_table(bt, list(MODELS)),
        "metrics_report": E.metrics_table(E.forecast_errors(bt), list(MODELS)),
        "forecast_calendar": calendar,
        "replenishment_plan": plan,
    }
    return {name: _save(df, out_dir, name) for name, df in outputs.items()}


def descriptive_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Panel and descriptive reports from the clean lines; returns the forecast panel."""
    out_dir = out_dir or scratch_path(spark, "describe")
    src = inputs(spark, data_dir)
    panel, dictionary = src.panel()
    return describe_panel(panel, dictionary, src.exclusions, out_dir)["forecast_panel"]


DESCRIPTIVE_ANALYSIS_SQL = FORECAST_CTES + "\nSELECT item, month, demand, amount FROM fpanel"


def predictive_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backtests, metrics, next-year forecast and replenishment plan; returns the plan."""
    out_dir = out_dir or scratch_path(spark, "predict")
    fpanel = inputs(spark, data_dir).forecast_panel()
    return forecast_and_plan(fpanel, out_dir)["replenishment_plan"]


REFRESH_RESULT = T.StructType(
    [T.StructField("stage", T.StringType()), T.StructField("output", T.StringType()), T.StructField("rows", T.LongType())]
)


def refresh(
    spark: SparkSession,
    data_dir: str,
    run_dir: str,
    target: CatalogTarget | JdbcTarget | None = None,
) -> DataFrame:
    """Run the four stages in order under ``run_dir``; returns ``(stage, output, rows)`` per written output."""
    src = inputs(spark, data_dir)
    counts: list[tuple[str, str, int]] = []

    def stage(name: str, outputs: tuple[str, ...], build) -> dict[str, DataFrame]:
        folder = f"{run_dir}/{name}"
        if not path_exists(spark, f"{folder}/_DONE"):
            build(folder)
            touch(spark, f"{folder}/_DONE")
        frames = {o: spark.read.parquet(f"{folder}/{o}") for o in outputs}
        counts.extend((name, o, frames[o].count()) for o in outputs)
        return frames

    def ingest(folder: str) -> None:
        IG.write_outputs(IG.ingest_reports(src.table("report_files"), src.table("report_cells"), src.aliases), folder)

    ing = stage("ingest", ("clean_sales", "item_dictionary"), ingest)
    desc = stage(
        "describe",
        DESCRIBE_OUTPUTS,
        lambda folder: describe_panel(
            P.monthly_panel(ing["clean_sales"], ing["item_dictionary"]), ing["item_dictionary"], src.exclusions, folder
        ),
    )
    fc = stage("forecast", FORECAST_OUTPUTS, lambda folder: forecast_and_plan(desc["forecast_panel"], folder))

    def publish_stage(folder: str) -> None:
        run_key = hashlib.sha1(run_dir.encode("utf-8")).hexdigest()[:12]
        dest = target or CatalogTarget(database=f"refresh_{run_key}", location=f"{folder}/tables")
        tables = {
            "item_dictionary": ing["item_dictionary"],
            "clean_report_lines": ing["clean_sales"],
            "forecast_comparison": fc["forecast_comparison"],
            "metrics_report": fc["metrics_report"],
            "replenishment_plan": fc["replenishment_plan"],
        }
        write_stage(publish(spark, tables, dest), f"{folder}/published")

    done = f"{run_dir}/publish/_DONE"
    if not path_exists(spark, done):
        publish_stage(f"{run_dir}/publish")
        touch(spark, done)
    published = spark.read.parquet(f"{run_dir}/publish/published").collect()
    counts.extend(("publish", r.table_name, r.rows) for r in published)
    return spark.createDataFrame(counts, REFRESH_RESULT)


def monthly_sales_refresh(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The monthly entry point over the uploaded workbook reports.

    Name the same ``run_dir`` again to finish a run that was stopped; without one the run is new.
    """
    return refresh(spark, data_dir, run_dir or scratch_path(spark, "refresh"))
