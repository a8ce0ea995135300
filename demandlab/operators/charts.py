"""Tables behind the demand charts: one tidy row per plotted point."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.functions.rounding import round_half_even_long
from demandlab.operators.panel import excluded_items


def demand_history(panel: DataFrame, marker: dt.date) -> DataFrame:
    """Monthly demand per item with ``after_marker`` true from the marker month on."""
    return panel.select("item", "month", "demand", (F.col("month") >= F.lit(marker)).alias("after_marker"))


def demand_by_segment(panel: DataFrame, dictionary: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Monthly demand labelled ``'mostly_zero'`` for excluded items and ``'other'`` for the rest."""
    flagged = excluded_items(dictionary, exclusions).withColumn("_x", F.lit(True))
    return panel.join(flagged, "item", "left").select(
        "item",
        "month",
        "demand",
        F.when(F.col("_x"), F.lit("mostly_zero")).otherwise(F.lit("other")).alias("segment"),
    )


def history_with_forecast(panel: DataFrame, ahead: DataFrame) -> DataFrame:
    """History (kind ``'actual'``, whole units) followed by the forecast (kind ``'forecast'``)."""
    hist = panel.select("item", "month", F.lit("actual").alias("kind"), round_half_even_long("demand").alias("demand"))
    fut = ahead.select("item", "month", F.lit("forecast").alias("kind"), F.col("forecast_units").alias("demand"))
    return hist.unionByName(fut)
