"""Holdout scoring of forecasts: error metrics and wide comparison tables.

A backtest is a long table ``(item, model, month, forecast, actual)`` where the
pseudo-model ``'actual'`` carries the history.  Forecasts are rounded to two
places before scoring, as published reports show them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.functions.rounding import rnd

ACTUAL = "actual"
# Exact type of forecast errors: two-decimal forecasts against actual demand.
ERROR_DECIMAL = "decimal(24,4)"


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Per item and model: mean absolute, mean squared and mean absolute percentage error.

    ``e = actual - rnd(forecast, 2)``.  A zero actual adds 0 to the percentage
    error but stays in the count; a rounded percentage error of 0 becomes null.

    Errors of two-decimal forecasts are summed as decimals, so the mean absolute
    and squared errors are exact before the final rounding: a mean that lies
    exactly on a half cent rounds the same way on every partitioning.
    """
    scored = backtest.where(F.col("model") != F.lit(ACTUAL))
    f = rnd("forecast", 2)
    e = F.col("actual") - f
    e_dec = F.col("actual").cast(ERROR_DECIMAL) - f.cast(ERROR_DECIMAL)
    ape = F.when(F.col("actual") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.abs(e) / F.abs(F.col("actual")))
    agg = scored.groupBy("item", "model").agg(
        rnd(F.avg(F.abs(e_dec)).cast("double"), 2).alias("mad"),
        rnd(F.avg(e_dec * e_dec).cast("double"), 2).alias("mse"),
        rnd(F.avg(ape), 2).alias("_mape"),
    )
    return agg.select("item", "model", "mad", "mse", F.when(F.col("_mape") != 0, F.col("_mape")).alias("mape"))


def forecast_bias(backtest: DataFrame) -> DataFrame:
    """Mean signed error per item and model, and the months forecast too high and too low.

    The error is ``actual - rnd(forecast, 2)``: a positive bias means that the model forecasts too little.
    """
    f = rnd("forecast", 2)
    error = F.col("actual").cast(ERROR_DECIMAL) - f.cast(ERROR_DECIMAL)
    return backtest.where(F.col("model") != F.lit(ACTUAL)).groupBy("item", "model").agg(
        rnd(F.avg(error).cast("double"), 4).alias("bias"),
        F.count_if(f > F.col("actual")).cast("int").alias("months_over"),
        F.count_if(f < F.col("actual")).cast("int").alias("months_under"),
    )


def comparison_table(backtest: DataFrame, models: Sequence[str], holdout_months: DataFrame | None = None) -> DataFrame:
    """Holdout rows by item, year and month: one rounded column per model plus ``actual``.

    Only months for which some model has a prediction are kept, or the ``holdout_months``
    ``(item, month)`` if given.  Columns are conditional aggregates over an explicit model
    list, so one pass over the backtest builds the pivot.
    """
    rows = backtest if holdout_months is None else backtest.join(holdout_months, ["item", "month"], "left_semi")
    cols = [F.max(F.when(F.col("model") == m, rnd("forecast", 2))).alias(m) for m in models]
    actual = F.max(F.when(F.col("model") == F.lit(ACTUAL), rnd("actual", 2)))
    actual_any = F.max(rnd("actual", 2))
    predictions = F.count_if(F.col("model") != F.lit(ACTUAL)).alias("_predictions")
    table = rows.groupBy(
        "item", F.year("month").alias("year"), F.month("month").alias("month_of_year")
    ).agg(*cols, F.coalesce(actual, actual_any).alias(ACTUAL), predictions)
    return (table.where(F.col("_predictions") > 0) if holdout_months is None else table).drop("_predictions")


def metrics_table(errors: DataFrame, models: Sequence[str]) -> DataFrame:
    """One row per item with ``<model>_mad``, ``<model>_mse`` and ``<model>_mape`` for every model."""
    cols = []
    for m in models:
        for metric in ("mad", "mse", "mape"):
            cols.append(F.max(F.when(F.col("model") == m, F.col(metric))).alias(f"{m}_{metric}"))
    return errors.groupBy("item").agg(*cols)


def long_backtest(panel: DataFrame, predictions: dict[str, DataFrame]) -> DataFrame:
    """History as model ``'actual'`` plus each model's ``(item, month, forecast)`` with actuals attached."""
    actual = panel.select(
        "item", F.lit(ACTUAL).alias("model"), "month", F.col("demand").alias("forecast"), F.col("demand").alias("actual")
    )
    parts = [actual]
    demand = panel.select("item", "month", F.col("demand").alias("actual"))
    for name, pred in predictions.items():
        parts.append(
            pred.select("item", "month", "forecast")
            .join(demand, ["item", "month"], "left")
            .select("item", F.lit(name).alias("model"), "month", "forecast", "actual")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def best_models(errors: DataFrame, preferred: Sequence[str], metric: str = "mad") -> DataFrame:
    """``(item, model)``: each item's model with the least ``metric``; equal ones go to the first in ``preferred``."""
    place = F.array_position(F.array(*map(F.lit, preferred)), F.col("model"))
    return errors.groupBy("item").agg(F.min(F.struct(F.col(metric), place, "model")).alias("_best")).select("item", "_best.model")


def choose_forecasts(forecasts: dict[str, DataFrame], best: DataFrame) -> DataFrame:
    """``(item, month, model, forecast)`` of each item's own model."""
    out = None
    for model, rows in forecasts.items():
        part = rows.select("item", "month", F.lit(model).alias("model"), "forecast")
        out = part if out is None else out.unionByName(part)
    return out.join(best, ["item", "model"]).select("item", "month", "model", "forecast")


def forecast_alerts(ranges: DataFrame, totals: DataFrame, slack: float = 0.5) -> DataFrame:
    """``(item, month, kind, actual, forecast, lo, hi)``: months so far whose demand left its range by more than ``slack``.

    ``totals`` ``(item, month, demand)`` tell how far sales go: its latest month over all items counts as complete.
    An item without a row in a month that is over sold nothing, so items that stopped selling are listed too.
    """
    latest = totals.agg(F.max("month")).first()[0]
    so_far = ranges.where(F.col("month") <= F.lit(latest).cast("date"))
    seen = so_far.join(totals.select("item", "month", "demand"), ["item", "month"], "left")
    actual = F.coalesce(F.col("demand"), F.lit(0.0))
    kind = F.when(actual < F.col("lo") - slack, "below").when(actual > F.col("hi") + slack, "above")
    return seen.select("item", "month", kind.alias("kind"), actual.alias("actual"), "forecast", "lo", "hi").where(
        F.col("kind").isNotNull()
    )
