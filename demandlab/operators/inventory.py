"""Replenishment planning: unit price, annual demand, economic order quantity, reorder point.

``D`` is next year's forecast demand in whole units and ``p`` the latest unit
price.  With the default order cost of 5% of annual value the price cancels and
``EOQ ~ 0.577 * |D|``; a fixed cost per order is the alternative policy.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.functions.rounding import rnd, round_half_even_long


@dataclass(frozen=True)
class Policy:
    """Planning constants: working days, cost rates and reorder cover."""

    weekdays: int = 261
    holidays: int = 15
    holding_rate: float = 0.3
    order_rate: float = 0.05
    fixed_order_cost: float | None = None
    lead_days: float = 30.0
    safety_days: float = 1.5

    @property
    def working_days(self) -> int:
        return self.weekdays - self.holidays


def latest_unit_price(panel: DataFrame, since: dt.date | None = None) -> DataFrame:
    """``(item, month, unit_price)`` from each item's latest month with non-zero demand.

    With ``since``, only months from that date on are considered; items without
    such a month are absent.
    """
    price = F.col("amount").cast("double") / F.col("demand")
    rows = panel if since is None else panel.where(F.col("month") >= F.lit(since))
    latest = (
        rows.where(F.col("demand") != 0)
        .groupBy("item")
        .agg(F.max(F.struct(F.col("month"), price.alias("unit_price"))).alias("_p"))
    )
    return latest.select("item", "_p.month", "_p.unit_price")


def annual_demand(ahead: DataFrame, units_col: str = "forecast_units") -> DataFrame:
    """Sum of the whole-unit monthly forecasts per item."""
    return ahead.groupBy("item").agg(F.sum(units_col).cast("long").alias("annual_demand"))


def daily_demand(annual: Column, policy: Policy = Policy()) -> Column:
    """Annual demand over the working days, rounded to a whole unit (halves to even)."""
    return round_half_even_long(annual.cast("double") / F.lit(float(policy.working_days)))


def holding_cost(price: Column, policy: Policy = Policy()) -> Column:
    """Yearly cost of holding one unit: the holding rate times the unit price."""
    return price * F.lit(policy.holding_rate)


def order_cost(annual_value: Column, policy: Policy = Policy()) -> Column:
    """Cost of one order: the fixed cost when set, else the order rate times annual value, in whole units."""
    if policy.fixed_order_cost is not None:
        return F.lit(float(policy.fixed_order_cost))
    return round_half_even_long(annual_value * F.lit(policy.order_rate))


def economic_order_quantity(annual: Column, cost_per_order: Column, holding: Column, fixed_cost: bool = False) -> Column:
    """``rnd(sqrt(2 D K / h), 2)``; null when ``h`` is 0 (or not positive for a fixed cost) or the quotient is negative."""
    d = annual.cast("double")
    quotient = F.try_divide(F.lit(2.0) * d * cost_per_order.cast("double"), holding)
    guard = ((d >= 0) & (holding > 0)) if fixed_cost else ((holding != 0) & (quotient >= 0))
    return F.when(guard, rnd(F.sqrt(quotient), 2))


def reorder_point(daily: Column, policy: Policy = Policy()) -> Column:
    """Demand over the lead time plus safety cover: ``daily * lead_days + daily * safety_days``."""
    d = daily.cast("double")
    return d * F.lit(policy.lead_days) + d * F.lit(policy.safety_days)


def replenishment_plan(annual: DataFrame, prices: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """One row per item with a price: value, daily demand, costs, EOQ and reorder point."""
    d = F.col("annual_demand")
    p = F.col("unit_price")
    value = d.cast("double") * p
    daily = daily_demand(d, policy)
    holding = holding_cost(p, policy)
    cost = order_cost(value, policy)
    eoq = economic_order_quantity(d, cost, holding, fixed_cost=policy.fixed_order_cost is not None)
    joined = annual.join(prices.select("item", "unit_price"), "item")
    return joined.select(
        "item",
        "annual_demand",
        "unit_price",
        value.alias("annual_value"),
        daily.alias("daily_demand"),
        holding.alias("holding_cost"),
        cost.alias("order_cost"),
        eoq.alias("eoq"),
        reorder_point(daily, policy).alias("rop"),
    )


def service_level_plan(annual: DataFrame, backtest: DataFrame, service_level: float = 0.95, policy: Policy = Policy()) -> DataFrame:
    """Reorder point per item that covers the lead time in a share ``service_level`` of all cases.

    Demand over the lead time strays from its forecast like the monthly errors in ``backtest`` ``(item, forecast,
    actual)``, by a factor of the square root of the lead time in months.  The safety stock is the normal quantile
    of the service level times that spread; a forecast that is always wrong by the same amount needs none.
    """
    if not 0.5 <= service_level < 1:
        raise ValueError("a service level lies between 0.5 and 1")
    spread = backtest.groupBy("item").agg(F.stddev_samp(F.col("actual") - F.col("forecast")).alias("error_std"))
    lead_months = policy.lead_days / (policy.working_days / 12)
    stock = F.lit(NormalDist().inv_cdf(service_level)) * F.col("error_std") * F.lit(math.sqrt(lead_months))
    daily = daily_demand(F.col("annual_demand"), policy)
    return annual.join(spread, "item").select(
        "item", daily.alias("daily_demand"), "error_std", stock.alias("safety_stock"),
        (daily.cast("double") * F.lit(policy.lead_days) + stock).alias("rop"),
    )


def simulate_plan(plan: DataFrame, daily: DataFrame, start: dt.date, days: int, arrival_days: int = 45) -> DataFrame:
    """Replay ``days`` days of demand per item under its order quantity and reorder point.

    ``plan`` holds ``(item, eoq, rop)``, ``daily`` ``(item, day, demand)`` with at most one row per item and day.
    Stock starts at the reorder point plus one order.  Every day due orders arrive, then demand leaves stock: what
    stock can't cover is lost, and returns add to it.  If stock and open orders are then at most the reorder point,
    one order is placed, which arrives ``arrival_days`` calendar days later.  Items without a positive order quantity
    are left out.
    """
    plan = plan.where(F.col("eoq") > 0).select("item", F.ceil("eoq").cast("long").alias("order_size"), "rop")
    calendar = plan.select("item", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("t"), F.lit(0.0).alias("demand"))
    sold = daily.select("item", F.date_diff("day", F.lit(start)).alias("t"), "demand").where(F.col("t").between(0, days - 1))
    series = (
        calendar.unionByName(sold)
        .groupBy("item", "t")
        .agg(F.sum("demand").alias("demand"))
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(F.struct("t", "demand"))).alias("_days"))
    )
    size = F.col("order_size").cast("double")
    begin = F.struct(
        (F.col("rop") + size).alias("stock"), F.array().cast("array<int>").alias("placed"),
        F.lit(0).alias("stockout_days"), F.lit(0.0).alias("lost"), F.lit(0.0).alias("asked"),
    )

    def next_day(state: Column, day: Column) -> Column:
        due = day["t"] - F.lit(arrival_days)
        left = state["stock"] + F.when(F.array_contains(state["placed"], due), size).otherwise(0.0) - day["demand"]
        stock = F.greatest(left, F.lit(0.0))
        under_way = F.size(F.filter(state["placed"], lambda t: t > due)) * size
        return F.struct(
            stock.alias("stock"),
            F.when(stock + under_way <= F.col("rop"), F.array_append(state["placed"], day["t"])).otherwise(state["placed"]).alias("placed"),
            (state["stockout_days"] + (left < 0).cast("int")).alias("stockout_days"),
            (state["lost"] + F.greatest(-left, F.lit(0.0))).alias("lost"),
            (state["asked"] + F.greatest(day["demand"], F.lit(0.0))).alias("asked"),
        )

    def outcome(state: Column) -> Column:
        return F.struct(
            F.size(state["placed"]).alias("orders"), state["stockout_days"].alias("stockout_days"),
            state["lost"].alias("lost_units"), (F.lit(1.0) - F.try_divide(state["lost"], state["asked"])).alias("fill_rate"),
        )

    # One array element, exploded, so that the replay runs once however many columns are read from it.
    replay = F.explode(F.array(F.aggregate("_days", begin, next_day, outcome))).alias("_r")
    return plan.join(series, "item").select("item", "order_size", "rop", replay).select("item", "order_size", "rop", "_r.*")
