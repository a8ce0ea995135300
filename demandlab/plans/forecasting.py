"""Forecasting, scoring and replenishment jobs with exact definitions.

Forecast items are the panel items not listed in ``forecast_exclusions``.  The
training window is 2019-01..2022-12, the holdout 2023 and the forecast year 2024.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.functions.rounding import round_half_even_long
from demandlab.operators import charts as CH
from demandlab.operators import describe as D
from demandlab.operators import evaluate as E
from demandlab.operators import forecast as FC
from demandlab.operators import inventory as INV
from demandlab.operators import panel as P
from demandlab.operators.clean import encode_items
from demandlab.plans.common import CALENDAR, inputs
from demandlab.plans.sql_fragments import DICTIONARY, FORECAST_PANEL, KEPT_LINES, PANEL, rnd as sql_rnd, with_ctes
from demandlab.session import materialize

HW_WEIGHTS = {"alpha": 0.3, "beta": 0.1, "gamma": 0.2}
FIXED_ORDER_COST = 500.0
# Months that a rolling backtest starts from, and the share of months without demand that makes an item sparse.
ORIGINS = 25
SPARSE_PCT = 75.0

_BASE = (KEPT_LINES, DICTIONARY, PANEL, FORECAST_PANEL)


def _fpanel(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs(spark, data_dir).forecast_panel()


def _stored_fpanel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast panel, written once for jobs that read it several times."""
    return materialize(_fpanel(spark, data_dir))


# ---------------------------------------------------------------- splits and horizons


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast-item panel rows flagged as holdout (last fifth) or training."""
    return FC.temporal_split(_fpanel(spark, data_dir), 0.2)


TEMPORAL_SPLIT_SQL = with_ctes(*_BASE) + "\nSELECT item, month, demand, month >= DATE '2023-01-01' AS is_test FROM fpanel"


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout and next-year months to predict for every forecast item."""
    return FC.forecast_horizon(_fpanel(spark, data_dir), CALENDAR)


FORECAST_HORIZON_SQL = (
    with_ctes(*_BASE)
    + """
SELECT i.item, CAST(m.month AS DATE) AS month,
       CASE WHEN m.month < DATE '2024-01-01' THEN 'test' ELSE 'ahead' END AS horizon,
       CAST(month(m.month) AS INTEGER) AS step
FROM (SELECT DISTINCT item FROM fpanel) i
JOIN (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month) m ON true"""
)

# ---------------------------------------------------------------- linear trend

_LINEAR_CTE = """
lt_sums AS (
    SELECT item, CAST(COUNT(*) AS DOUBLE) AS n, SUM(t) AS st, SUM(t * t) AS stt, SUM(demand) AS sy, SUM(t * demand) AS sty
    FROM (SELECT item, demand, CAST((year(month) - 2019) * 12 + month(month) - 1 AS DOUBLE) AS t
          FROM fpanel WHERE month < DATE '2023-01-01')
    GROUP BY item
),
lt_coef AS (
    SELECT item, b, (sy - b * st) / n AS a
    FROM (SELECT *, (n * sty - st * sy) / (n * stt - st * st) AS b FROM lt_sums)
),
lt AS (
    SELECT p.item, p.month, c.a + c.b * CAST((year(p.month) - 2019) * 12 + month(p.month) - 1 AS DOUBLE) AS forecast,
           p.demand AS actual
    FROM fpanel p JOIN lt_coef c ON p.item = c.item WHERE p.month >= DATE '2023-01-01'
)"""


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout-year forecast from a least-squares line through the training months."""
    return FC.linear_trend(_fpanel(spark, data_dir), CALENDAR)


LINEAR_TREND_FORECAST_SQL = with_ctes(*_BASE, _LINEAR_CTE) + "\nSELECT item, month, forecast FROM lt"


def _linear_backtest(fpanel: DataFrame) -> DataFrame:
    return E.long_backtest(fpanel, {"linear_trend": FC.linear_trend(fpanel, CALENDAR)})


def linear_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long backtest: the actual series plus linear-trend holdout predictions."""
    return _linear_backtest(_stored_fpanel(spark, data_dir))


LINEAR_TREND_BACKTEST_SQL = (
    with_ctes(*_BASE, _LINEAR_CTE)
    + """
SELECT item, 'actual' AS model, month, demand AS forecast, demand AS actual FROM fpanel
UNION ALL
SELECT item, 'linear_trend' AS model, month, forecast, actual FROM lt"""
)

# ---------------------------------------------------------------- fixed-weight Holt-Winters


def _hw_cte(n_fit: int) -> str:
    """DuckDB recursion of the additive Holt-Winters state over the first ``n_fit`` months."""
    a, b, g = HW_WEIGHTS["alpha"], HW_WEIGHTS["beta"], HW_WEIGHTS["gamma"]
    ca, cb, cg = repr(1.0 - a), repr(1.0 - b), repr(1.0 - g)
    l_new = f"({a!r} * (y[t + 1] - s[t % 12 + 1]) + {ca} * (l + b))"
    return f"""
hw_series AS (SELECT item, list(demand ORDER BY month) AS y FROM fpanel GROUP BY item),
hw AS (
    SELECT item, y, 0 AS t,
           list_sum(y[1:12]) / 12.0 AS l,
           (list_sum(y[13:24]) / 12.0 - list_sum(y[1:12]) / 12.0) / 12.0 AS b,
           list_transform(y[1:12], lambda x: x - list_sum(y[1:12]) / 12.0) AS s,
           CAST(NULL AS DOUBLE) AS fit
    FROM hw_series
    UNION ALL
    SELECT item, y, t + 1,
           {l_new},
           {b!r} * ({l_new} - l) + {cb} * b,
           list_transform(s, lambda x, i: CASE WHEN i = t % 12 + 1 THEN {g!r} * (y[t + 1] - l - b) + {cg} * x ELSE x END),
           l + b + s[t % 12 + 1]
    FROM hw WHERE t < {n_fit}
)"""


def _hw_forecast_select(n_fit: int, first_month: str) -> str:
    return f"""
SELECT item, CAST(DATE '{first_month}' + INTERVAL (h - 1) MONTH AS DATE) AS month,
       l + h * b + s[(({n_fit} + h - 1) % 12) + 1] AS forecast
FROM hw JOIN (SELECT unnest(range(1, 13)) AS h) hs ON true
WHERE t = {n_fit}"""


def _hw_holdout(fpanel: DataFrame) -> DataFrame:
    return FC.holt_winters_fixed(fpanel, CALENDAR, **HW_WEIGHTS)


def fixed_ahead_forecast(fpanel: DataFrame) -> DataFrame:
    fc = FC.holt_winters_fixed(fpanel, CALENDAR, fit_months=CALENDAR.n_months, steps=CALENDAR.ahead_months, **HW_WEIGHTS)
    return fc.withColumn("forecast_units", round_half_even_long("forecast"))


def holt_winters_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout-year forecast of additive Holt-Winters at fixed weights, fitted on training months."""
    return _hw_holdout(_fpanel(spark, data_dir))


HOLT_WINTERS_FIXED_SQL = with_ctes(*_BASE, _hw_cte(48), recursive=True) + _hw_forecast_select(48, "2023-01-01")


def holt_winters_fixed_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year forecast of the fixed-weight model fitted on all months, with whole units."""
    return fixed_ahead_forecast(_fpanel(spark, data_dir))


_HW_AHEAD_CTE = "hw_ahead AS (" + _hw_forecast_select(60, "2024-01-01") + "\n)"

HOLT_WINTERS_FIXED_AHEAD_SQL = (
    with_ctes(*_BASE, _hw_cte(60), _HW_AHEAD_CTE, recursive=True)
    + "\nSELECT item, month, forecast, CAST(round_even(forecast, 0) AS BIGINT) AS forecast_units FROM hw_ahead"
)


def holt_winters_in_sample_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout-year one-step fitted values of the fixed-weight model run over all months."""
    fpanel = _stored_fpanel(spark, data_dir)
    fitted = FC.holt_winters_fitted(fpanel, CALENDAR, **HW_WEIGHTS).where(F.col("month") >= F.lit(CALENDAR.split))
    return fitted.join(fpanel.select("item", "month", "demand"), ["item", "month"]).select(
        "item", "month", F.col("fitted").alias("forecast"), F.col("demand").alias("actual")
    )


HOLT_WINTERS_IN_SAMPLE_BACKTEST_SQL = (
    with_ctes(*_BASE, _hw_cte(60), recursive=True)
    + """
SELECT item, CAST(DATE '2019-01-01' + INTERVAL (t - 1) MONTH AS DATE) AS month, fit AS forecast, y[t] AS actual
FROM hw WHERE t BETWEEN 49 AND 60"""
)

# ---------------------------------------------------------------- scoring


def _exact_mean(units_sum: str, scale_digits: int) -> str:
    """Double nearest to ``units_sum / COUNT(*)`` where the sum counts units of ``10^-scale_digits``.

    The quotient is formed exactly in 1e-8 units (halves up) and parsed from text,
    which rounds once to the nearest double.
    """
    shift = 10 ** (8 - scale_digits)
    q = f"(({units_sum}) * {shift} * 2 + COUNT(*)) // (2 * COUNT(*))"
    return f"CAST(CAST({q} AS VARCHAR) || 'e-8' AS DOUBLE)"


def _errors_sql(source: str, model: str) -> str:
    f = sql_rnd("forecast", 2)
    e = f"(CAST(actual AS DECIMAL(24, 4)) - CAST({f} AS DECIMAL(24, 4)))"
    mad = _exact_mean(f"SUM(CAST(abs({e}) * 10000 AS HUGEINT))", 4)
    mse = _exact_mean(f"SUM(CAST({e} * {e} * 100000000 AS HUGEINT))", 8)
    return f"""
SELECT item, '{model}' AS model,
       {sql_rnd(mad, 2)} AS mad,
       {sql_rnd(mse, 2)} AS mse,
       NULLIF({sql_rnd(f'AVG(CASE WHEN actual = 0 THEN 0.0 ELSE 100.0 * abs(actual - {f}) / abs(actual) END)', 2)}, 0) AS mape
FROM {source} GROUP BY item"""


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error metrics of the linear-trend model per item."""
    return E.forecast_errors(_linear_backtest(_stored_fpanel(spark, data_dir)))


FORECAST_ERRORS_SQL = with_ctes(*_BASE, _LINEAR_CTE) + _errors_sql("lt", "linear_trend")

_HW_HOLDOUT_CTE = (
    "hw_hold AS (SELECT f.item, f.month, f.forecast, p.demand AS actual FROM ("
    + _hw_forecast_select(48, "2023-01-01")
    + "\n) f JOIN fpanel p ON f.item = p.item AND f.month = p.month)"
)


def model_comparison_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout table of linear-trend and fixed-weight Holt-Winters forecasts beside actual demand."""
    fpanel = _stored_fpanel(spark, data_dir)
    backtest = E.long_backtest(
        fpanel, {"linear_trend": FC.linear_trend(fpanel, CALENDAR), "holt_winters": _hw_holdout(fpanel)}
    )
    return E.comparison_table(backtest, ["linear_trend", "holt_winters"])


MODEL_COMPARISON_FIXED_SQL = with_ctes(*_BASE, _LINEAR_CTE, _hw_cte(48), _HW_HOLDOUT_CTE, recursive=True) + f"""
SELECT l.item, CAST(year(l.month) AS INTEGER) AS year, CAST(month(l.month) AS INTEGER) AS month_of_year,
       {sql_rnd('l.forecast', 2)} AS linear_trend, {sql_rnd('h.forecast', 2)} AS holt_winters,
       {sql_rnd('l.actual', 2)} AS actual
FROM lt l JOIN hw_hold h ON l.item = h.item AND l.month = h.month"""


def metrics_report_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, three error measures for linear trend and fixed-weight Holt-Winters."""
    fpanel = _stored_fpanel(spark, data_dir)
    backtest = E.long_backtest(
        fpanel, {"linear_trend": FC.linear_trend(fpanel, CALENDAR), "holt_winters": _hw_holdout(fpanel)}
    )
    return E.metrics_table(E.forecast_errors(backtest), ["linear_trend", "holt_winters"])


METRICS_REPORT_FIXED_SQL = with_ctes(
    *_BASE,
    _LINEAR_CTE,
    _hw_cte(48),
    _HW_HOLDOUT_CTE,
    "lt_err AS (" + _errors_sql("lt", "linear_trend") + ")",
    "hw_err AS (" + _errors_sql("hw_hold", "holt_winters") + ")",
    recursive=True,
) + """
SELECT l.item, l.mad AS linear_trend_mad, l.mse AS linear_trend_mse, l.mape AS linear_trend_mape,
       h.mad AS holt_winters_mad, h.mse AS holt_winters_mse, h.mape AS holt_winters_mape
FROM lt_err l JOIN hw_err h ON l.item = h.item"""



def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed holdout error of linear trend and fixed-weight Holt-Winters per item."""
    fpanel = _stored_fpanel(spark, data_dir)
    predictions = {"linear_trend": FC.linear_trend(fpanel, CALENDAR), "holt_winters": _hw_holdout(fpanel)}
    return E.forecast_bias(E.long_backtest(fpanel, predictions))


FORECAST_BIAS_SQL = with_ctes(*_BASE, _LINEAR_CTE, _hw_cte(48), _HW_HOLDOUT_CTE, recursive=True) + f"""
SELECT item, model,
       {sql_rnd('CAST(SUM(CAST(actual AS DECIMAL(24, 4)) - CAST(f AS DECIMAL(24, 4))) AS DOUBLE) / COUNT(*)', 4)} AS bias,
       CAST(COUNT(*) FILTER (f > actual) AS INTEGER) AS months_over,
       CAST(COUNT(*) FILTER (f < actual) AS INTEGER) AS months_under
FROM (SELECT item, 'linear_trend' AS model, actual, {sql_rnd('forecast', 2)} AS f FROM lt
      UNION ALL SELECT item, 'holt_winters', actual, {sql_rnd('forecast', 2)} FROM hw_hold)
GROUP BY item, model"""

# ---------------------------------------------------------------- forecast year


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's forecast per item from the model with the smaller mean error on the holdout year, fitted on all months."""
    fpanel = _stored_fpanel(spark, data_dir)
    holdout = {"holt_winters": _hw_holdout(fpanel), "linear_trend": FC.linear_trend(fpanel, CALENDAR)}
    best = E.best_models(E.forecast_errors(E.long_backtest(fpanel, holdout)), list(holdout))
    next_year = replace(CALENDAR, n_months=CALENDAR.n_months + CALENDAR.ahead_months, test_months=CALENDAR.ahead_months)
    ahead = {"holt_winters": fixed_ahead_forecast(fpanel), "linear_trend": FC.linear_trend(fpanel, next_year)}
    return E.choose_forecasts(ahead, best).withColumn("forecast_units", round_half_even_long("forecast"))


_LINEAR_AHEAD_CTE = """
la_sums AS (
    SELECT item, CAST(COUNT(*) AS DOUBLE) AS n, SUM(t) AS st, SUM(t * t) AS stt, SUM(demand) AS sy, SUM(t * demand) AS sty
    FROM (SELECT item, demand, CAST((year(month) - 2019) * 12 + month(month) - 1 AS DOUBLE) AS t FROM fpanel)
    GROUP BY item
),
la_coef AS (
    SELECT item, b, (sy - b * st) / n AS a FROM (SELECT *, (n * sty - st * sy) / (n * stt - st * st) AS b FROM la_sums)
),
lt_ahead AS (
    SELECT item, CAST(DATE '2024-01-01' + INTERVAL (h) MONTH AS DATE) AS month, a + b * (60 + h) AS forecast
    FROM la_coef JOIN (SELECT unnest(range(0, 12)) AS h) hs ON true
)"""

BEST_MODEL_FORECAST_SQL = with_ctes(
    *_BASE, _LINEAR_CTE, _LINEAR_AHEAD_CTE, _hw_cte(60), _HW_HOLDOUT_CTE, _HW_AHEAD_CTE,
    "lt_err AS (" + _errors_sql("lt", "linear_trend") + ")",
    "hw_err AS (" + _errors_sql("hw_hold", "holt_winters") + ")",
    "best AS (SELECT l.item, CASE WHEN l.mad < h.mad THEN 'linear_trend' ELSE 'holt_winters' END AS model FROM lt_err l JOIN hw_err h ON l.item = h.item)",
    recursive=True,
) + """
SELECT b.item, f.month, b.model, f.forecast, CAST(round_even(f.forecast, 0) AS BIGINT) AS forecast_units
FROM best b JOIN (SELECT 'linear_trend' AS model, * FROM lt_ahead UNION ALL SELECT 'holt_winters', * FROM hw_ahead) f
  ON b.item = f.item AND b.model = f.model"""


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per forecast item with a whole-unit column per month of the forecast year."""
    ahead = fixed_ahead_forecast(_fpanel(spark, data_dir))
    label = F.date_format("month", "'m_'yyyy_MM")
    months = [f"m_{CALENDAR.ahead_start.year}_{m:02d}" for m in range(1, CALENDAR.ahead_months + 1)]
    labelled = ahead.withColumn("_label", label)
    return labelled.groupBy("item").agg(
        *[F.max(F.when(F.col("_label") == m, F.col("forecast_units"))).alias(m) for m in months]
    )


FORECAST_CALENDAR_SQL = with_ctes(*_BASE, _hw_cte(60), _HW_AHEAD_CTE, recursive=True) + "\nSELECT item, " + ", ".join(
    f"MAX(CASE WHEN month(month) = {m} THEN CAST(round_even(forecast, 0) AS BIGINT) END) AS m_2024_{m:02d}"
    for m in range(1, 13)
) + "\nFROM hw_ahead GROUP BY item"


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast item's history in whole units followed by next year's forecast."""
    fpanel = _stored_fpanel(spark, data_dir)
    return CH.history_with_forecast(fpanel, fixed_ahead_forecast(fpanel))


HISTORY_WITH_FORECAST_SQL = with_ctes(*_BASE, _hw_cte(60), _HW_AHEAD_CTE, recursive=True) + """
SELECT item, month, 'actual' AS kind, CAST(round_even(demand, 0) AS BIGINT) AS demand FROM fpanel
UNION ALL
SELECT item, month, 'forecast' AS kind, CAST(round_even(forecast, 0) AS BIGINT) AS demand FROM hw_ahead"""

# ---------------------------------------------------------------- planning


def latest_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price per forecast item from its latest month with non-zero demand."""
    return INV.latest_unit_price(_fpanel(spark, data_dir))


_PRICE_CTE = """
price AS (
    SELECT item, month, unit_price FROM (
        SELECT item, month, CAST(amount AS DOUBLE) / demand AS unit_price,
               row_number() OVER (PARTITION BY item ORDER BY month DESC) AS rn
        FROM fpanel WHERE demand <> 0) WHERE rn = 1
)"""

LATEST_UNIT_PRICE_SQL = with_ctes(*_BASE, _PRICE_CTE) + "\nSELECT item, month, unit_price FROM price"


def annual_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's forecast demand per item from whole-unit monthly forecasts."""
    return INV.annual_demand(fixed_ahead_forecast(_fpanel(spark, data_dir)))


_ANNUAL_CTE = """
annual AS (
    SELECT item, CAST(SUM(CAST(round_even(forecast, 0) AS BIGINT)) AS BIGINT) AS annual_demand FROM hw_ahead GROUP BY item
)"""

ANNUAL_DEMAND_SQL = with_ctes(*_BASE, _hw_cte(60), _HW_AHEAD_CTE, _ANNUAL_CTE, recursive=True) + "\nSELECT item, annual_demand FROM annual"


def _plan(spark: SparkSession, data_dir: str, policy: INV.Policy) -> DataFrame:
    fpanel = _stored_fpanel(spark, data_dir)
    return INV.replenishment_plan(INV.annual_demand(fixed_ahead_forecast(fpanel)), INV.latest_unit_price(fpanel), policy)


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """EOQ and reorder point per forecast item, order cost a share of annual value."""
    return _plan(spark, data_dir, INV.Policy())


def _plan_sql(fixed_cost: float | None) -> str:
    d = "CAST(a.annual_demand AS DOUBLE)"
    value = f"({d} * p.unit_price)"
    holding = "(p.unit_price * 0.3)"
    if fixed_cost is None:
        order_cost = f"CAST(round_even({value} * 0.05, 0) AS BIGINT)"
        q = f"(2.0 * {d} * CAST({order_cost} AS DOUBLE) / {holding})"
        eoq = f"CASE WHEN {holding} <> 0 AND {q} >= 0 THEN {sql_rnd(f'sqrt({q})', 2)} END"
    else:
        order_cost = f"CAST({fixed_cost!r} AS DOUBLE)"
        q = f"(2.0 * {d} * {fixed_cost!r} / {holding})"
        eoq = f"CASE WHEN {d} >= 0 AND {holding} > 0 THEN {sql_rnd(f'sqrt({q})', 2)} END"
    daily = f"CAST(round_even({d} / 246.0, 0) AS BIGINT)"
    return with_ctes(*_BASE, _hw_cte(60), _HW_AHEAD_CTE, _ANNUAL_CTE, _PRICE_CTE, recursive=True) + f"""
SELECT a.item, a.annual_demand, p.unit_price, {value} AS annual_value, {daily} AS daily_demand,
       {holding} AS holding_cost, {order_cost} AS order_cost, {eoq} AS eoq,
       CAST({daily} AS DOUBLE) * 30.0 + CAST({daily} AS DOUBLE) * 1.5 AS rop
FROM annual a JOIN price p ON a.item = p.item"""


REPLENISHMENT_PLAN_SQL = _plan_sql(None)


def replenishment_plan_fixed_order_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replenishment plan with a fixed cost per order."""
    return _plan(spark, data_dir, INV.Policy(fixed_order_cost=FIXED_ORDER_COST))


REPLENISHMENT_PLAN_FIXED_ORDER_COST_SQL = _plan_sql(FIXED_ORDER_COST)


def safety_stock_service_level(spark: SparkSession, data_dir: str, service_level: float = 0.95) -> DataFrame:
    """Reorder point per forecast item whose safety stock follows from the holdout errors and a service level."""
    fpanel = _stored_fpanel(spark, data_dir)
    backtest = E.long_backtest(fpanel, {"holt_winters": _hw_holdout(fpanel)}).where(F.col("model") == "holt_winters")
    return INV.service_level_plan(INV.annual_demand(fixed_ahead_forecast(fpanel)), backtest, service_level)


SAFETY_STOCK_SERVICE_LEVEL_SQL = with_ctes(*_BASE, _hw_cte(60), _HW_HOLDOUT_CTE, _HW_AHEAD_CTE, _ANNUAL_CTE, recursive=True) + """
SELECT item, daily_demand, error_std, stock AS safety_stock, CAST(daily_demand AS DOUBLE) * 30.0 + stock AS rop
FROM (SELECT a.item, CAST(round_even(CAST(a.annual_demand AS DOUBLE) / 246.0, 0) AS BIGINT) AS daily_demand, e.error_std,
             1.6448536269514722 * e.error_std * sqrt(30.0 / 20.5) AS stock
      FROM annual a JOIN (SELECT item, stddev_samp(actual - forecast) AS error_std FROM hw_hold GROUP BY item) e ON a.item = e.item)"""


def forecast_ranges(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Next year's forecast per item and month with the range that demand should keep to."""
    fpanel = _stored_fpanel(spark, data_dir)
    return FC.forecast_ranges(fpanel, fixed_ahead_forecast(fpanel), CALENDAR, **HW_WEIGHTS, level=level)


FORECAST_RANGES_SQL = with_ctes(*_BASE, _hw_cte(60), _HW_AHEAD_CTE, recursive=True) + f"""
SELECT f.item, f.month, f.forecast, f.forecast - w.reach AS lo, f.forecast + w.reach AS hi
FROM hw_ahead f JOIN (
    SELECT item, h, 1.959963984540054 * sigma * sqrt(1 + list_sum(list_transform(range(0, h), lambda j:
               CASE WHEN j = 0 THEN 0 ELSE pow({HW_WEIGHTS['alpha']} * (1 + {HW_WEIGHTS['beta']} * j), 2) END))) AS reach
    FROM (SELECT item, sqrt(avg(pow(y[t] - fit, 2))) AS sigma FROM hw WHERE t BETWEEN 13 AND 60 GROUP BY item)
    JOIN (SELECT unnest(range(1, 13)) AS h) hs ON true
) w ON f.item = w.item AND month(f.month) = w.h"""


def forecast_alerts(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Items and months of the forecast year whose sales so far left their forecast range."""
    src = inputs(spark, data_dir)
    totals, dictionary = P.totals_from_lines(src.lines, src.aliases)
    totals = materialize(totals)
    fpanel = materialize(P.forecast_items(P.panel_from_totals(totals, dictionary, CALENDAR), dictionary, src.exclusions))
    ranges = FC.forecast_ranges(fpanel, fixed_ahead_forecast(fpanel), CALENDAR, **HW_WEIGHTS, level=level)
    return E.forecast_alerts(ranges, totals)


FORECAST_ALERTS_SQL = "WITH ranges AS (" + FORECAST_RANGES_SQL + "\n), " + with_ctes(KEPT_LINES, DICTIONARY).removeprefix("WITH ") + """,
sales AS (
    SELECT item, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(COALESCE(SUM(n_piece), 0) AS DOUBLE) AS demand
    FROM clean GROUP BY 1, 2
)
SELECT r.item, r.month, CASE WHEN COALESCE(s.demand, 0) < r.lo THEN 'below' ELSE 'above' END AS kind,
       COALESCE(s.demand, 0) AS actual, r.forecast, r.lo, r.hi
FROM ranges r LEFT JOIN sales s ON r.item = s.item AND r.month = s.month
WHERE r.month <= (SELECT MAX(month) FROM sales)
  AND (COALESCE(s.demand, 0) < r.lo - 0.5 OR COALESCE(s.demand, 0) > r.hi + 0.5)"""


def sparse_item_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly forecast and reorder point of the items that the yearly forecast leaves out as mostly without demand."""
    panel = materialize(inputs(spark, data_dir).panel()[0])
    sparse = panel.join(D.sparse_items(panel, SPARSE_PCT).select("item"), "item", "left_semi")
    policy = INV.Policy()
    daily = F.col("monthly_forecast") * F.lit(12.0) / F.lit(float(policy.working_days))
    return FC.sparse_forecast(sparse).withColumn("rop", daily * F.lit(policy.lead_days + policy.safety_days))


SPARSE_ITEM_FORECAST_SQL = with_ctes(
    KEPT_LINES, DICTIONARY, PANEL,
    """
sp AS (
    SELECT item, list(demand ORDER BY month) AS y FROM panel GROUP BY item
    HAVING COUNT(*) FILTER (demand = 0) * 100.0 / COUNT(*) >= 75
),
smooth AS (
    SELECT item, y, 0 AS t, CAST(NULL AS DOUBLE) AS chance, CAST(NULL AS DOUBLE) AS size FROM sp
    UNION ALL
    SELECT item, y, t + 1,
           CASE WHEN chance IS NULL THEN CASE WHEN y[t + 1] > 0 THEN 1.0 END
                ELSE chance + 0.1 * (CASE WHEN y[t + 1] > 0 THEN 1 ELSE 0 END - chance) END,
           CASE WHEN y[t + 1] > 0 THEN COALESCE(size + 0.1 * (y[t + 1] - size), y[t + 1]) ELSE size END
    FROM smooth WHERE t < 60
)""",
    recursive=True,
) + """
SELECT item, COALESCE(chance, 0) AS demand_chance, COALESCE(size, 0) AS demand_size, COALESCE(chance * size, 0) AS monthly_forecast,
       12 * COALESCE(chance * size, 0) / 246 * 31.5 AS rop
FROM smooth WHERE t = 60"""


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of both exact models when each of the 25 months up to the holdout year is the last that they see."""
    last = CALENDAR.n_months - CALENDAR.test_months
    return FC.rolling_backtest(_fpanel(spark, data_dir), last - ORIGINS + 1, last, CALENDAR, **HW_WEIGHTS)


ROLLING_ORIGIN_BACKTEST_SQL = with_ctes(
    *_BASE, _hw_cte(48),
    """
seen AS (
    SELECT s.item, o.n, COUNT(*) AS k, SUM(i) AS st, SUM(i * i) AS stt, SUM(y[i + 1]) AS sy, SUM(i * y[i + 1]) AS sty
    FROM hw_series s JOIN (SELECT CAST(unnest(range(24, 49)) AS DOUBLE) AS n) o ON true JOIN (SELECT CAST(unnest(range(0, 48)) AS INTEGER) AS i) m ON i < n
    GROUP BY s.item, o.n
),
slopes AS (SELECT *, (k * sty - st * sy) / (k * stt - st * st) AS b FROM seen),
forecasts AS (
    SELECT item, 'linear_trend' AS model, CAST(n AS INTEGER) AS n, h, (sy - b * st) / k + b * (n + h - 1) AS f
    FROM slopes JOIN (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS h) hs ON true
    UNION ALL
    SELECT item, 'holt_winters', t, h, l + h * b + s[((t + h - 1) % 12) + 1]
    FROM hw JOIN (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS h) hs ON true WHERE t >= 24
)""",
    recursive=True,
) + """
SELECT f.item, f.model, CAST(DATE '2019-01-01' + INTERVAL (f.n - 1) MONTH AS DATE) AS origin,
       AVG(abs(s.y[f.n + f.h] - f.f)) AS mad, AVG(pow(s.y[f.n + f.h] - f.f, 2)) AS mse, AVG(s.y[f.n + f.h] - f.f) AS bias
FROM forecasts f JOIN hw_series s ON f.item = s.item GROUP BY f.item, f.model, f.n"""


def replenishment_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-outs, lost sales and fill rate per item had the holdout year been run by its order plan.

    The plan knows only what was known before that year: the holdout forecast and earlier prices.
    """
    src = inputs(spark, data_dir)
    panel, dictionary = src.panel()
    fpanel = materialize(P.forecast_items(panel, dictionary, src.exclusions))
    forecast = _hw_holdout(fpanel).withColumn("forecast_units", round_half_even_long("forecast"))
    prices = INV.latest_unit_price(fpanel.where(F.col("month") < F.lit(CALENDAR.split)))
    plan = INV.replenishment_plan(INV.annual_demand(forecast), prices).where(F.col("annual_demand") > 0)
    year = src.kept().where((F.col("sale_date") >= F.lit(CALENDAR.split)) & (F.col("sale_date") < F.lit(CALENDAR.ahead_start)))
    sold = year.groupBy("item_desc", F.col("sale_date").alias("day")).agg(F.coalesce(F.sum("n_piece"), F.lit(0.0)).alias("demand"))
    days = (CALENDAR.ahead_start - CALENDAR.split).days
    planned = materialize(plan.select("item", "eoq", "rop"))
    daily = encode_items(sold, dictionary).join(planned.select("item"), "item", "left_semi")
    return INV.simulate_plan(planned, daily, CALENDAR.split, days)


REPLENISHMENT_SIMULATION_SQL = with_ctes(
    *_BASE, _hw_cte(48), _HW_HOLDOUT_CTE,
    """
planned AS (
    SELECT item, CAST(ceil(eoq) AS BIGINT) AS order_size, rop FROM (
        SELECT d.item, round_even(sqrt(2.0 * d.units * round_even(d.units * p.price * 0.05, 0) / (p.price * 0.3)) * 100, 0) / 100 AS eoq,
               round_even(d.units / 246.0, 0) * 31.5 AS rop
        FROM (SELECT item, CAST(SUM(round_even(forecast, 0)) AS DOUBLE) AS units FROM hw_hold GROUP BY item) d
        JOIN (SELECT item, arg_max(CAST(amount AS DOUBLE) / demand, month) AS price FROM fpanel
              WHERE demand <> 0 AND month < DATE '2023-01-01' GROUP BY item) p ON d.item = p.item
        WHERE d.units > 0 AND p.price <> 0) WHERE eoq > 0
),
sold AS (
    SELECT item, CAST(sale_date - DATE '2023-01-01' AS INTEGER) AS t, COALESCE(SUM(n_piece), 0) AS demand
    FROM clean WHERE year(sale_date) = 2023 GROUP BY 1, 2
),
days AS (
    SELECT p.item, list(COALESCE(s.demand, 0.0) ORDER BY c.t) AS d
    FROM planned p JOIN (SELECT CAST(unnest(range(0, 365)) AS INTEGER) AS t) c ON true LEFT JOIN sold s ON s.item = p.item AND s.t = c.t
    GROUP BY p.item
),
replay AS (
    SELECT p.item, order_size, rop, d, 0 AS t, rop + order_size AS stock, CAST([] AS INTEGER[]) AS placed, 0 AS outs, 0.0::DOUBLE AS lost
    FROM planned p JOIN days ON p.item = days.item
    UNION ALL
    SELECT item, order_size, rop, d, t + 1, greatest(rest, 0),
           CASE WHEN greatest(rest, 0) + order_size * len(list_filter(placed, lambda x: x > t - 45)) <= rop THEN list_append(placed, t) ELSE placed END,
           outs + CASE WHEN rest < 0 THEN 1 ELSE 0 END, lost + greatest(-rest, 0)
    FROM (SELECT *, stock + CASE WHEN list_contains(placed, t - 45) THEN order_size ELSE 0 END - d[t + 1] AS rest FROM replay WHERE t < 365)
)""",
    recursive=True,
) + """
SELECT item, order_size, rop, CAST(len(placed) AS INTEGER) AS orders, outs AS stockout_days, lost AS lost_units,
       1 - lost / NULLIF(list_sum(list_transform(d, lambda x: greatest(x, 0))), 0) AS fill_rate
FROM replay WHERE t = 365"""
