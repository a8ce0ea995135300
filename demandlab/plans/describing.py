"""Panel and descriptive-report jobs over the clean sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators import charts as CH
from demandlab.operators import describe as D
from demandlab.operators import panel as P
from demandlab.operators.clean import item_dictionary
from demandlab.plans.common import CALENDAR, inputs
from demandlab.session import materialize
from demandlab.plans.sql_fragments import (
    CLEAN_CTES,
    DICTIONARY,
    FORECAST_CTES,
    KEPT_LINES,
    PANEL,
    PANEL_CTES,
    rnd,
    with_ctes,
)

# ---------------------------------------------------------------- panel


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces and revenue per item and sale month over all clean lines."""
    src = inputs(spark, data_dir)
    totals, _ = P.totals_from_lines(src.lines, src.aliases)
    return totals


MONTHLY_TOTALS_SQL = (
    CLEAN_CTES
    + """
SELECT item, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(COALESCE(SUM(n_piece), 0) AS DOUBLE) AS demand, CAST(SUM(amount) AS DECIMAL(28, 2)) AS amount
FROM clean GROUP BY 1, 2"""
)


def department_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pieces and revenue per item and department, whose names are read without case and trailing blanks."""
    kept = inputs(spark, data_dir).kept()
    return P.department_totals(kept, item_dictionary(kept))


DEPARTMENT_MIX_SQL = (
    CLEAN_CTES
    + """
SELECT item, CAST(date_trunc('month', sale_date) AS DATE) AS month, rtrim(upper(department), ' ') AS department,
       CAST(COALESCE(SUM(n_piece), 0) AS DOUBLE) AS demand, CAST(SUM(amount) AS DECIMAL(28, 2)) AS amount
FROM clean GROUP BY 1, 2, 3"""
)


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary item paired with every month of the analysis window."""
    _, dictionary = inputs(spark, data_dir).clean()
    return P.month_spine(dictionary, CALENDAR)


MONTH_SPINE_SQL = PANEL_CTES + "\nSELECT item, month FROM spine"


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense, zero-filled ``(item, month, demand, amount)`` panel."""
    panel, _ = inputs(spark, data_dir).panel()
    return panel


MONTHLY_PANEL_SQL = PANEL_CTES + "\nSELECT item, month, demand, amount FROM panel"


def panel_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, months, rows and zero-demand rows of the panel."""
    panel, _ = inputs(spark, data_dir).panel()
    return P.panel_dimensions(panel)


PANEL_DIMENSIONS_SQL = (
    PANEL_CTES
    + """
SELECT CAST(COUNT(DISTINCT item) AS BIGINT) AS items, CAST(COUNT(DISTINCT month) AS BIGINT) AS months,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE demand = 0) AS BIGINT) AS zero_rows
FROM panel"""
)

_PERIOD = "CASE WHEN month >= DATE '2023-01-01' THEN '2023' ELSE '2019-2022' END"


def label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows labelled as training years or holdout year."""
    panel, _ = inputs(spark, data_dir).panel()
    return P.label_periods(panel, CALENDAR).select("item", "month", "demand", "period")


LABEL_PERIODS_SQL = PANEL_CTES + f"\nSELECT item, month, demand, {_PERIOD} AS period FROM panel"


def forecast_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of the items that are forecast (not listed as excluded)."""
    return inputs(spark, data_dir).forecast_panel()


FORECAST_ITEMS_SQL = FORECAST_CTES + "\nSELECT item, month, demand, amount FROM fpanel"


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel demand in month buckets labelled by month end."""
    panel, _ = inputs(spark, data_dir).panel()
    return P.resample_monthly(panel)


RESAMPLE_MONTHLY_SQL = (
    PANEL_CTES + "\nSELECT item, CAST(last_day(month) AS DATE) AS month_end, SUM(demand) AS demand FROM panel GROUP BY 1, 2"
)

# ---------------------------------------------------------------- reports


def period_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of demand per item for training years and holdout year."""
    panel, _ = inputs(spark, data_dir).panel()
    return D.period_volatility(panel, CALENDAR)


PERIOD_VOLATILITY_SQL = (
    PANEL_CTES
    + f"""
SELECT item, period, {rnd('stddev_samp(demand)', 2)} AS std
FROM (SELECT item, demand, {_PERIOD} AS period FROM panel) GROUP BY 1, 2"""
)


def volatility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item with training and holdout volatility, ranked by their rise."""
    panel, _ = inputs(spark, data_dir).panel()
    return D.volatility_report(panel, CALENDAR)


_STDS_CTE = f"""
stds AS (
    SELECT item,
           MAX(CASE WHEN period = '2019-2022' THEN std END) AS std_train,
           MAX(CASE WHEN period = '2023' THEN std END) AS std_test
    FROM (SELECT item, period, {rnd('stddev_samp(demand)', 2)} AS std
          FROM (SELECT item, demand, {_PERIOD} AS period FROM panel) GROUP BY 1, 2)
    GROUP BY item
)"""

VOLATILITY_REPORT_SQL = (
    with_ctes(KEPT_LINES, DICTIONARY, PANEL, _STDS_CTE)
    + """
SELECT item, std_train, std_test,
       CAST(row_number() OVER (ORDER BY std_test - std_train DESC, item) AS INTEGER) AS rank
FROM stds"""
)

_ZEROS_CTE = f"""
zeros AS (
    SELECT item, zero_months, {rnd('100.0 * CAST(zero_months AS DOUBLE) / CAST(n AS DOUBLE)', 2)} AS zero_pct
    FROM (SELECT item, CAST(COUNT(*) FILTER (WHERE demand = 0) AS BIGINT) AS zero_months, COUNT(*) AS n
          FROM panel GROUP BY item)
)"""
_ZEROS = with_ctes(KEPT_LINES, DICTIONARY, PANEL, _ZEROS_CTE)


def zero_demand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-demand months per item and their percentage of the panel months."""
    panel, _ = inputs(spark, data_dir).panel()
    return D.zero_demand_share(panel)


ZERO_DEMAND_SHARE_SQL = (
    _ZEROS
    + """
SELECT item, zero_months, zero_pct, CAST(row_number() OVER (ORDER BY zero_pct DESC, item) AS INTEGER) AS rank
FROM zeros"""
)


def sparse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with zero demand in at least three quarters of the panel months."""
    panel, _ = inputs(spark, data_dir).panel()
    return D.sparse_items(panel, 75.0)


SPARSE_ITEMS_SQL = _ZEROS + "\nSELECT item, zero_months, zero_pct FROM zeros WHERE zero_pct >= 75"

_PARETO_CTE = """
rev AS (SELECT item, CAST(SUM(amount) AS DECIMAL(38, 2)) AS amount FROM panel GROUP BY item),
tot AS (SELECT CAST(SUM(amount) AS DOUBLE) AS total FROM rev),
par AS (
    SELECT r.item, r.amount, CAST(r.amount AS DOUBLE) / t.total AS share,
           SUM(r.amount) OVER (ORDER BY r.amount DESC, r.item ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           t.total,
           CAST(row_number() OVER (ORDER BY r.amount DESC, r.item) AS INTEGER) AS rank
    FROM rev r CROSS JOIN tot t
)"""
_PARETO = with_ctes(KEPT_LINES, DICTIONARY, PANEL, _PARETO_CTE)


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per item over the panel and its fraction of the total."""
    panel, _ = inputs(spark, data_dir).panel()
    return D.revenue_share(panel)


REVENUE_SHARE_SQL = _PARETO + "\nSELECT item, amount, share FROM par"


def pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items by revenue, descending, with share and cumulative share in percent."""
    panel, _ = inputs(spark, data_dir).panel()
    return D.pareto(panel)


PARETO_SQL = (
    _PARETO + f"\nSELECT item, amount, share, {rnd('100.0 * CAST(cum AS DOUBLE) / total', 1)} AS cum_share_pct, rank FROM par"
)


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, intermittency, revenue rank and exclusion flag per item."""
    src = inputs(spark, data_dir)
    panel, dictionary = src.panel()
    return D.item_profile(materialize(panel), materialize(dictionary), src.exclusions, CALENDAR)


ITEM_PROFILE_SQL = with_ctes(KEPT_LINES, DICTIONARY, PANEL, _STDS_CTE, _ZEROS_CTE, _PARETO_CTE) + f"""
SELECT d.item, d.item_desc, s.std_train, s.std_test, z.zero_months, z.zero_pct,
       p.amount, p.share, {rnd('100.0 * CAST(p.cum AS DOUBLE) / p.total', 1)} AS cum_share_pct, p.rank AS pareto_rank,
       COALESCE(d.item_desc IN (SELECT item_desc FROM forecast_exclusions), false) AS excluded
FROM dict d JOIN stds s ON d.item = s.item JOIN zeros z ON d.item = z.item JOIN par p ON d.item = p.item"""

# ---------------------------------------------------------------- profiles


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand per item and calendar month."""
    panel, _ = inputs(spark, data_dir).panel()
    return D.month_profile(panel)


MONTH_PROFILE_SQL = (
    PANEL_CTES + "\nSELECT item, CAST(month(month) AS INTEGER) AS month_of_year, AVG(demand) AS mean_demand FROM panel GROUP BY 1, 2"
)


def month_profile_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month mean demand with a seeded 95% bootstrap interval."""
    panel, _ = inputs(spark, data_dir).panel()
    return D.month_profile_ci(panel, level=0.95, n_boot=1000, seed=20240101)


def centered_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 2x12 moving average of monthly demand."""
    panel, _ = inputs(spark, data_dir).panel()
    return D.centered_trend(panel)


_TREND_CTE = """
trended AS (
    SELECT item, month, demand,
           (SUM(demand) OVER (PARTITION BY item ORDER BY month ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
            + 0.5 * LAG(demand, 6) OVER (PARTITION BY item ORDER BY month)
            + 0.5 * LEAD(demand, 6) OVER (PARTITION BY item ORDER BY month)) / 12.0 AS trend
    FROM panel
),
raw AS (
    SELECT item, CAST(month(month) AS INTEGER) AS month_of_year,
           list_reduce(list(demand - trend ORDER BY month), lambda a, b: a + b) / COUNT(*) AS raw
    FROM trended WHERE trend IS NOT NULL GROUP BY 1, 2
),
raw_level AS (
    SELECT item, list_reduce(list(raw ORDER BY month_of_year), lambda a, b: a + b) / COUNT(*) AS level
    FROM raw GROUP BY item
),
seas AS (
    SELECT r.item, r.month_of_year, r.raw - l.level AS seasonal FROM raw r JOIN raw_level l ON r.item = l.item
)"""
_TREND = with_ctes(KEPT_LINES, DICTIONARY, PANEL, _TREND_CTE)

CENTERED_TREND_SQL = _TREND + "\nSELECT item, month, demand, trend FROM trended"


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive trend, seasonal and residual parts of monthly demand."""
    panel, _ = inputs(spark, data_dir).panel()
    return D.seasonal_decompose(panel)


SEASONAL_DECOMPOSE_SQL = (
    _TREND
    + """
SELECT t.item, t.month, t.trend, s.seasonal, t.demand - t.trend - s.seasonal AS resid
FROM trended t LEFT JOIN seas s ON t.item = s.item AND CAST(month(t.month) AS INTEGER) = s.month_of_year"""
)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve additive seasonal indices per item."""
    panel, _ = inputs(spark, data_dir).panel()
    return D.seasonal_profile(panel)


SEASONAL_PROFILE_SQL = _TREND + "\nSELECT item, month_of_year, seasonal FROM seas"

# ---------------------------------------------------------------- chart data


def demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand lines with a marker flag from the holdout year on."""
    panel, _ = inputs(spark, data_dir).panel()
    return CH.demand_history(panel, CALENDAR.split)


DEMAND_HISTORY_SQL = PANEL_CTES + "\nSELECT item, month, demand, month >= DATE '2023-01-01' AS after_marker FROM panel"


def demand_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel demand split into mostly-zero excluded items and the rest."""
    src = inputs(spark, data_dir)
    panel, dictionary = src.panel()
    return CH.demand_by_segment(panel, dictionary, src.exclusions)


DEMAND_BY_SEGMENT_SQL = (
    FORECAST_CTES
    + """
SELECT item, month, demand,
       CASE WHEN item IN (SELECT item FROM excluded) THEN 'mostly_zero' ELSE 'other' END AS segment
FROM panel"""
)


def item_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month with demand per item, with launch and discontinuation flags."""
    return D.item_lifecycle(*inputs(spark, data_dir).panel())


ITEM_LIFECYCLE_SQL = PANEL_CTES + """
SELECT item, item_desc, first_month, last_month,
       first_month >= DATE '2020-01-01' AS launched, last_month < DATE '2023-01-01' AS discontinued
FROM (SELECT p.item, ANY_VALUE(d.item_desc) AS item_desc,
             MIN(p.month) FILTER (p.demand > 0) AS first_month, MAX(p.month) FILTER (p.demand > 0) AS last_month
      FROM panel p JOIN dict d ON p.item = d.item GROUP BY p.item)"""
