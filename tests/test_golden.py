"""Small hand-built cases with known answers: an irregular sheet, its panel, errors and plans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from demandlab.operators import describe as D
from demandlab.operators import evaluate as E
from demandlab.operators import forecast as FC
from demandlab.operators import inventory as INV
from demandlab.operators import panel as P
from demandlab.sources.tables import ITEM_ALIASES, REPORT_CELLS, REPORT_FILES

SHEET = [
    ["SALES REPORT"],
    ["First quarter"],
    [None, "DATE", "INVOICE", "ITEM DESCRIPTION", "PACKING", "CASE", "PCS", "AMOUNT", "DEPARTMENT"],
    [None, "2016-01-05", "1001", "WIDGET A", "36 PCS", "2", None, "720.00", "RETAIL"],
    [None, "2016-01-20", "1002", "WIDGET B", "8X36", "3", None, "240.00", "RETAIL"],
    [None, "2016-03-02", "1003", "WIDGT A", "36 PCS", "1", "5", "50.00", "RETAIL"],
    [None, "2016-03-09", "1004", "WIDGET B", "8X36", None, None, "80.00", "RETAIL"],
    [None, "2016-03-10", "1005", "WIDGET B", "8X36", "1", None, None, "RETAIL"],
    [None, None, None, "TOTAL", None, None, None, "1090.00", None],
]
CAL = P.Calendar(start=dt.date(2016, 1, 1), n_months=3, test_months=1, ahead_months=1)


@pytest.fixture()
def sheet(spark):
    files = spark.createDataFrame(
        [(1, "q1.xlsx", "MAIN WAREHOUSE", dt.date(2016, 1, 1), dt.datetime(2016, 4, 1), "Sheet1", "clerk")], REPORT_FILES
    )
    cells = spark.createDataFrame([(1, i, row) for i, row in enumerate(SHEET)], REPORT_CELLS)
    aliases = spark.createDataFrame([("WIDGT A", "WIDGET A")], ITEM_ALIASES)
    return files, cells, aliases


def _series_panel(spark, values, start=dt.date(2019, 1, 1), item="X"):
    rows = [(item, P.add_months(start, t), float(v), Decimal("0.00")) for t, v in enumerate(values)]
    return spark.createDataFrame(rows, "item string, month date, demand double, amount decimal(28,2)")


SEASON = [-11, -9, -7, -5, -3, -1, 1, 3, 5, 7, 9, 11]
NOISELESS = [100 + 2 * t + SEASON[t % 12] for t in range(60)]


def test_noiseless_trend_and_season(spark):
    panel = _series_panel(spark, NOISELESS)
    trend = {r.month: r.trend for r in D.centered_trend(panel).collect()}
    for t in range(60):
        m = P.add_months(dt.date(2019, 1, 1), t)
        if 6 <= t <= 53:
            assert trend[m] == pytest.approx(100 + 2 * t)
        else:
            assert trend[m] is None
    seas = {r.month_of_year: r.seasonal for r in D.seasonal_profile(panel).collect()}
    assert [seas[m] for m in range(1, 13)] == pytest.approx(SEASON)
    lt = sorted((r.month, r.forecast) for r in FC.linear_trend(panel).collect())
    assert lt[0][1] == pytest.approx(199.042553, abs=1e-6)


def test_forecast_errors_golden(spark):
    rows = [
        ("A", "m", dt.date(2023, 1, 1), 90.0, 100.0),
        ("A", "m", dt.date(2023, 2, 1), 10.0, 0.0),
        ("A", "m", dt.date(2023, 3, 1), 55.0, 50.0),
        ("B", "m", dt.date(2023, 1, 1), 3.0, 0.0),
        ("B", "m", dt.date(2023, 2, 1), 5.0, 0.0),
        ("C", "m", dt.date(2023, 1, 1), 10.0, 10.0),
        ("C", "m", dt.date(2023, 2, 1), 20.0, 20.0),
    ]
    bt = spark.createDataFrame(rows, "item string, model string, month date, forecast double, actual double")
    got = {r.item: (r.mad, r.mse, r.mape) for r in E.forecast_errors(bt).collect()}
    assert got == {"A": (8.33, 75.0, 6.67), "B": (4.0, 17.0, None), "C": (0.0, 0.0, None)}


def test_replenishment_golden(spark):
    cases = [(12000, 10.0), (12000, 2.5), (615, 4.0), (2772, 10.0), (-1200, 10.0), (0, 10.0)]
    annual = spark.createDataFrame([(f"S-{i}", d) for i, (d, _) in enumerate(cases)], "item string, annual_demand long")
    prices = spark.createDataFrame([(f"S-{i}", p) for i, (_, p) in enumerate(cases)], "item string, unit_price double")
    plan = {r.item: r for r in INV.replenishment_plan(annual, prices).collect()}
    expect = [
        (120000.0, 49, 3.0, 6000, 6928.2, 1543.5),
        (30000.0, 49, 0.75, 1500, 6928.2, 1543.5),
        (2460.0, 2, 1.2, 123, 355.07, 63.0),
        (27720.0, 11, 3.0, 1386, 1600.41, 346.5),
        (-12000.0, -5, 3.0, -600, 692.82, -157.5),
        (0.0, 0, 3.0, 0, 0.0, 0.0),
    ]
    for i, (value, daily, holding, order, eoq, rop) in enumerate(expect):
        r = plan[f"S-{i}"]
        assert (r.annual_value, r.daily_demand, r.order_cost, r.eoq, r.rop) == (value, daily, order, eoq, rop)
        assert r.holding_cost == pytest.approx(holding)


def test_select_items_and_union_sources(spark):
    from demandlab.operators.clean import union_sources

    panel = _series_panel(spark, [1.0] * 3, item="A").unionByName(_series_panel(spark, [0.0] * 3, item="B"))
    assert {r.item for r in P.select_items(panel, ["A"]).collect()} == {"A"}
    assert {r.item for r in P.select_items(panel, ["A"], exclude=True).collect()} == {"B"}
    items = spark.createDataFrame([("B",)], "item string")
    assert {r.item for r in P.select_items(panel, items).collect()} == {"B"}
    a = spark.createDataFrame([(1, "x")], "line_id long, item_desc string")
    b = spark.createDataFrame([("y", 2, 5.0)], "item_desc string, line_id long, n_case double")
    both = union_sources(a, b).collect()
    assert sorted((r.line_id, r.item_desc, r.n_case) for r in both) == [(1, "x", None), (2, "y", 5.0)]


def test_price_since_and_forecast_floor(spark):
    from demandlab.operators import forecast as FCAST

    rows = [("A", P.add_months(dt.date(2019, 1, 1), t), 2.0 if t < 30 else 0.0, Decimal("4.00")) for t in range(60)]
    panel = spark.createDataFrame(rows, "item string, month date, demand double, amount decimal(28,2)")
    assert [r.unit_price for r in INV.latest_unit_price(panel).collect()] == [2.0]
    assert INV.latest_unit_price(panel, since=dt.date(2023, 1, 1)).count() == 0
    falling = _series_panel(spark, [600 - 10 * t for t in range(60)])
    raw = FCAST.holt_winters_fixed(falling, fit_months=60, steps=12).collect()
    floored = FCAST.holt_winters_fixed(falling, fit_months=60, steps=12, floor=0.0).collect()
    assert min(r.forecast for r in raw) < 0 <= min(r.forecast for r in floored)
