"""Estimated models against brute force, noiseless series and simulated processes."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import numpy as np
import pytest

from demandlab.operators import describe as D
from demandlab.operators import evaluate as E
from demandlab.operators import panel as P
from demandlab.operators.kernels import arima as AR

SEASON = np.array([-11, -9, -7, -5, -3, -1, 1, 3, 5, 7, 9, 11], dtype=float)


def _panel(spark, series: dict[str, list[float]]):
    rows = [
        (item, P.add_months(dt.date(2019, 1, 1), t), float(v), Decimal("1.00"))
        for item, vals in series.items()
        for t, v in enumerate(vals)
    ]
    return spark.createDataFrame(rows, "item string, month date, demand double, amount decimal(28,2)")


def _noisy(seed: int, n: int = 60) -> list[float]:
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return list(np.round(200 + 3 * t + 4 * SEASON[t % 12] + rng.normal(0, 15, n)))


def _uneven_series(n: int) -> np.ndarray:
    """Noisy, exact, constant, empty and sparse series, and one without numbers."""
    rng, t = np.random.default_rng(8), np.arange(n)
    sparse = rng.integers(0, 4, (12, n)) * (rng.random((12, n)) < 0.08)
    once = np.eye(n)[[0, 11, 12, 30, n - 1]] * 7
    return np.vstack([*(_noisy(i, n) for i in range(6)), 100 + 2 * t + SEASON[t % 12], np.full(n, 5.0), np.zeros(n), np.full(n, np.nan), sparse, once])


def test_arima_recovers_ar_and_ma_coefficients():
    rng = np.random.default_rng(3)
    n = 600
    e = rng.normal(size=n + 100)
    ar = np.zeros(n + 100)
    ma = np.zeros(n + 100)
    for t in range(1, n + 100):
        ar[t] = 5 + 0.6 * ar[t - 1] + e[t]
        ma[t] = 5 + e[t] + 0.5 * e[t - 1]
    r_ar = AR.fit_css(ar[100:], 1, 0, True, 5)
    w = ar[100:]
    ols = np.linalg.lstsq(np.column_stack([np.ones(n - 5), w[4:-1]]), w[5:], rcond=None)[0]
    assert r_ar[0][0] == pytest.approx(ols[1], abs=1e-6)
    assert abs(r_ar[0][0] - 0.6) < 0.1
    r_ma = AR.fit_css(ma[100:], 0, 1, True, 5)
    assert abs(r_ma[0][0] - 0.5) < 0.1
    chosen = AR.auto_arima(ar[100:], 6)
    assert chosen["d"] == 0 and chosen["p"] >= 1


def test_arima_fits_series_that_try_the_same_order_together(monkeypatch):
    ys = np.array([_noisy(i, 48) for i in range(40)] + [[0.0] * 48, [5.0] * 30 + [9.0] * 18])
    alone = [AR.auto_arima(y, 12) for y in ys]
    fitted, fit = [], AR.fit_css_batch
    monkeypatch.setattr(AR, "fit_css_batch", lambda w, *order: fitted.append(len(w)) or fit(w, *order))
    together = AR.auto_arima_batch(ys, 12)
    assert 2 * len(fitted) < sum(fitted)
    for a, b in zip(alone, together):
        assert [a[k] for k in ("p", "d", "q", "constant")] == [b[k] for k in ("p", "d", "q", "constant")]
        assert b["forecast"] == pytest.approx(a["forecast"], rel=1e-4, abs=1e-6)


def _exact_percentiles(vals: list[float], ps: tuple[float, ...]) -> list[float]:
    means = sorted(sum(c) / len(c) for c in itertools.product(vals, repeat=len(vals)))
    out = []
    for p in ps:
        k = int(np.ceil(p * len(means) - 1e-9))
        out.append(means[max(k, 1) - 1])
    return out


def test_bootstrap_interval_within_exact_distribution(spark):
    series = {"A": _noisy(21), "B": [0.0] * 59 + [5.0], "C": [3.0] * 60}
    panel = _panel(spark, series)
    got = D.month_profile_ci(panel, seed=42).collect()
    again = D.month_profile_ci(panel.repartition(7), seed=42).collect()
    assert sorted(got) == sorted(again)
    for r in got:
        vals = [series[r.item][12 * y + r.month_of_year - 1] for y in range(5)]
        p1, p5, p95, p99 = _exact_percentiles(vals, (0.01, 0.05, 0.95, 0.99))
        assert p1 - 1e-9 <= r.lo <= p5 + 1e-9
        assert p95 - 1e-9 <= r.hi <= p99 + 1e-9
        assert min(vals) <= r.lo <= r.hi <= max(vals)
        assert r.mean_demand == pytest.approx(sum(vals) / 5)


def test_bootstrap_bounds_hold_for_every_group():
    """100,000 groups of five values, with ties and zeros, against the exact distribution of the mean."""
    rng = np.random.default_rng(5)
    values = np.sort(rng.integers(0, 40, (100_000, 5)) * rng.integers(0, 2, (100_000, 5)), axis=1).astype(float)
    got = D.bootstrap_bounds(values, (0.025, 0.975), 1000, 7)
    picks = np.array(np.meshgrid(*[range(5)] * 5)).reshape(5, -1).T
    for start in range(0, len(values), 2000):
        part, bounds = values[start : start + 2000], got[start : start + 2000]
        means = np.sort(part[:, picks].mean(axis=2), axis=1)
        p1, p5, p95, p99 = (means[:, int(np.ceil(3125 * p)) - 1] for p in (0.01, 0.05, 0.95, 0.99))
        assert ((p1 - 1e-9 <= bounds[:, 0]) & (bounds[:, 0] <= p5 + 1e-9)).all()
        assert ((p95 - 1e-9 <= bounds[:, 1]) & (bounds[:, 1] <= p99 + 1e-9)).all()
    with pytest.raises(ValueError):
        D.resample_counts(9)


def test_inventory_formulas_match_the_plan(spark):
    from pyspark.sql import functions as F

    from demandlab.operators import inventory as INV

    df = spark.createDataFrame([(12000, 10.0), (-1200, 10.0), (615, 4.0)], "annual_demand long, unit_price double")
    pol = INV.Policy()
    value = F.col("annual_demand").cast("double") * F.col("unit_price")
    daily = INV.daily_demand(F.col("annual_demand"), pol)
    out = df.select(
        daily.alias("daily"),
        INV.order_cost(value, pol).alias("cost"),
        INV.economic_order_quantity(
            F.col("annual_demand"), INV.order_cost(value, pol), INV.holding_cost(F.col("unit_price"), pol)
        ).alias("eoq"),
        INV.reorder_point(daily, pol).alias("rop"),
    ).collect()
    assert [(r.daily, r.cost, r.eoq, r.rop) for r in out] == [
        (49, 6000, 6928.2, 1543.5),
        (-5, -600, 692.82, -157.5),
        (2, 123, 355.07, 63.0),
    ]


def test_comparison_table_passes_over_the_backtest_once(spark):
    jan, feb = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    rows = [("a", "actual", jan, 4.0, 4.0), ("a", "actual", feb, 5.0, 5.0), ("a", "arima", feb, 5.126, 5.0), ("b", "arima", jan, 1.0, None)]
    table = E.comparison_table(spark.createDataFrame(rows, "item string, model string, month date, forecast double, actual double"), ["arima"])
    assert sorted(map(tuple, table.collect())) == [("a", 2023, 2, 5.13, 5.0), ("b", 2023, 1, 1.0, None)]
    assert "Join" not in table._jdf.queryExecution().executedPlan().toString()
