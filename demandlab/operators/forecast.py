"""Exact per-item forecasts expressed with built-in Spark functions.

* ``temporal_split`` / ``forecast_horizon`` label and generate months.
* ``linear_trend`` fits a least-squares line per item with ``regr_slope`` and
  ``regr_intercept``: one partial aggregate, no UDF.
* ``holt_winters_fixed`` runs additive Holt-Winters smoothing at given weights
  as an ``aggregate`` over each item's month-ordered series array.  The array
  is bounded by the calendar length, so one item never exceeds a task.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.operators.panel import DEFAULT_CALENDAR, Calendar, month_index


def temporal_split(panel: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Add ``is_test``: true for each item's last ``ceil(test_fraction * n)`` months."""
    by_item = Window.partitionBy("item")
    latest_first = Window.partitionBy("item").orderBy(F.col("month").desc())
    n = F.count(F.lit(1)).over(by_item)
    return panel.select(
        "item",
        "month",
        "demand",
        (F.row_number().over(latest_first) <= F.ceil(n * F.lit(test_fraction) - F.lit(1e-9))).alias("is_test"),
    )


def forecast_horizon(items: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Months to predict per item: the holdout (``'test'``) and the following months (``'ahead'``)."""
    test = F.transform(
        F.sequence(F.lit(1), F.lit(cal.test_months)),
        lambda s: F.struct(F.lit("test").alias("horizon"), s.alias("step"), F.add_months(F.lit(cal.split), s - 1).alias("month")),
    )
    ahead = F.transform(
        F.sequence(F.lit(1), F.lit(cal.ahead_months)),
        lambda s: F.struct(
            F.lit("ahead").alias("horizon"), s.alias("step"), F.add_months(F.lit(cal.ahead_start), s - 1).alias("month")
        ),
    )
    return (
        items.select("item")
        .distinct()
        .select("item", F.explode(F.concat(test, ahead)).alias("_h"))
        .select("item", "_h.month", "_h.horizon", "_h.step")
    )


def linear_trend(panel: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Least-squares line on the training months per item, predicting the holdout months.

    The normal equations are solved from five sums per item (a partial
    aggregate).  For whole-unit demand the sums are exact, so the fit does not
    depend on how rows are spread over partitions.  A constant series has slope 0
    and predicts its constant.
    """
    t = month_index("month", cal).cast("double")
    y = F.col("demand").cast("double")
    train = panel.where(F.col("month") < F.lit(cal.split))
    sums = train.groupBy("item").agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        F.sum(t).alias("_st"),
        F.sum(t * t).alias("_stt"),
        F.sum(y).alias("_sy"),
        F.sum(t * y).alias("_sty"),
    )
    n, st, stt, sy, sty = (F.col(c) for c in ("_n", "_st", "_stt", "_sy", "_sty"))
    slope = F.try_divide(n * sty - st * sy, n * stt - st * st)
    coef = sums.select(
        "item", slope.alias("_b"), (sy / n).alias("_mean"), ((sy - slope * st) / n).alias("_a")
    )
    steps = F.sequence(F.lit(cal.n_months - cal.test_months), F.lit(cal.n_months - 1))
    return coef.select("item", "_a", "_b", "_mean", F.explode(steps).alias("_t")).select(
        "item",
        F.add_months(F.lit(cal.start), F.col("_t")).alias("month"),
        F.when(F.col("_b").isNull(), F.col("_mean"))
        .otherwise(F.col("_a") + F.col("_b") * F.col("_t").cast("double"))
        .alias("forecast"),
    )


def item_series(panel: DataFrame, value: str = "demand") -> DataFrame:
    """``(item, y)`` with ``y`` the item's values in month order (one bounded array per item)."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col("month"), F.col(value).cast("double").alias("v"))))
    return panel.groupBy("item").agg(F.transform(ordered, lambda s: s["v"]).alias("y"))


def series_partitions(df: DataFrame, partitions: int | None = None) -> int:
    """Partition count for per-item work: the session's shuffle partitions unless given."""
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def spread_series(panel: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(item, y)`` rows spread over an explicit number of partitions for CPU-heavy per-item work.

    The aggregate that builds the arrays is already partitioned by item, so a
    plain ``repartition(n, "item")`` would be dropped and adaptive execution would
    coalesce the small but CPU-heavy result into a few tasks.  Partitioning on a
    hash expression keeps an exchange with a fixed partition count.
    """
    series = item_series(panel)
    n = series_partitions(panel, partitions)
    return series.repartition(n, F.xxhash64(F.col("item"), F.lit(n)))


def _lit(x: float) -> str:
    return repr(float(x))


def holt_winters_state(
    y: str,
    n_fit: int | str,
    alpha: float,
    beta: float,
    gamma: float,
    period: int = 12,
    keep_fit: bool = False,
    finish: str | None = None,
) -> F.Column:
    """Struct ``(l, b, s, t, fit)`` after smoothing the first ``n_fit`` values (a number or a column) of array column ``y``.

    Start: level = mean of the first period, slope = (mean of the second period -
    level) / period, seasonal_j = y_j - level.  ``s`` holds the last ``period``
    seasonal terms, ``s_t`` at position ``(t - 1) mod period``; with ``keep_fit``,
    ``fit`` holds the one-step fitted values ``l_(t-1) + b_(t-1) + s_(t-period)``
    for ``t = 1..n_fit`` (otherwise it stays empty).  ``finish`` is an optional
    lambda over the final state (``st -> ...``); results derived from the state
    belong there, because Catalyst inlines a state column into every reference
    and would rerun the recursion for each one.
    """
    a, b, g, m = _lit(alpha), _lit(beta), _lit(gamma), int(period)
    ca, cb, cg = _lit(1.0 - alpha), _lit(1.0 - beta), _lit(1.0 - gamma)
    first = f"slice({y}, 1, {m})"
    second = f"slice({y}, {m + 1}, {m})"
    l0 = f"(aggregate({first}, cast(0 as double), (acc, x) -> acc + x) / {m}.0)"
    m2 = f"(aggregate({second}, cast(0 as double), (acc, x) -> acc + x) / {m}.0)"
    init = (
        f"named_struct('l', {l0}, 'b', ({m2} - {l0}) / {m}.0, "
        f"'s', transform({first}, x -> x - {l0}), 't', 0, 'fit', cast(array() as array<double>))"
    )
    idx = f"(st.t % {m})"
    sprev = f"element_at(st.s, {idx} + 1)"
    l_new = f"({a} * (v - {sprev}) + {ca} * (st.l + st.b))"
    merge = (
        f"(st, v) -> named_struct("
        f"'l', {l_new}, "
        f"'b', {b} * ({l_new} - st.l) + {cb} * st.b, "
        f"'s', transform(st.s, (x, i) -> if(i = {idx}, {g} * (v - st.l - st.b) + {cg} * x, x)), "
        f"'t', st.t + 1, "
        + (f"'fit', concat(st.fit, array(st.l + st.b + {sprev})))" if keep_fit else "'fit', st.fit)")
    )
    tail = f", {finish}" if finish else ""
    return F.expr(f"aggregate(slice({y}, 1, {n_fit}), {init}, {merge}{tail})")


def holt_winters_forecasts(n_fit: int | str, steps: int, period: int = 12) -> str:
    """``finish`` lambda giving ``l_n + h * b_n + s_(n - period + 1 + (h - 1) mod period)`` for ``h = 1..steps``."""
    m = int(period)
    return (
        f"st -> transform(sequence(1, {int(steps)}), h -> st.l + h * st.b"
        f" + element_at(st.s, cast(({n_fit} + h - 1) % {m} as int) + 1))"
    )


def holt_winters_fixed(
    panel: DataFrame,
    cal: Calendar = DEFAULT_CALENDAR,
    alpha: float = 0.3,
    beta: float = 0.1,
    gamma: float = 0.2,
    period: int = 12,
    fit_months: int | None = None,
    steps: int | None = None,
    floor: float | None = None,
) -> DataFrame:
    """Additive Holt-Winters at fixed weights: ``(item, month, forecast)`` after the fit window.

    By default the model is fitted on the training months and predicts the
    holdout; pass ``fit_months=cal.n_months`` and ``steps=cal.ahead_months`` to
    forecast the months after the panel.  Forecasts are not clipped unless a
    ``floor`` is given (for example 0 for demand that cannot be negative).
    """
    n_fit = cal.n_months - cal.test_months if fit_months is None else fit_months
    h = cal.test_months if steps is None else steps
    series = spread_series(panel)
    finish = holt_winters_forecasts(n_fit, h, period)
    fc = series.select("item", holt_winters_state("y", n_fit, alpha, beta, gamma, period, finish=finish).alias("_fc"))
    out = fc.select("item", F.posexplode("_fc").alias("_h", "forecast")).select(
        "item", F.add_months(F.lit(cal.start), F.lit(n_fit) + F.col("_h")).alias("month"), "forecast"
    )
    if floor is not None:
        out = out.withColumn("forecast", F.greatest(F.col("forecast"), F.lit(float(floor))))
    return out


def holt_winters_fitted(
    panel: DataFrame,
    cal: Calendar = DEFAULT_CALENDAR,
    alpha: float = 0.3,
    beta: float = 0.1,
    gamma: float = 0.2,
    period: int = 12,
) -> DataFrame:
    """One-step fitted values ``(item, month, fitted)`` of the model run over all panel months."""
    series = spread_series(panel)
    fit = holt_winters_state("y", cal.n_months, alpha, beta, gamma, period, keep_fit=True, finish="st -> st.fit")
    state = series.select("item", fit.alias("_fit"))
    return state.select("item", F.posexplode("_fit").alias("_t", "fitted")).select(
        "item", F.add_months(F.lit(cal.start), F.col("_t")).alias("month"), "fitted"
    )


def forecast_ranges(
    panel: DataFrame, ahead: DataFrame, cal: Calendar = DEFAULT_CALENDAR, alpha: float = 0.3, beta: float = 0.1, gamma: float = 0.2,
    period: int = 12, level: float = 0.95,
) -> DataFrame:
    """``(item, month, forecast, lo, hi)``: the range that holds demand in a share ``level`` of all cases.

    ``ahead`` has the model's forecasts for the months after the panel.  The spread of the first month is that
    of the one-step errors after the first period; later months add what earlier errors carry on in level and
    trend, so ranges never narrow.
    """
    fitted = holt_winters_fitted(panel, cal, alpha, beta, gamma, period).where(F.col("month") >= F.add_months(F.lit(cal.start), period))
    error = F.col("demand") - F.col("fitted")
    sigma = fitted.join(panel.select("item", "month", "demand"), ["item", "month"]).groupBy("item").agg(F.sqrt(F.avg(error * error)).alias("_sigma"))
    carried = [sum((alpha * (1 + beta * j)) ** 2 for j in range(1, h)) for h in range(1, cal.ahead_months + 1)]
    growth = F.get(F.array(*[F.lit(math.sqrt(1 + c)) for c in carried]), F.months_between("month", F.lit(cal.ahead_start)).cast("int"))
    reach = F.lit(NormalDist().inv_cdf((1 + level) / 2)) * F.col("_sigma") * growth
    return ahead.join(sigma, "item").select(
        "item", "month", "forecast", (F.col("forecast") - reach).alias("lo"), (F.col("forecast") + reach).alias("hi")
    )


def sparse_forecast(panel: DataFrame, step: float = 0.1) -> DataFrame:
    """``(item, demand_chance, demand_size, monthly_forecast)`` for items that sell only now and then.

    The chance of demand in a month and its size are smoothed apart, from the first month with demand on: each
    month moves the chance by ``step`` towards 1 or 0, and each month with demand moves the size.  An item that
    stopped selling fades out; one that never sold has zeros.
    """
    none = F.lit(None).cast("double")

    def month(state: Column, demand: Column) -> Column:
        sold = demand > 0
        chance = F.when(sold & state["chance"].isNull(), 1.0).otherwise(state["chance"] + F.lit(step) * (sold.cast("double") - state["chance"]))
        size = F.when(~sold, state["size"]).otherwise(F.coalesce(state["size"] + F.lit(step) * (demand - state["size"]), demand))
        return F.struct(chance.alias("chance"), size.alias("size"))

    state = F.aggregate("y", F.struct(none.alias("chance"), none.alias("size")), month)
    smoothed = item_series(panel).select("item", state.alias("_s")).select(
        "item", F.coalesce("_s.chance", F.lit(0.0)).alias("demand_chance"), F.coalesce("_s.size", F.lit(0.0)).alias("demand_size")
    )
    return smoothed.withColumn("monthly_forecast", F.col("demand_chance") * F.col("demand_size"))


def rolling_backtest(
    panel: DataFrame, first: int, last: int, cal: Calendar = DEFAULT_CALENDAR, alpha: float = 0.3, beta: float = 0.1, gamma: float = 0.2,
    period: int = 12, steps: int = 12,
) -> DataFrame:
    """``(item, model, origin, mad, mse, bias)``: both exact models fitted on the first ``first`` to ``last`` months.

    Each fit forecasts the ``steps`` months after its origin, the last month that it sees.  All fits of an item
    come from one array of its demand, so the panel is shuffled once, however many origins there are.
    """
    fits = spread_series(panel).select("item", "y", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("n"))
    n = F.col("n").cast("double")
    months = F.transform(F.slice("y", F.lit(1), F.col("n")), lambda y, i: F.struct(y.alias("y"), (i * y).alias("ty")))
    start = F.struct(F.lit(0.0).alias("y"), F.lit(0.0).alias("ty"))
    ahead = F.sequence(F.col("n"), F.col("n") + F.lit(steps - 1))

    def line(sums: Column) -> Column:
        t, tt = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
        slope = (n * sums["ty"] - t * sums["y"]) / (n * tt - t * t)
        return F.transform(ahead, lambda at: (sums["y"] - slope * t) / n + slope * at)

    trend = F.aggregate(months, start, lambda s, m: F.struct((s["y"] + m["y"]).alias("y"), (s["ty"] + m["ty"]).alias("ty")), line)
    smooth = holt_winters_state("y", "n", alpha, beta, gamma, period, finish=holt_winters_forecasts("n", steps, period))
    models = F.array(F.struct(F.lit("linear_trend").alias("model"), trend.alias("f")), F.struct(F.lit("holt_winters").alias("model"), smooth.alias("f")))
    errors = F.zip_with(F.slice("y", F.col("n") + F.lit(1), F.lit(steps)), "m.f", lambda actual, forecast: actual - forecast)
    scored = fits.select("item", "y", "n", F.explode(models).alias("m")).select(
        "item", "m.model", F.add_months(F.lit(cal.start), F.col("n") - 1).alias("origin"), F.explode(errors).alias("e")
    )
    return scored.groupBy("item", "model", "origin").agg(
        F.avg(F.abs("e")).alias("mad"), F.avg(F.col("e") * F.col("e")).alias("mse"), F.avg("e").alias("bias")
    )
