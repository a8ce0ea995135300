"""Descriptive demand reports over the monthly panel.

All reports group by item (and period or calendar month); per-item windows see
one item's months only, so they stay bounded by the panel length.  Reports that
rank every item use :func:`demandlab.operators.ordering.global_order`.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.rounding import rnd
from demandlab.operators.ordering import global_order
from demandlab.operators.panel import DEFAULT_CALENDAR, Calendar, add_months, flag_excluded, label_periods
from demandlab.session import ship_code_by_value

# The distinct resamples of n values number C(2n - 1, n): 126 for 5 years, 6,435 for 8.
MAX_BOOTSTRAP_YEARS = 8


def period_volatility(panel: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Sample standard deviation of monthly demand per item and period, to 2 places."""
    return (
        label_periods(panel, cal)
        .groupBy("item", "period")
        .agg(rnd(F.stddev_samp("demand"), 2).alias("std"))
    )


def volatility(panel: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Training and holdout volatility side by side, one row per item."""
    return period_volatility(panel, cal).groupBy("item").agg(
        F.max(F.when(F.col("period") == cal.train_label(), F.col("std"))).alias("std_train"),
        F.max(F.when(F.col("period") == cal.test_label(), F.col("std"))).alias("std_test"),
    )


def volatility_report(panel: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Training and holdout volatility per item, ranked by their rounded difference, descending."""
    diff = F.col("std_test") - F.col("std_train")
    return global_order(volatility(panel, cal), [diff.desc(), F.col("item")]).select(
        "item", "std_train", "std_test", F.col("rank").cast("int").alias("rank")
    )


def zero_months(panel: DataFrame) -> DataFrame:
    """Months with demand exactly 0 per item and their share of the item's panel months in percent."""
    counts = panel.groupBy("item").agg(
        F.count_if(F.col("demand") == 0).alias("zero_months"),
        F.count(F.lit(1)).alias("_months"),
    )
    return counts.select(
        "item",
        F.col("zero_months").cast("long").alias("zero_months"),
        rnd(F.lit(100.0) * F.col("zero_months") / F.col("_months"), 2).alias("zero_pct"),
    )


def zero_demand_share(panel: DataFrame) -> DataFrame:
    """Zero-demand months and share per item, ranked by the share, descending."""
    return global_order(zero_months(panel), [F.col("zero_pct").desc(), F.col("item")]).select(
        "item", "zero_months", "zero_pct", F.col("rank").cast("int").alias("rank")
    )


def sparse_items(panel: DataFrame, min_zero_pct: float = 75.0) -> DataFrame:
    """Items whose zero-demand share is at least ``min_zero_pct`` percent."""
    return zero_months(panel).where(F.col("zero_pct") >= min_zero_pct)


def revenue_share(panel: DataFrame) -> DataFrame:
    """Revenue per item and its unrounded fraction of total revenue.

    The total is a scalar subquery, computed once and broadcast as a value.
    """
    per_item = panel.groupBy("item").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
    total = per_item.select(F.sum("amount").cast("double")).scalar()
    return per_item.withColumn("share", F.try_divide(F.col("amount").cast("double"), total))


def pareto(panel: DataFrame) -> DataFrame:
    """Items by revenue, descending (ties by item), with share and running share in percent."""
    shares = revenue_share(panel)
    total = shares.select(F.sum("amount").cast("double")).scalar()
    ordered = global_order(
        shares,
        [F.col("amount").desc(), F.col("item")],
        running={"_cum": F.col("amount")},
    )
    cum_pct = rnd(F.try_divide(F.lit(100.0) * F.col("_cum").cast("double"), total), 1)
    return ordered.select("item", "amount", "share", cum_pct.alias("cum_share_pct"), F.col("rank").cast("int").alias("rank"))


def month_profile(panel: DataFrame) -> DataFrame:
    """Mean demand per item and calendar month across the panel years."""
    return panel.groupBy("item", F.month("month").alias("month_of_year")).agg(F.avg("demand").alias("mean_demand"))


def resample_counts(n: int) -> tuple[np.ndarray, np.ndarray]:
    """All distinct resamples of ``n`` values as counts per value, and the probability of each."""
    if not 1 <= n <= MAX_BOOTSTRAP_YEARS:
        raise ValueError(f"the bootstrap handles 1 to {MAX_BOOTSTRAP_YEARS} values a group, not {n}")
    picks = list(itertools.combinations_with_replacement(range(n), n))
    counts = np.array([np.bincount(p, minlength=n) for p in picks])
    orders = [math.factorial(n) // math.prod(math.factorial(int(c)) for c in row) for row in counts]
    return counts, np.array(orders) / n**n


def bootstrap_bounds(values: np.ndarray, shares: tuple[float, float], n_boot: int, seed: int) -> np.ndarray:
    """Bounds of the bootstrap mean for every row of ``values``, one column per share.

    The ``n_boot`` draws are spread evenly over the distribution of the mean, one in each of
    ``n_boot`` equal slices at a place that ``seed`` gives, so a bound is never further than one
    slice from the exact percentile.
    """
    counts, prob = resample_counts(values.shape[1])
    means = values @ (counts.T / values.shape[1])
    order = np.argsort(means, axis=1, kind="stable")
    cumulative = np.cumsum(prob[order], axis=1)
    offset = np.random.default_rng(seed).random()
    out = []
    for share in shares:
        draw = (max(1, math.ceil(round(n_boot * share, 9))) - 1 + offset) / n_boot
        at = np.minimum((cumulative < draw).sum(axis=1), means.shape[1] - 1)
        out.append(means[np.arange(len(means)), order[np.arange(len(means)), at]])
    return np.clip(np.column_stack(out), values.min(axis=1)[:, None], values.max(axis=1)[:, None])


def month_profile_ci(
    panel: DataFrame,
    level: float = 0.95,
    n_boot: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Calendar-month mean with a percentile bootstrap interval.

    Each ``(item, month_of_year)`` group holds one value per panel year (a bounded array).
    Draws depend only on the seed and the sorted values, never on partitioning or row order.
    """
    shares = ((1 - level) / 2, (1 + level) / 2)
    grouped = panel.groupBy("item", F.month("month").alias("month_of_year")).agg(
        F.avg("demand").alias("mean_demand"),
        F.array_sort(F.collect_list("demand")).alias("_vals"),
    )

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bounds = np.empty((len(pdf), 2))
            lengths = pdf["_vals"].map(len).to_numpy()
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                bounds[rows] = bootstrap_bounds(np.stack(pdf["_vals"].to_numpy()[rows]).astype(float), shares, n_boot, seed)
            yield pdf[["item", "month_of_year", "mean_demand"]].assign(lo=bounds[:, 0], hi=bounds[:, 1])

    ship_code_by_value()
    schema = "item string, month_of_year int, mean_demand double, lo double, hi double"
    return grouped.mapInPandas(kernel, schema)


def centered_trend(panel: DataFrame, period: int = 12) -> DataFrame:
    """Centred 2 x ``period`` moving average per item; null for the first and last half-period."""
    half = period // 2
    w = Window.partitionBy("item").orderBy("month")
    inner = F.sum("demand").over(w.rowsBetween(-(half - 1), half - 1))
    edge_lo = F.lag("demand", half).over(w)
    edge_hi = F.lead("demand", half).over(w)
    trend = (inner + F.lit(0.5) * edge_lo + F.lit(0.5) * edge_hi) / F.lit(float(period))
    return panel.select("item", "month", "demand", trend.alias("trend"))


def _ordered_mean(pairs: F.Column) -> F.Column:
    """Mean of the ``x`` fields of a struct array, summed left to right after sorting by the first field."""
    xs = F.transform(F.sort_array(pairs), lambda s: s["x"])
    return F.aggregate(xs, F.lit(0.0), lambda acc, v: acc + v) / F.size(xs)


def _seasonal_indices(trended: DataFrame) -> DataFrame:
    """``(item, month_of_year, seasonal)``: per-month mean detrended demand, centred to sum to 0.

    Both means add their terms in month order, so the indices are the same on
    every partitioning, bit for bit.
    """
    raw = (
        trended.where(F.col("trend").isNotNull())
        .groupBy("item", F.month("month").alias("month_of_year"))
        .agg(F.collect_list(F.struct(F.col("month"), (F.col("demand") - F.col("trend")).alias("x"))).alias("_d"))
        .select("item", "month_of_year", _ordered_mean(F.col("_d")).alias("_raw"))
    )
    level = raw.groupBy("item").agg(
        _ordered_mean(F.collect_list(F.struct(F.col("month_of_year"), F.col("_raw").alias("x")))).alias("_level")
    )
    return raw.join(level, "item").select("item", "month_of_year", (F.col("_raw") - F.col("_level")).alias("seasonal"))


def seasonal_decompose(panel: DataFrame, period: int = 12) -> DataFrame:
    """Additive decomposition per item: trend, seasonal indices summing to 0, residual."""
    trended = centered_trend(panel, period)
    indices = _seasonal_indices(trended)
    return (
        trended.withColumn("month_of_year", F.month("month"))
        .join(indices, ["item", "month_of_year"], "left")
        .select(
            "item",
            "month",
            "trend",
            "seasonal",
            (F.col("demand") - F.col("trend") - F.col("seasonal")).alias("resid"),
        )
    )


def seasonal_profile(panel: DataFrame, period: int = 12) -> DataFrame:
    """The ``period`` seasonal indices of each item."""
    return _seasonal_indices(centered_trend(panel, period))


def item_profile(
    panel: DataFrame,
    dictionary: DataFrame,
    exclusions: DataFrame,
    cal: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """One row per item: description, volatility, intermittency, revenue rank and exclusion flag."""
    vol = volatility(panel, cal)
    zeros = zero_months(panel)
    par = pareto(panel).select("item", "amount", "share", "cum_share_pct", F.col("rank").alias("pareto_rank"))
    joined = (
        dictionary.select("item", "item_desc")
        .join(vol, "item")
        .join(zeros, "item")
        .join(par, "item")
    )
    return flag_excluded(joined, dictionary, exclusions).select(
        "item",
        "item_desc",
        "std_train",
        "std_test",
        "zero_months",
        "zero_pct",
        "amount",
        "share",
        "cum_share_pct",
        "pareto_rank",
        "excluded",
    )


def item_lifecycle(panel: DataFrame, dictionary: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """First and last month with demand per item, and whether it was launched or discontinued in the panel.

    ``launched``: no demand in the first 12 months; ``discontinued``: none in the holdout.
    An item that never had demand gets null in all four.
    """
    sold = F.when(F.col("demand") > 0, F.col("month"))
    span = panel.groupBy("item").agg(F.min(sold).alias("first_month"), F.max(sold).alias("last_month"))
    return span.join(dictionary, "item").select(
        "item",
        "item_desc",
        "first_month",
        "last_month",
        (F.col("first_month") >= F.lit(add_months(cal.start, 12))).alias("launched"),
        (F.col("last_month") < F.lit(cal.split)).alias("discontinued"),
    )
