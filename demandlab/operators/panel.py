"""The gap-free monthly demand panel.

``monthly_totals`` sums clean lines per item and month.  ``month_spine`` pairs
every item with every month of the analysis window (a generator, not a cross
join), and ``densify`` left-joins the totals onto it and zero-fills each measure
separately, so a month whose piece counts were all missing keeps its revenue.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.operators.clean import encode_items, kept_lines, line_order_key, number_descriptions
from demandlab.session import materialize


@dataclass(frozen=True)
class Calendar:
    """Analysis window: ``n_months`` months from ``start``; the last ``test_months`` are the holdout."""

    start: dt.date = dt.date(2019, 1, 1)
    n_months: int = 60
    test_months: int = 12
    ahead_months: int = 12

    @property
    def end(self) -> dt.date:
        """First day of the last panel month."""
        return add_months(self.start, self.n_months - 1)

    @property
    def split(self) -> dt.date:
        """First day of the first holdout month."""
        return add_months(self.start, self.n_months - self.test_months)

    @property
    def ahead_start(self) -> dt.date:
        """First day of the first month after the panel."""
        return add_months(self.start, self.n_months)

    def train_label(self) -> str:
        """Label of the training years, such as ``'2019-2022'``."""
        last = add_months(self.split, -1)
        return f"{self.start.year}-{last.year}" if last.year != self.start.year else str(self.start.year)

    def test_label(self) -> str:
        """Label of the holdout, such as ``'2023'``."""
        last = self.end
        return str(self.split.year) if last.year == self.split.year else f"{self.split.year}-{last.year}"


def add_months(d: dt.date, k: int) -> dt.date:
    """First day of the month ``k`` months after the month of ``d``."""
    m = d.year * 12 + (d.month - 1) + k
    return dt.date(m // 12, m % 12 + 1, 1)


DEFAULT_CALENDAR = Calendar()


def month_index(month_col: str, cal: Calendar) -> F.Column:
    """0-based month number counted from the calendar start."""
    c = F.col(month_col)
    return ((F.year(c) - cal.start.year) * 12 + F.month(c) - cal.start.month).cast("int")


def monthly_totals(clean: DataFrame, key: str = "item") -> DataFrame:
    """Sum of pieces (0 when all are missing) and of amount per key and sale month."""
    return (
        clean.where(F.col("sale_date").isNotNull())
        .groupBy(key, F.trunc("sale_date", "month").alias("month"))
        .agg(
            F.coalesce(F.sum("n_piece"), F.lit(0.0)).alias("demand"),
            F.sum("amount").alias("amount"),
        )
    )


def month_spine(items: DataFrame, cal: Calendar = DEFAULT_CALENDAR, key: str = "item") -> DataFrame:
    """Every item paired with every month of the calendar."""
    months = F.sequence(F.lit(cal.start), F.lit(cal.end), F.expr("interval 1 month"))
    return items.select(key).distinct().select(key, F.explode(months).alias("month"))


def densify(spine: DataFrame, totals: DataFrame, key: str = "item") -> DataFrame:
    """Left-join totals onto the spine and zero-fill demand and amount separately."""
    t = totals.select(key, "month", "demand", "amount")
    return spine.join(t, [key, "month"], "left").select(
        key,
        "month",
        F.coalesce(F.col("demand"), F.lit(0.0)).alias("demand"),
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("amount"),
    )


def monthly_panel(clean: DataFrame, dictionary: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Dense ``(item, month, demand, amount)`` panel over the calendar for every dictionary item.

    The date filter is written explicitly so it reaches the scan; items come from
    the dictionary, so an item selling only outside the window still gets rows.
    """
    in_window = clean.where((F.col("sale_date") >= F.lit(cal.start)) & (F.col("sale_date") < F.lit(cal.ahead_start)))
    return densify(month_spine(dictionary, cal), monthly_totals(in_window))


def totals_from_lines(lines: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(monthly totals, dictionary)`` straight from exported lines, scanning them once.

    Kept lines are reduced to one row per description and sale month holding
    the piece and amount sums and the order key of the month's first line.
    That table (descriptions x months, small) is written once; the dictionary
    numbers descriptions by their earliest first row, and the totals take their
    item id from it, so no line-level join is needed.
    """
    kept = kept_lines(lines, aliases)
    by_month = materialize(
        kept.groupBy("item_desc", F.trunc("sale_date", "month").alias("month")).agg(
            F.sum("n_piece").alias("_pieces"),
            F.sum("amount").alias("_amount"),
            F.min(line_order_key()).alias("_first"),
        )
    )
    dictionary = number_descriptions(by_month.groupBy("item_desc").agg(F.min("_first").alias("_first")))
    totals = by_month.where(F.col("month").isNotNull()).join(
        dictionary.select(F.col("item_desc").alias("_desc"), "item"), F.col("item_desc").eqNullSafe(F.col("_desc"))
    ).select(
        "item",
        "month",
        F.coalesce(F.col("_pieces"), F.lit(0.0)).alias("demand"),
        F.col("_amount").cast("decimal(28,2)").alias("amount"),
    )
    return totals, dictionary


def panel_from_lines(lines: DataFrame, aliases: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> tuple[DataFrame, DataFrame]:
    """``(panel, dictionary)`` from exported lines; equals ``monthly_panel(*clean_lines(lines, aliases))``."""
    totals, dictionary = totals_from_lines(lines, aliases)
    return panel_from_totals(totals, dictionary, cal), dictionary


def panel_from_totals(totals: DataFrame, dictionary: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Dense panel of every dictionary item from monthly totals of any months."""
    in_window = totals.where((F.col("month") >= F.lit(cal.start)) & (F.col("month") <= F.lit(cal.end)))
    return densify(month_spine(dictionary, cal), in_window)


def panel_dimensions(panel: DataFrame) -> DataFrame:
    """Distinct items, distinct months, rows and zero-demand rows of a panel."""
    return panel.agg(
        F.count_distinct("item").alias("items"),
        F.count_distinct("month").alias("months"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("demand") == 0).alias("zero_rows"),
    )


def label_periods(panel: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Add ``period``: the holdout label from the split month on, the training label before."""
    return panel.withColumn(
        "period",
        F.when(F.col("month") >= F.lit(cal.split), F.lit(cal.test_label())).otherwise(F.lit(cal.train_label())),
    )


def excluded_items(dictionary: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Items whose description equals a listed exclusion exactly."""
    listed = exclusions.select("item_desc").distinct()
    return dictionary.join(listed, "item_desc", "left_semi").select("item")


def forecast_items(panel: DataFrame, dictionary: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Panel rows of items not listed as excluded from forecasting."""
    return panel.join(excluded_items(dictionary, exclusions), "item", "left_anti")


def flag_excluded(df: DataFrame, dictionary: DataFrame, exclusions: DataFrame, out: str = "excluded") -> DataFrame:
    """Add a boolean ``out`` telling whether each row's item is excluded from forecasting."""
    flags = excluded_items(dictionary, exclusions).withColumn(out, F.lit(True))
    return df.join(flags, "item", "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def select_items(panel: DataFrame, items: DataFrame | list[str], exclude: bool = False) -> DataFrame:
    """Panel rows of the given items (a list or a DataFrame with ``item``), or of all others with ``exclude``.

    A DataFrame of items becomes a semi or anti join, so the list never passes
    through the driver; a short Python list becomes an ``isin`` filter.
    """
    if isinstance(items, list):
        cond = F.col("item").isin(items)
        return panel.where(~cond if exclude else cond)
    return panel.join(items.select("item").distinct(), "item", "left_anti" if exclude else "left_semi")


def resample_monthly(panel: DataFrame, value: str = "demand") -> DataFrame:
    """Sum ``value`` into calendar-month buckets labelled by the month's last day."""
    return panel.groupBy("item", F.last_day("month").alias("month_end")).agg(F.sum(value).alias(value))


def department_totals(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(item, month, department, demand, amount)`` of clean lines; departments count in upper case, without trailing blanks.

    Lines are summed by description before the dictionary is joined, so only sums are shuffled.
    """
    totals = kept.groupBy(
        "item_desc", F.trunc("sale_date", "month").alias("month"), F.rtrim(F.upper("department")).alias("department")
    ).agg(F.coalesce(F.sum("n_piece"), F.lit(0.0)).alias("demand"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
    return encode_items(totals, dictionary).select("item", "month", "department", "demand", "amount")
