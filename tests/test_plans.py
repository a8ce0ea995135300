"""Plan shape and hot-key behaviour of the main jobs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from demandlab.operators import clean as C
from demandlab.operators import panel as P
from demandlab.plans import describing, forecasting
from demandlab.plans.common import inputs
from demandlab.sources.tables import ITEM_ALIASES, REPORT_LINES, read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _clean_lines(spark, folder):
    return inputs(spark, folder).clean()[0]


@pytest.mark.parametrize(
    "job",
    [
        _clean_lines,
        describing.monthly_panel,
        describing.pareto,
        forecasting.replenishment_plan,
    ],
)
def test_no_pairwise_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    lines = read_table(spark, sf001, "report_lines")
    kept = C.kept_lines(lines, read_table(spark, sf001, "item_aliases")).where("sale_date >= DATE'2019-01-01'")
    plan = _plan(kept.groupBy("item_desc").count())
    scan = next(line for line in plan.split("\n") if "report_lines.parquet" in line)
    assert "IsNotNull(sale_date)" in scan and "IsNotNull(amount)" in scan
    assert "GreaterThanOrEqual(sale_date,2019-01-01)" in scan
    assert "department" not in scan and "line_id" not in scan


def test_fused_panel_equals_two_step_panel(spark, odd):
    lines = read_table(spark, odd, "report_lines")
    aliases = read_table(spark, odd, "item_aliases")
    fused, fused_dict = P.panel_from_lines(lines, aliases)
    clean, dictionary = C.clean_lines(lines, aliases)
    two_step = P.monthly_panel(clean, dictionary)
    assert sorted(fused.collect()) == sorted(two_step.collect())
    assert sorted(fused_dict.collect(), key=str) == sorted(dictionary.collect(), key=str)


def test_hot_description_holding_a_third_of_rows(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        desc = "HOT ITEM" if i % 3 == 0 else f"ITEM {rnd.randint(1, 200)}"
        day = dt.date(2019, 1, 1) + dt.timedelta(days=rnd.randint(0, 1825))
        pieces = None if i % 4 == 0 else float(rnd.randint(-2, 30))
        rows.append((i, dt.datetime(2024, 1, 1), day, desc, "12 PCS", 2.0, pieces, Decimal(f"{rnd.randint(1, 999)}.25"), "R"))
    lines = spark.createDataFrame(rows, REPORT_LINES).repartition(7)
    aliases = spark.createDataFrame([], ITEM_ALIASES)
    panel, dictionary = P.panel_from_lines(lines, aliases)
    ids = {r.item_desc: r.item for r in dictionary.collect()}
    assert ids["HOT ITEM"] == "S-1"
    expect: dict[tuple[str, dt.date], list] = {}
    for _, _, day, desc, _, cases, pieces, amount, _ in rows:
        key = (ids[desc], dt.date(day.year, day.month, 1))
        acc = expect.setdefault(key, [0.0, Decimal("0")])
        acc[0] += pieces if pieces is not None else 12 * cases
        acc[1] += amount
    got = {(r.item, r.month): (r.demand, r.amount) for r in panel.collect() if r.demand or r.amount}
    assert got == {k: (v[0], v[1]) for k, v in expect.items() if v[0] or v[1]}
    assert panel.count() == 60 * len(ids)


def test_panel_lines_are_aggregated_without_sorting(spark, sf001):
    src = inputs(spark, sf001)
    firsts = src.kept().groupBy("item_desc").agg(F.min(C.line_order_key()).alias("first"), F.sum("amount"))
    plan = firsts._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_line_order_key_orders_like_its_columns(spark):
    # Made-up lines: equal ids, times a microsecond apart, and the hour that clocks skip in spring.
    rows = [(1, "2021-03-28 02:30:00.000001"), (1, "2021-03-28 02:30:00"), (1, "1969-12-31 23:59:59.999999"),
            (2**62, "2020-01-01 00:00:00"), (2, "1970-01-01 00:00:00"), (1, "2021-03-28 03:00:00")]
    df = spark.createDataFrame(rows, "line_id long, t string").selectExpr("line_id", "CAST(t AS TIMESTAMP_NTZ) AS loaded_at")
    got = [tuple(r) for r in df.orderBy(C.line_order_key()).collect()]
    assert got == [tuple(r) for r in df.orderBy("line_id", "loaded_at").collect()]


def test_order_plan_replay_by_hand(spark):
    """Stock 10 + 5 lasts two days; the order of day 0 arrives on day 2, after one day of lost sales."""
    import datetime as dt

    from demandlab.operators.inventory import simulate_plan

    start = dt.date(2023, 1, 1)
    plan = spark.createDataFrame([("a", 4.2, 10.0), ("b", None, 1.0), ("c", 3.0, 2.0)], "item string, eoq double, rop double")
    sold = [("a", start, 9.0), ("a", dt.date(2023, 1, 2), 8.0), ("a", dt.date(2023, 1, 3), -1.0), ("a", dt.date(2022, 12, 31), 50.0)]
    daily = spark.createDataFrame(sold, "item string, day date, demand double")
    got = {r.item: tuple(r)[1:] for r in simulate_plan(plan, daily, start, 4, arrival_days=2).collect()}
    # Day 0: 15 - 9 = 6, order. Day 1: 2 lost, order. Day 2: 5 arrive, 1 returned, 6 + 5 under way. Day 3: 11, none.
    assert got == {"a": (5, 10.0, 2, 1, 2.0, 1 - 2 / 17), "c": (3, 2.0, 0, 0, 0.0, None)}
