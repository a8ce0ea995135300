"""Properties of the panel and reports on generated lines (Hypothesis)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from demandlab.operators import describe as D
from demandlab.operators import panel as P
from demandlab.sources.tables import ITEM_ALIASES, REPORT_LINES

START = dt.date(2019, 1, 1)

line = st.tuples(
    st.sampled_from(["ALPHA", "BETA", "GAMMA", "DELTA", None]),
    st.integers(min_value=-30, max_value=1900),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=40)),
    st.integers(min_value=-500, max_value=50000),
    st.sampled_from(["12 PCS", "8X36", "CS OF 6"]),
)


def _lines(spark, rows, partitions):
    data = [
        (i, dt.datetime(2024, 1, 1), START + dt.timedelta(days=day), desc, pack, 2.0,
         None if pieces is None else float(pieces), Decimal(cents) / 100, "R")
        for i, (desc, day, pieces, cents, pack) in enumerate(rows)
    ]
    return spark.createDataFrame(data, REPORT_LINES).repartition(partitions)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(line, min_size=1, max_size=40), partitions=st.integers(min_value=1, max_value=5))
def test_panel_and_reports_properties(spark, rows, partitions):
    aliases = spark.createDataFrame([], ITEM_ALIASES)
    panel, dictionary = P.panel_from_lines(_lines(spark, rows, partitions), aliases)
    items = dictionary.count()
    got = panel.collect()
    assert len(got) == 60 * items
    pack = {"12 PCS": 12, "8X36": 8, "CS OF 6": 6}
    in_window = [(d, p, c, k) for d, day, p, c, k in rows if 0 <= day and START + dt.timedelta(days=day) < dt.date(2024, 1, 1)]
    expect_pieces = sum(p if p is not None else 2.0 * pack[k] for _, p, _, k in in_window)
    assert sum(r.demand for r in got) == expect_pieces
    assert sum(r.amount for r in got) == sum(Decimal(c) / 100 for _, _, c, _ in in_window)
    seasonal = {}
    for r in D.seasonal_profile(panel).collect():
        seasonal[r.item] = seasonal.get(r.item, 0.0) + r.seasonal
    assert all(abs(v) < 1e-6 * max(1.0, abs(expect_pieces)) for v in seasonal.values())
    par = sorted(D.pareto(panel).collect(), key=lambda r: r.rank)
    assert [r.rank for r in par] == list(range(1, items + 1))
    if sum(r.amount for r in par) > 0 and all(r.amount >= 0 for r in par):
        assert par[-1].cum_share_pct == 100.0
    again, _ = P.panel_from_lines(_lines(spark, rows, 1), aliases)
    assert sorted(again.collect()) == sorted(got)
