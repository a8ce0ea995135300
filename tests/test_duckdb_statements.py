"""Every job with a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from demandlab.plans import cleaning, describing, forecasting, ingesting
from tests.oracle import assert_same_rows


def _jobs(modules):
    out = []
    for mod in modules:
        for attr in sorted(dir(mod)):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[: -len("_SQL")].lower()
            fn = getattr(mod, name, None)
            if callable(fn) and fn.__module__ == mod.__name__:
                out.append(pytest.param(fn, getattr(mod, attr), id=name))
    return out


@pytest.mark.parametrize("job, sql", _jobs((cleaning, ingesting,)))
def test_job_matches_statement_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd) >= 0


def test_panel_jobs_match_on_odd_tables(spark, odd):
    for job, sql in [
        (describing.monthly_panel, describing.MONTHLY_PANEL_SQL),
        (describing.pareto, describing.PARETO_SQL),
        (forecasting.replenishment_plan, forecasting.REPLENISHMENT_PLAN_SQL),
    ]:
        assert_same_rows(job(spark, odd), sql, odd)
