"""Scalar expressions: half-even rounding, pack sizes, sheet dates and numbers."""

from __future__ import annotations

import datetime as dt

from demandlab.functions import first_digit_run, rnd, round_half_even_long


def test_rounding_matches_numpy_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (0.545,), (0.575,), (1.015,), (-2.5,), (None,)], "x double")
    rows = df.select(rnd("x", 0).alias("r0"), rnd("x", 2).alias("r2"), round_half_even_long("x").alias("n")).collect()
    assert [r.r0 for r in rows[:3]] == [0.0, 2.0, 2.0]
    assert [r.r2 for r in rows[3:6]] == [0.55, 0.57, 1.01]
    assert rows[6].n == -2 and rows[7].n is None


def test_first_digit_run(spark):
    texts = ["8X36", "12 PCS/CS", "CS OF 6", "012", "36 PCS", "12'S", "PCS", "N/A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(first_digit_run("t").alias("p")).collect()]
    assert got == [8, 12, 6, 12, 36, 12, None, None, None, None]
