"""Rounding that matches NumPy / pandas ``round``.

Reports round by scaling the double by ``10^d``, rounding half to even and
scaling back, all in double arithmetic.  Spark's ``round`` rounds half up and
``bround`` works on the decimal form (0.575 -> 0.58), so neither matches;
``rint`` is IEEE round-half-even on the scaled double and does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(col: Column | str, places: int) -> Column:
    """``rint(x * 10^d) / 10^d`` in double arithmetic (0.575 -> 0.57, 2.5 -> 2)."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    if places == 0:
        return F.rint(c.cast("double"))
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_even_long(col: Column | str) -> Column:
    """Nearest integer, halves to even, as ``bigint``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c.cast("double")).cast("long")
