"""Text helpers for pack-size strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits only: pack text such as '8X36', 'CS OF 6' or "12'S".
DIGIT_RUN = r"([0-9]+)"


def has_digit(col: Column | str) -> Column:
    """True when the text holds a digit 0-9; null text gives null (treated as false by filters)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("[0-9]")


def first_digit_run(col: Column | str) -> Column:
    """Integer value of the first maximal run of digits ('8X36' -> 8, '012' -> 12), else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, DIGIT_RUN, 1).try_cast("int")
