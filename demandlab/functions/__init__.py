"""Column expressions shared by the operators (rounding, text and date parsing)."""

from demandlab.functions.rounding import rnd, round_half_even_long
from demandlab.functions.text import first_digit_run, has_digit

__all__ = [
    "rnd",
    "round_half_even_long",
    "first_digit_run",
    "has_digit",
]
