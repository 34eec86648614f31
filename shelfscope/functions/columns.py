"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and is safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratios computed from doubles are compared and ranked after rounding to this
# many decimals, so that values equal in exact arithmetic compare equal.
COMPARE_DECIMALS = 12


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL on a zero or NULL denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def rounded(c) -> Column:
    """A double rounded for exact comparisons (see ``COMPARE_DECIMALS``)."""
    return F.round(_col(c).cast("double"), COMPARE_DECIMALS)


def count_where(condition: Column) -> Column:
    """Number of rows for which ``condition`` is true, as a bigint."""
    return F.count_if(condition).cast("bigint")


def half_even(c) -> Column:
    """Round to the nearest integer, ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(c).cast("double"), 0).cast("int")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
