"""Exact, order-independent sums of money.

Summing doubles gives results that depend on row order and partitioning.
Amounts are summed as ``decimal(38, MONEY_SCALE)`` instead (a double becomes
the decimal of its shortest text form) and only the total is turned back into
a double, so every run and every partitioning gives the same bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 10
MONEY_TYPE = f"decimal(38,{MONEY_SCALE})"


def as_money(value: Column) -> Column:
    """A double amount as an exact decimal; NaN counts as null."""
    return F.nanvl(value, F.lit(None).cast("double")).cast(MONEY_TYPE)


def exact_sum(value: Column) -> Column:
    """Sum of non-null amounts as a double, null when there are none."""
    return F.sum(as_money(value)).cast("double")


def mean_of(total: Column, n: Column) -> Column:
    """Mean from an exact total and its count; null when the count is 0."""
    return F.try_divide(total, n.cast("double"))
