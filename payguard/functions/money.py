"""Exact money arithmetic: amounts travel as doubles, totals are decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"
TOTAL = "decimal(38,2)"


def money(amount: Column) -> Column:
    """An amount rounded to cents as a decimal; null for null or NaN."""
    return F.when(~F.isnan(amount), amount.try_cast(MONEY))


def money_sum(amount: Column, condition: Column | None = None) -> Column:
    """Exact total of the non-null, non-NaN amounts (0 when there are none)."""
    value = money(amount)
    if condition is not None:
        value = F.when(condition, value)
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)
