"""Exact percentage helpers for the quality reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator, rounded half up to two decimals, as
    decimal(5,2); 0 when the denominator is 0 or NULL.

    Computed in integer hundredths, ``(20000 n + d) div (2 d)``, so ties round
    exactly and no binary floating point is involved. The operands are decimals
    because counts of pairs, times 20000, exceed a long.
    """
    n = numerator.cast("decimal(20,0)")
    d = denominator.cast("decimal(20,0)")
    hundredths = F.call_function("div", F.lit(20000) * n + d, F.lit(2) * F.nullif(d, F.lit(0)))
    value = (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(5,2)")
    return F.when(d > 0, value).otherwise(F.lit(Decimal("0.00")).cast("decimal(5,2)"))
