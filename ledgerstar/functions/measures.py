"""Numeric helpers shared by facts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; null when either is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as double, null on a zero or null denominator."""
    return F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))


def per_day_rounded(annual: Column, days: int = 365) -> Column:
    """An annual integer spread over ``days`` and rounded half up to an integer.

    A plain cast would truncate; the warehouse rounds.
    """
    return F.round(annual.cast("decimal(38,6)") / F.lit(days), 0).cast("long")
