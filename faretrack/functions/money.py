"""Money arithmetic: cent rounding and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(amount: Column) -> Column:
    """Round to cents, half away from zero, on the value scaled to cents.

    Scaling first keeps doubles such as 1.005 (stored as 1.00499...) on the
    side their binary value lies, as SQL engines that round doubles do.
    """
    return F.round(amount * 100) / 100


def round_to(amount: Column, places: int) -> Column:
    """Round half away from zero to the given decimal places, scaled first."""
    scale = 10 ** places
    return F.round(amount * scale) / scale


def cents(amount: Column) -> Column:
    """An amount already in cents as a whole number, for exact sums."""
    return F.round(amount * 100).cast("long")


def sum_money(amount: Column) -> Column:
    """Exact sum of cent amounts; 0 when every amount is null."""
    return (F.coalesce(F.sum(cents(amount)), F.lit(0)) / 100).cast("double")
