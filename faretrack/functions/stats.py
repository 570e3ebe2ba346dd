"""Exact order statistics without gathering a column in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ACCURACY = 10_000


def _value_at_rank(values: DataFrame, rank: int, size: int) -> float:
    """The value at a 0-based rank among ``size`` values ``v``, ascending.

    An approximate percentile proposes a value on each side of the rank, and exact counts
    tell whether one of them holds it. If not, the search goes on among the values between
    them (or beyond one, if the proposal was off). Each pass leaves out at least the proposed
    values and usually all but one in a thousand, so the search ends for any input.
    """
    v = F.col("v")
    while True:
        share = (rank + 0.5) / size
        around = [max(share - 5 / _ACCURACY, 0.0), min(share + 5 / _ACCURACY, 1.0)]
        low, high = values.agg(F.percentile_approx("v", around, _ACCURACY)).first()[0]
        found = values.agg(F.count_if(v < low).alias("below_low"), F.count_if(v <= low).alias("to_low"),
                           F.count_if(v < high).alias("below_high"), F.count_if(v <= high).alias("to_high")).first()
        if found.below_low <= rank < found.to_low:
            return low
        if found.below_high <= rank < found.to_high:
            return high
        if rank < found.below_low:
            values, size = values.where(v < low), found.below_low
        elif rank >= found.to_high:
            values, rank, size = values.where(v > high), rank - found.to_high, size - found.to_high
        else:
            values = values.where((v > low) & (v < high))
            rank, size = rank - found.to_low, found.below_high - found.to_low


def exact_median(df: DataFrame, col: str) -> float | None:
    """Median of the values that are neither null nor NaN: the middle one, or the mean of the two middle ones.

    ``df`` is read several times, so it should be a stored table.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where("v is not null and not isnan(v)")
    n = values.count()
    if n == 0:
        return None
    middle = {rank: _value_at_rank(values, rank, n) for rank in {(n - 1) // 2, n // 2}}
    return sum(middle.values()) / len(middle)
