"""Keeping one stored row per ride id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ascending_nulls_last(cols: list[str]) -> list[Column]:
    fields = []
    for i, c in enumerate(cols):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return fields


def dedupe_rides(rides: DataFrame, key: str = "ride_id", time: str = "timestamp") -> DataFrame:
    """One row per key: the earliest, ties broken by the other columns ascending, nulls last.

    Rows with a null key or time pass unchanged. The choice is a min over a
    struct that orders the whole row, an aggregate that merges map-side, so a
    key repeated on a third of the rows still leaves each task one candidate.
    """
    rest = [c for c in rides.columns if c not in (key, time)]
    order = F.struct(F.col(time).alias("_t"), *_ascending_nulls_last(rest),
                     F.struct(*[F.col(c) for c in rides.columns]).alias("_row"))
    keyed = rides.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    kept = keyed.groupBy(key).agg(F.min(order).alias("_best")).select("_best._row.*")
    passed = rides.where(F.col(key).isNull() | F.col(time).isNull())
    return kept.select(*rides.columns).unionByName(passed)
