"""Cleaning of the raw ride export into the priced history.

The plan is narrow: one scan that reads the eleven needed columns, projections
and a filter. No shuffle happens until an export asks for sorted output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrack.config import HISTORY_COLUMNS
from faretrack.functions.values import nan_to_null, parse_plain_decimal

_DOUBLE_COLUMNS = ("distance", "surge_multiplier", "temperature", "precipIntensity")


def select_required(raw: DataFrame) -> DataFrame:
    """Keep the eleven history columns in order; a missing one is an error."""
    missing = [c for c in HISTORY_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"raw rides lack required columns: {', '.join(missing)}")
    return raw.select(*HISTORY_COLUMNS)


def epoch_to_time(seconds: Column) -> Column:
    """Epoch seconds (with a fraction) to a UTC timestamp cut to the whole second."""
    return F.timestamp_seconds(F.floor(nan_to_null(seconds)))


def parsed_price(price: Column) -> Column:
    """Price text read as a plain decimal number after trimming blanks; else null."""
    return parse_plain_decimal(price)


def normalize(raw: DataFrame) -> DataFrame:
    """Typed history columns before the price filter (P1, P2, P3)."""
    df = select_required(raw)
    exprs = []
    for name in HISTORY_COLUMNS:
        if name == "timestamp":
            exprs.append(epoch_to_time(F.col(name)).alias(name))
        elif name == "price":
            exprs.append(parsed_price(F.col(name)).alias(name))
        elif name in _DOUBLE_COLUMNS:
            exprs.append(nan_to_null(F.col(name)).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def clean_rides(raw: DataFrame) -> DataFrame:
    """The cleaning job: typed columns, then rides without a parsable price dropped.

    Zero, negative and repeated rows stay; the history keeps every quoted ride.
    """
    return normalize(raw).where(F.col("price").isNotNull())


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows loaded, dropped for a missing or unparseable price, and kept, in one pass."""
    priced = parsed_price(F.col("price")).isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(~priced).cast("long").alias("rows_dropped"),
    ).select("rows_loaded", "rows_dropped",
             (F.col("rows_loaded") - F.col("rows_dropped")).alias("rows_kept"))


def sort_by_time(history: DataFrame) -> DataFrame:
    """Global time order, missing times last; ties by id then price for a stable export."""
    return history.orderBy(F.asc_nulls_last("timestamp"), F.asc_nulls_last("id"),
                           F.asc_nulls_last("price"))


def earliest_rides(history: DataFrame, n: int = 5) -> DataFrame:
    """The n oldest rides: a top-k, planned as TakeOrderedAndProject with no full sort."""
    return (history
            .select("id", "timestamp", "price", "source")
            .orderBy(F.asc_nulls_last("timestamp"), F.asc_nulls_last("id"),
                     F.asc_nulls_last("price"))
            .limit(n))
