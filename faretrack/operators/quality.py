"""Data-quality grades of live rides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faretrack import config as C


def _missing() -> Column:
    return F.col("distance").isNull() | F.col("surge_multiplier").isNull()


def dq_status_expr() -> Column:
    """Three levels: missing measures, a DQ tag from the producer, or pass."""
    tag = F.coalesce(F.col("alert_trigger").contains("DQ"), F.lit(False))
    return (F.when(_missing(), F.lit(C.DQ_MISSING))
            .when(tag, F.lit(C.DQ_WARNING))
            .otherwise(F.lit(C.DQ_PASS)))


def dq_status_extended_expr() -> Column:
    """Five levels: missing, zero or negative distance, surge at the cap, short-trip tag, pass."""
    short = F.coalesce(F.col("alert_trigger").contains("DQ: SHORT"), F.lit(False))
    return (F.when(_missing(), F.lit(C.DQ_MISSING))
            .when(F.col("distance") <= 0, F.lit(C.DQ_ZERO_DISTANCE))
            .when(F.col("surge_multiplier") >= C.MAX_SURGE, F.lit(C.DQ_MAX_SURGE))
            .when(short, F.lit(C.DQ_WARNING))
            .otherwise(F.lit(C.DQ_PASS)))


def accuracy_status_expr(mape: str = "mape") -> Column:
    """CRITICAL above 50% error, WARNING above 20%, else NORMAL (also with no error)."""
    m = F.col(mape)
    return (F.when(m > C.CRITICAL_MAPE, F.lit(C.ACCURACY_CRITICAL))
            .when(m > C.WARNING_MAPE, F.lit(C.ACCURACY_WARNING))
            .otherwise(F.lit(C.ACCURACY_NORMAL)))
