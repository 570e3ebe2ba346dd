"""Calendar parts are taken in UTC whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faretrack.functions import timeparts as tp


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Bangkok"])
def test_utc_parts_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 2026-03-01 was a Sunday; 23:30 UTC is already Monday in Bangkok and still Sunday in New York.
        moment = dt.datetime(2026, 3, 1, 23, 30, 15, tzinfo=dt.timezone.utc)
        row = (spark.range(1).select(F.lit(moment).alias("ts"))
               .select(tp.utc_hour(F.col("ts")).alias("h"), tp.utc_day_of_week(F.col("ts")).alias("dow"),
                       tp.utc_weekday(F.col("ts")).alias("wd"), tp.utc_date(F.col("ts")).alias("d"),
                       F.unix_seconds(tp.utc_floor(F.col("ts"), 3600)).alias("hour_start"),
                       F.unix_seconds(tp.parse_utc(F.lit("2026-03-01 23:30:15"))).alias("parsed"))
               .first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.h, row.dow, row.wd, row.d) == (23, 1, 6, dt.date(2026, 3, 1))
    assert row.hour_start == int(dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp())
    assert row.parsed == int(moment.timestamp())
