"""Calendar parts of a timestamp in UTC, whatever the session time zone.

They work on epoch seconds, so a job gives the same hours and days on any
cluster setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_day_of_week(ts: Column) -> Column:
    """Day of week in UTC, Sunday = 1 to Saturday = 7."""
    return (F.pmod(F.floor(_seconds(ts) / 86400) + 4, F.lit(7)) + 1).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Day of week in UTC, Monday = 0 to Sunday = 6."""
    return F.pmod(F.floor(_seconds(ts) / 86400) + 3, F.lit(7)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(_seconds(ts) / 86400).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the fixed-width UTC bucket holding the timestamp."""
    return F.timestamp_seconds(F.floor(_seconds(ts) / seconds) * seconds)


def parse_utc(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in the given pattern read as a UTC time; null when it does not match."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))
