"""Jobs over the stored live-ride table: tagging, dedupe, duplicates, upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretrack import schemas
from faretrack.operators import dedupe, forecasting, reports, tagging
from faretrack.plans import artifacts
from faretrack.sources import tables


def latest_rides(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest rides of the live table, all columns."""
    return reports.latest_rides(tables.live_rides(spark, data_dir), n)


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rush-hour and daytime flags of each live ride (UTC)."""
    return tagging.calendar_flags(tables.live_rides(spark, data_dir))


def traffic_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live ride's pickup traffic level and hot-zone flag."""
    return tagging.traffic_tier(tables.live_rides(spark, data_dir), tables.pickup_points(spark, data_dir))


def weather_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear, raining or freezing at each live ride."""
    return tagging.weather_state(tables.live_rides(spark, data_dir))


def quality_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live ride's data-quality tag from its own distance and surge."""
    return tagging.quality_tag(tables.live_rides(spark, data_dir))


def weather_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rides at which the city's weather turns to rain or freezing."""
    return tagging.weather_onsets(tables.live_rides(spark, data_dir))


def compose_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live ride's alert tags recomputed from its own values, in the producer's order."""
    return tagging.compose_tags(tables.live_rides(spark, data_dir), tables.pickup_points(spark, data_dir))


def map_service_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service tier of each live ride's car class."""
    return tagging.map_service_tiers(tables.live_rides(spark, data_dir), tables.car_classes(spark, data_dir))


def tag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per alert tag and tag group; untagged rides count as normal."""
    return reports.tag_breakdown(tables.live_rides(spark, data_dir))


def duplicate_ride_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ids stored more than once, with copies, distinct versions and time span."""
    return reports.duplicate_ride_report(tables.live_rides(spark, data_dir))


def dedupe_live_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored row per ride id: the earliest; rows without id or time pass unchanged."""
    return dedupe.dedupe_rides(tables.live_rides(spark, data_dir))


def zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and the running balance of cars per UTC hour and zone."""
    return forecasting.zone_balance(dedupe_live_rides(spark, data_dir), artifacts.zoned_locations(spark, data_dir))


def approx_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct ride ids per UTC day and pickup, from the live table."""
    return reports.approx_distinct_rides(tables.live_rides(spark, data_dir))


def compact_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the live rides as the dataset's live table, then compacts it.

    The rows are written as they arrive (many small files, as appends leave
    them); compaction rewrites them into few large files and swaps the table's
    location in one catalog update.
    """
    store = artifacts.store(spark, data_dir)
    store.replace(tables.live_rides(spark, data_dir), "live_rides")
    return store.compact("live_rides")


def reset_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates the published live table when absent, else empties it; the schema is kept."""
    return artifacts.store(spark, data_dir).create_or_truncate("live_rides", schemas.LIVE_RIDES)
