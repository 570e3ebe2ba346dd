"""Revenue forecasts per zone and hour, and the balance of cars per zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrack.functions.timeparts import utc_floor, utc_hour, utc_weekday

# A level and its seasons are learned from this many days before the forecast: whole weeks, so
# that each hour of the day and each day of the week weighs the same.
LEARNING_DAYS = 21


def hourly_revenue(rides: DataFrame) -> DataFrame:
    """Revenue per UTC hour and zone; hours without rides have no row."""
    return rides.groupBy(utc_floor(F.col("timestamp"), 3600).alias("hour_start"), "cluster_id").agg(
        F.sum("price").alias("revenue"))


def forecast_revenue(training: DataFrame, start: dt.datetime, hours: int, zones: int) -> DataFrame:
    """Revenue expected in each of the ``hours`` from ``start`` on, for zones 1 to ``zones``.

    A zone's mean hourly revenue in the days before ``start`` is scaled by how all zones
    together do at that hour of the day and on that day of the week. Hours without rides count
    as zero. Without any revenue to learn from, the forecast is 0.
    """
    spark = training.sparkSession
    since = start - dt.timedelta(days=LEARNING_DAYS)
    recent = training.where((F.col("timestamp") >= F.lit(since)) & (F.col("timestamp") < F.lit(start)))
    known = hourly_revenue(recent).withColumn("hour", utc_hour(F.col("hour_start"))).withColumn(
        "weekday", utc_weekday(F.col("hour_start")))
    # One pass over the hourly sums gives the totals per zone, hour of the day and weekday, and of all.
    totals = known.groupingSets([["cluster_id"], ["hour"], ["weekday"], []], "cluster_id", "hour", "weekday").agg(
        F.sum("revenue").alias("revenue"), F.grouping_id().alias("kind"))
    totals = totals.checkpoint()  # 38 rows at most for six zones, used four times

    def of_kind(kind: int, key: str, name: str) -> DataFrame:
        return totals.where(F.col("kind") == kind).select(key, F.col("revenue").alias(name))

    grid = spark.range(hours * zones).select(
        F.timestamp_seconds(F.lit(int(start.timestamp())) + F.floor(F.col("id") / zones) * 3600).alias("hour_start"),
        (F.col("id") % zones + 1).cast("int").alias("cluster_id"))
    grid = grid.withColumn("hour", utc_hour(F.col("hour_start"))).withColumn("weekday", utc_weekday(F.col("hour_start")))
    joined = (grid.join(of_kind(0b011, "cluster_id", "zone"), "cluster_id", "left")
              .join(of_kind(0b101, "hour", "at_hour"), "hour", "left")
              .join(of_kind(0b110, "weekday", "on_day"), "weekday", "left")
              .withColumn("whole", F.lit(totals.where("kind = 7").agg(F.sum("revenue")).first()[0]).cast("double")))

    def season(part: str, parts: int):
        share = F.coalesce(F.col(part), F.lit(0.0)) * parts / F.col("whole")
        return F.when(F.col("whole") > 0, F.greatest(share, F.lit(0.0))).otherwise(F.lit(1.0))

    level = F.coalesce(F.col("zone"), F.lit(0.0)) / (LEARNING_DAYS * 24)
    return joined.select("hour_start", "cluster_id", (level * season("at_hour", 24) * season("on_day", 7)).alias("forecast_revenue"))


def zone_balance(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Per hour and zone: cars that leave, cars that arrive, and the running difference.

    Both ends of a ride count in the hour of its time. An end that is no known pickup point
    counts nowhere. The running sum passes over one row per hour and zone, not over rides.
    """
    ends = rides.where(F.col("timestamp").isNotNull()).select(
        utc_floor(F.col("timestamp"), 3600).alias("hour_start"),
        F.inline(F.array(F.struct(F.col("source").alias("location_name"), F.lit(1).alias("leaves")),
                         F.struct(F.col("destination").alias("location_name"), F.lit(0).alias("leaves")))))
    # Few names stand in many rides: count per name first, then look up the zone.
    per_name = ends.where("location_name is not null").groupBy("hour_start", "location_name").agg(
        F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals"))
    per_zone = per_name.join(zones.select("location_name", "cluster_id"), "location_name").groupBy(
        "hour_start", "cluster_id").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    so_far = Window.partitionBy("cluster_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_zone.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))
