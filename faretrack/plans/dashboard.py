"""Serving-view jobs and the dashboard reports built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from faretrack.operators import reports, serving
from faretrack.operators.quality import dq_status_extended_expr
from faretrack.plans import artifacts
from faretrack.sources import tables

# The dashboard's default slice: one day, the two luxury tiers, two pickups.
DEFAULT_SLICE = {
    "dates": (dt.date(2026, 3, 3), dt.date(2026, 3, 3)),
    "tiers": ("Luxury Sedan", "Super Luxury"),
    "sources": ("Old Exchange", "Glassworks"),
}


def enrich_live_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving view without the model: zone, rule, time features, rule fare, DQ status."""
    return serving.enrich_live_rides(tables.live_rides(spark, data_dir),
                                     artifacts.zoned_locations(spark, data_dir),
                                     artifacts.rules(spark, data_dir))


def score_live_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving view, also published as a temporary view for batch and stream readers."""
    view = serving.score_enriched(enrich_live_rides(spark, data_dir), artifacts.fare_model(spark, data_dir))
    view.createOrReplaceTempView("view_ride_dashboard")
    return view


def dq_status_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-level data-quality grade of each enriched ride."""
    return enrich_live_rides(spark, data_dir).select(
        "ride_id", "timestamp", "source", "name", "distance", "surge_multiplier", "alert_trigger",
        dq_status_extended_expr().alias("dq_status"))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: rule-fare revenue, mean surge and ride count."""
    return reports.kpis(enrich_live_rides(spark, data_dir))


def revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-fare revenue and rides per zone and map point."""
    return reports.revenue_by_zone(enrich_live_rides(spark, data_dir))


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-fare revenue and rides per pickup."""
    return reports.revenue_by_source(enrich_live_rides(spark, data_dir))


def hourly_demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and rule-fare revenue per zone and hour of day."""
    return reports.hourly_demand_by_zone(enrich_live_rides(spark, data_dir))


def surge_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean surge multiplier per UTC hour of the enriched rides."""
    return reports.surge_trend(enrich_live_rides(spark, data_dir))


def dq_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each data-quality status of the enriched rides."""
    return reports.dq_breakdown(enrich_live_rides(spark, data_dir))


def price_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rule fare per trip by service tier and car class."""
    return reports.price_by_tier(enrich_live_rides(spark, data_dir), tables.car_classes(spark, data_dir))


def latest_alerts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The newest rides carrying an alert tag."""
    return reports.latest_alerts(enrich_live_rides(spark, data_dir), n)


def live_feed(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Row-level audit feed of the newest rides with price, quality status and tag."""
    return reports.live_feed(enrich_live_rides(spark, data_dir), n)


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather state and alert tag of the newest ride, for the status cards."""
    return reports.current_conditions(enrich_live_rides(spark, data_dir))


def slice_dashboard(spark: SparkSession, data_dir: str, dates=DEFAULT_SLICE["dates"],
                    tiers=DEFAULT_SLICE["tiers"], sources=DEFAULT_SLICE["sources"]) -> DataFrame:
    """The enriched rides under the dashboard's date, tier and pickup filters."""
    return reports.slice_dashboard(enrich_live_rides(spark, data_dir), tables.car_classes(spark, data_dir),
                                   dates=dates, tiers=tiers, sources=sources)


def live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the fare model with the rule fare: MAE and MAPE over priced rides."""
    return reports.live_accuracy(score_live_rides(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rule fare and mean model fare per UTC hour."""
    return reports.price_trend(score_live_rides(spark, data_dir))


def parity_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule fare against model fare per service tier: means and correlation."""
    return reports.parity_by_tier(score_live_rides(spark, data_dir), tables.car_classes(spark, data_dir))


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of model fare minus rule fare in one-dollar bins."""
    return reports.residual_profile(score_live_rides(spark, data_dir))


def rule_fare_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rides per car class priced by a fitted rule versus the default rule."""
    return reports.rule_fare_coverage(enrich_live_rides(spark, data_dir))
