"""Jobs over the raw ride export and the cleaned history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretrack.operators import cleaning, pricing, profiling
from faretrack.plans import artifacts
from faretrack.sources import raw_export, tables


def run_cleaning(spark: SparkSession, data_dir: str, export_csv: bool = True) -> dict:
    """The cleaning job: history table partitioned by ride date, a sorted CSV export, an audit.

    Returns the audit counts and where the outputs went.
    """
    raw = tables.raw_history(spark, data_dir)
    store = artifacts.store(spark, data_dir)
    artifacts.replace_history(spark, data_dir, raw)
    out = {"table": store.qualified("ride_history")}
    if export_csv:
        path = store.new_version_path("ride_history_csv")
        (cleaning.sort_by_time(store.read("ride_history").drop("ride_date"))
         .write.option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
         .option("timeZone", "UTC").option("escape", '"').csv(path))
        out["csv"] = path
    audit = cleaning.cleaning_audit(raw).first()
    out.update(audit.asDict())
    return out


def clean_ride_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, priced history: runs the cleaning job and returns the published table."""
    run_cleaning(spark, data_dir)
    return artifacts.store(spark, data_dir).read("ride_history").drop("ride_date")


def clean_ride_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Cleans the ride export from its CSV file (or a folder of them) and loads it as priced history.

    The history table belongs to that path. Rows loaded and dropped are kept beside it, in the
    table ``cleaning_audit``.
    """
    raw = raw_export.read_raw_csv(spark, csv_path)
    table = artifacts.replace_history(spark, csv_path, raw)
    artifacts.store(spark, csv_path).replace(cleaning.cleaning_audit(raw), "cleaning_audit", files=1)
    return table.drop("ride_date")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows loaded, dropped for a missing or unparseable price, and kept."""
    return cleaning.cleaning_audit(tables.raw_history(spark, data_dir))


def compare_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each provider charged per route and service tier, against the cheapest one there."""
    return pricing.compare_providers(artifacts.history(spark, data_dir), tables.car_classes(spark, data_dir))


def earliest_rides(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Time, price and pickup of the oldest clean rides (a top-n preview)."""
    return cleaning.earliest_rides(artifacts.history(spark, data_dir), n)


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride counts in the sixteen half-mile distance bins of the clean history."""
    return profiling.distance_histogram(artifacts.history(spark, data_dir).select("distance"))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and share of rides per car class and per pickup in the clean history."""
    return profiling.category_mix(artifacts.history(spark, data_dir).select("name", "source"))


def surge_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean surge and ride count per UTC weekday and hour in the clean history."""
    return profiling.surge_by_hour_weekday(artifacts.history(spark, data_dir))


def weather_fare_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and distance per car class under clear, rainy and freezing weather."""
    return profiling.weather_fare_effect(artifacts.history(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per car class in the clean history."""
    return profiling.approx_fare_quantiles(artifacts.history(spark, data_dir))


def fit_pricing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the rules over all history and replaces the published rules table."""
    rules = pricing.pricing_rules(artifacts.history(spark, data_dir))
    return artifacts.store(spark, data_dir).replace(rules, "pricing_rules", files=1)
