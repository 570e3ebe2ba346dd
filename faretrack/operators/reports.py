"""Dashboard reports over the serving view and the live table.

Aggregates are single hash aggregates (partial per task, then final), money is
summed as whole cents so partitioning cannot move a total, and feeds are
top-k queries with a full tie-break, planned without a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrack import config as C
from faretrack.functions.money import sum_money
from faretrack.functions.timeparts import utc_date, utc_floor
from faretrack.operators.tagging import weather_state_expr, with_service_tier


def _count() -> Column:
    return F.count(F.lit(1))


def kpis(view: DataFrame) -> DataFrame:
    """Total rule-fare revenue (exact cents), mean surge and ride count."""
    return view.agg(sum_money(F.col("actual_price")).alias("revenue"),
                    F.avg("surge_multiplier").alias("avg_surge"), _count().alias("rides"))


def revenue_by_zone(view: DataFrame) -> DataFrame:
    return (view.groupBy("cluster_id", "Coordinates")
            .agg(sum_money(F.col("actual_price")).alias("revenue"), _count().alias("rides")))


def revenue_by_source(view: DataFrame) -> DataFrame:
    return (view.groupBy("source")
            .agg(sum_money(F.col("actual_price")).alias("revenue"), _count().alias("rides")))


def hourly_demand_by_zone(view: DataFrame) -> DataFrame:
    return (view.groupBy("cluster_id", "hour_of_day")
            .agg(_count().alias("rides"), sum_money(F.col("actual_price")).alias("revenue")))


def surge_trend(view: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Mean surge per fixed UTC time bucket holding rides."""
    return (view.groupBy(utc_floor(F.col("timestamp"), bucket_seconds).alias("bucket_start"))
            .agg(F.avg("surge_multiplier").alias("avg_surge"), _count().alias("rides")))


def price_trend(scored: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Mean rule fare and mean model fare per fixed UTC time bucket."""
    return (scored.groupBy(utc_floor(F.col("timestamp"), bucket_seconds).alias("bucket_start"))
            .agg(F.avg("actual_price").alias("avg_actual"), F.avg("predicted_price").alias("avg_predicted"),
                 _count().alias("rides")))


def live_accuracy(scored: DataFrame) -> DataFrame:
    """Agreement of the model with the rule fare over rides that have a rule fare."""
    priced = scored.where(F.col("actual_price").isNotNull())
    return priced.agg(_count().alias("rides_scored"), F.avg("abs_error").alias("mae"),
                      (100 * F.avg("mape")).alias("mape_pct"))


def parity_by_tier(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Per service tier: rides, mean rule and model fares and their correlation."""
    priced = with_service_tier(scored, classes).where(F.col("actual_price").isNotNull())
    corr = F.corr("actual_price", "predicted_price")
    return (priced.groupBy("service_tier")
            .agg(_count().alias("rides"), F.avg("actual_price").alias("avg_actual"),
                 F.avg("predicted_price").alias("avg_predicted"), corr.alias("_corr"))
            .withColumn("corr", F.when(F.col("rides") >= 2, F.nanvl("_corr", F.lit(None).cast("double"))))
            .drop("_corr"))


def residual_profile(scored: DataFrame, width: float = 1.0) -> DataFrame:
    """Histogram of predicted - actual in fixed-width bins, bins with rides only."""
    residual = F.col("predicted_price") - F.col("actual_price")
    return (scored.where(F.col("actual_price").isNotNull())
            .groupBy((F.lit(width) * F.floor(residual / width)).alias("bin_start"))
            .agg(_count().alias("rides")))


def dq_breakdown(view: DataFrame) -> DataFrame:
    """Count and share of each quality status; shares are taken over the tiny grouped result."""
    counts = view.groupBy("dq_status").agg(_count().alias("rides"))
    return counts.withColumn("share", F.col("rides") / F.sum("rides").over(Window.partitionBy()))


def price_by_tier(view: DataFrame, classes: DataFrame) -> DataFrame:
    return (with_service_tier(view, classes).groupBy("service_tier", "name")
            .agg(F.avg("actual_price").alias("avg_fare"), _count().alias("rides")))


def tag_group_expr(tag: Column) -> Column:
    def has(*words):
        cond = None
        for w in words:
            cond = tag.contains(w) if cond is None else (cond | tag.contains(w))
        return cond
    return (F.when(has("STORM", "FREEZE", "WEATHER"), F.lit("weather"))
            .when(has("DQ"), F.lit("quality"))
            .when(has("RUSH HOUR", "HOT ZONE", "LONG"), F.lit("business"))
            .when(tag == "Normal", F.lit("normal"))
            .otherwise(F.lit("other")))


def tag_breakdown(rides: DataFrame) -> DataFrame:
    """Rides per tag (each distinct tag once per ride; untagged rides count as Normal)."""
    pieces = F.array_distinct(F.filter(F.split(F.coalesce(F.col("alert_trigger"), F.lit("")), ", "),
                                       lambda x: x != ""))
    tags = F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.lit("Normal")))
    return (rides.select(F.explode(tags).alias("tag"))
            .groupBy("tag").agg(_count().alias("rides"))
            .select(tag_group_expr(F.col("tag")).alias("tag_group"), "tag", "rides"))


def _latest_first(df: DataFrame, then: list[str]) -> list[Column]:
    return [F.col("timestamp").desc(), F.col("ride_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in then]


def latest_rides(rides: DataFrame, n: int = 10) -> DataFrame:
    """The n newest timed rides, all columns; ties by ride id then the other columns."""
    rest = [c for c in rides.columns if c not in ("timestamp", "ride_id")]
    return rides.where(F.col("timestamp").isNotNull()).orderBy(*_latest_first(rides, rest)).limit(n)


def latest_alerts(view: DataFrame, n: int = 5) -> DataFrame:
    """The n newest rides carrying a non-empty tag."""
    tagged = view.where(F.col("alert_trigger").isNotNull() & (F.col("alert_trigger") != ""))
    return (tagged.select("timestamp", "ride_id", "source", "alert_trigger")
            .orderBy(*_latest_first(tagged, ["source", "alert_trigger"])).limit(n))


def live_feed(view: DataFrame, n: int = 50) -> DataFrame:
    """Row-level audit feed of the n newest rides; an untagged ride reads as normal."""
    return (view.select("timestamp", "ride_id", "source", "name", "surge_multiplier", "distance",
                        "actual_price", "dq_status",
                        F.coalesce(F.col("alert_trigger"), F.lit(C.NORMAL_LABEL)).alias("alert_label"))
            .orderBy(*_latest_first(view, ["distance"])).limit(n))


def current_conditions(view: DataFrame) -> DataFrame:
    """Weather state and tag of the newest ride (ties: larger ride id, then larger tag).

    A single max over a struct: each task keeps one candidate, so no sort runs.
    """
    newest = F.max(F.struct(F.col("timestamp").alias("timestamp"), F.col("ride_id").alias("ride_id"),
                            F.col("alert_trigger").alias("alert_trigger"),
                            weather_state_expr().alias("weather_state")))
    return view.agg(newest.alias("r")).select("r.timestamp", "r.ride_id", "r.weather_state",
                                              "r.alert_trigger")


def slice_dashboard(view: DataFrame, classes: DataFrame, dates: tuple | None = None,
                    tiers: tuple[str, ...] | None = None, sources: tuple[str, ...] | None = None) -> DataFrame:
    """The dashboard's shared filters: UTC date range, service tiers and pickup sources.

    The date range becomes a bound on the bare timestamp, so it reaches the scan.
    """
    df = with_service_tier(view, classes)
    if dates is not None:
        start, end = (d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates)
        lo = dt.datetime.combine(start, dt.time(0), tzinfo=dt.timezone.utc)
        hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
        df = df.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    if tiers is not None:
        df = df.where(F.col("service_tier").isin(*tiers))
    if sources is not None:
        df = df.where(F.col("source").isin(*sources))
    return df.select("ride_id", "timestamp", "source", "name", "service_tier", "actual_price", "dq_status")


def duplicate_ride_report(rides: DataFrame) -> DataFrame:
    """Ride ids stored more than once, with copies, distinct versions and time span."""
    row = F.struct(*[F.col(c) for c in rides.columns])
    return (rides.where(F.col("ride_id").isNotNull())
            .groupBy("ride_id")
            .agg(_count().alias("copies"), F.count_distinct(row).alias("versions"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .where(F.col("copies") > 1))


def approx_distinct_rides(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct ride ids per UTC day and pickup (HyperLogLog++)."""
    return (rides.where(F.col("timestamp").isNotNull())
            .groupBy(utc_date(F.col("timestamp")).alias("ride_date"), "source")
            .agg(_count().alias("rows"), F.approx_count_distinct("ride_id", rsd).alias("distinct_rides")))


def rule_fare_coverage(view: DataFrame) -> DataFrame:
    """Per car class: rides, rides with a fitted rule, rides priced by the default rule,
    and the share priced by a fitted rule. Classes missing from the history show up
    with no fitted rides."""
    fitted = F.col("base_fare").isNotNull() & F.col("rate_per_mile").isNotNull()
    priced = F.col("actual_price").isNotNull()
    return (view.groupBy("name")
            .agg(_count().alias("rides"),
                 F.count_if(fitted).alias("fitted_rule_rides"),
                 F.count_if(~fitted & priced).alias("default_rule_rides"))
            .withColumn("fitted_share", F.col("fitted_rule_rides") / F.col("rides")))


def error_by_day(scored: DataFrame, actual: str = "price", predicted: str = "predicted_price") -> DataFrame:
    """Per UTC day: rows, mean absolute error and MAPE (percent, over non-zero actuals)."""
    err = F.abs(F.col(actual) - F.col(predicted))
    return (scored.where(F.col("timestamp").isNotNull())
            .groupBy(utc_date(F.col("timestamp")).alias("ride_date"))
            .agg(_count().alias("rows"), F.avg(err).alias("mae"),
                 (100 * F.avg(F.when(F.col(actual) != 0, err / F.abs(F.col(actual))))).alias("mape")))
