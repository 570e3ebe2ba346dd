"""Fare rules: a least-squares line per car class, and the rule fare it gives a ride."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrack.config import DEFAULT_BASE_FARE, DEFAULT_RATE_PER_MILE
from faretrack.functions.money import round_cents, round_to


def valid_fares(history: DataFrame) -> DataFrame:
    """Rides usable for fitting a rule: positive distance and positive price."""
    return history.where((F.col("distance") > 0) & (F.col("price") > 0))


def pricing_rules(history: DataFrame) -> DataFrame:
    """rate_per_mile and base_fare per car class by least squares over valid fares.

    slope = cov_pop(price, distance) / var_pop(distance); the base uses the
    unrounded slope. Both round half away from zero to cents and are null at
    zero variance. The moments merge map-side, so a hot class costs nothing extra.
    """
    moments = (valid_fares(history).groupBy("name")
               .agg(F.covar_pop("price", "distance").alias("_cov"),
                    F.var_pop("distance").alias("_var"),
                    F.avg("price").alias("_mp"), F.avg("distance").alias("_md")))
    slope = F.col("_cov") / F.nullif(F.col("_var"), F.lit(0.0))
    return moments.select(
        "name",
        round_to(slope, 2).alias("rate_per_mile"),
        round_to(F.col("_mp") - slope * F.col("_md"), 2).alias("base_fare"))


def rule_fare_expr(distance: str = "distance", surge: str = "surge_multiplier",
                   base: str = "base_fare", rate: str = "rate_per_mile",
                   default_base: float = DEFAULT_BASE_FARE,
                   default_rate: float = DEFAULT_RATE_PER_MILE) -> Column:
    """base + distance x rate x surge, rounded to cents; surge never scales the base.

    Null when distance is null or exactly 0, or surge is null; a negative
    distance is priced. Each missing coefficient takes its own default.
    """
    d, s = F.col(distance), F.col(surge)
    fare = (F.coalesce(F.col(base), F.lit(default_base))
            + d * F.coalesce(F.col(rate), F.lit(default_rate)) * s)
    return F.when(d.isNotNull() & (d != 0) & s.isNotNull(), round_cents(fare))


def attach_rules(rides: DataFrame, rules: DataFrame) -> DataFrame:
    """Left lookup of base_fare and rate_per_mile by exact class name."""
    dim = rules.select(F.col("name").alias("_rule"), "base_fare", "rate_per_mile")
    return rides.join(dim, rides["name"] == dim["_rule"], "left").drop("_rule")


def with_rule_fare(rides: DataFrame, rules: DataFrame) -> DataFrame:
    """Rides that the rules can price, with their rule_fare."""
    return attach_rules(rides, rules).withColumn("rule_fare", rule_fare_expr()).where("rule_fare is not null")


def rule_fare_error(rides: DataFrame, rules: DataFrame) -> DataFrame:
    """How far rule fares miss real prices, per class: rides, MAE and MAPE (percent)."""
    err = F.abs(F.col("price") - F.col("rule_fare"))
    return (with_rule_fare(rides, rules)
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("rides"), F.avg(err).alias("mae"),
                 (100 * F.avg(F.when(F.col("price") != 0, err / F.abs(F.col("price"))))).alias("mape")))


def compare_providers(history: DataFrame, classes: DataFrame) -> DataFrame:
    """Fares per trip (route in its direction, and service tier) and provider, if at least two serve it.

    ``price_index`` is a provider's mean fare divided by the lowest one of that trip. The rides
    are summed up first, so only a row per trip and provider is compared.
    """
    tiers = classes.where(F.col("service_tier").isNotNull()).select("name", "service_tier")
    rides = valid_fares(history).where(F.col("source").isNotNull() & F.col("destination").isNotNull()).join(tiers, "name")
    trip = ["source", "destination", "service_tier"]
    fares = rides.groupBy(*trip, "cab_type").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("price").alias("avg_price"),
        (F.sum("price") / F.sum("distance")).alias("price_per_mile"))
    same_trip = Window.partitionBy(*trip)
    return (fares.withColumn("providers", F.count(F.lit(1)).over(same_trip))
            .withColumn("price_index", F.col("avg_price") / F.min("avg_price").over(same_trip))
            .where("providers > 1").drop("providers"))
