"""The serving view: live rides enriched with zone, fare rule, time features, rule
fare and quality grade, then priced by the fare model and graded for accuracy.

The plan is one narrow stage over the rides: two lookups against small
dimensions, which Spark broadcasts below its size threshold, projections, and the model's per-row
transform. It has no shuffle, so the same function serves a batch table and a
stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrack.functions.money import round_cents
from faretrack.functions.timeparts import utc_day_of_week, utc_hour
from faretrack.operators.pricing import attach_rules, rule_fare_expr
from faretrack.operators.quality import accuracy_status_expr, dq_status_expr

ENRICHED_COLUMNS = (
    "ride_id", "timestamp", "source", "destination", "cab_type", "name", "surge_multiplier",
    "distance", "temperature", "precipIntensity", "alert_trigger", "lat", "lon", "cluster_id",
    "Coordinates", "base_fare", "rate_per_mile", "hour_of_day", "day_of_week", "actual_price",
    "dq_status",
)

SCORED_COLUMNS = ENRICHED_COLUMNS + ("predicted_price", "abs_error", "mape", "accuracy_status")


def attach_zone(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner lookup of lat, lon and cluster_id by exact pickup name; unknown pickups drop out."""
    dim = zones.select(F.col("location_name").alias("_loc"), "lat", "lon", "cluster_id")
    return rides.join(dim, rides["source"] == dim["_loc"], "inner").drop("_loc")


def enrich_live_rides(rides: DataFrame, zones: DataFrame, rules: DataFrame,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Timed rides at a known pickup, with zone, rule, time features, rule fare and DQ status.

    ``keep`` names extra input columns (such as an arrival sequence) carried in front.
    """
    timed = rides.where(F.col("timestamp").isNotNull())
    df = attach_rules(attach_zone(timed, zones), rules)
    ts = F.col("timestamp")
    df = (df.withColumn("Coordinates", F.concat(F.col("lat").cast("string"), F.lit(","),
                                                F.col("lon").cast("string")))
          .withColumn("hour_of_day", utc_hour(ts))
          .withColumn("day_of_week", utc_day_of_week(ts))
          .withColumn("actual_price", rule_fare_expr())
          .withColumn("dq_status", dq_status_expr()))
    return df.select(*keep, *ENRICHED_COLUMNS)


def score_enriched(enriched: DataFrame, fare_model, keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds the model price (to cents), its error against the rule fare and an accuracy grade.

    One output row per input row: the model transforms the rows in place, so
    repeated or null ride ids are neither multiplied nor lost.
    """
    from faretrack.operators.fares import predict_fares

    scored = predict_fares(fare_model, enriched).withColumn(
        "predicted_price", round_cents(F.col("predicted_price").cast("double")))
    err = F.abs(F.col("actual_price") - F.col("predicted_price"))
    return (scored.withColumn("abs_error", err)
            .withColumn("mape", F.try_divide(err, F.nullif(F.col("actual_price"), F.lit(0.0))))
            .withColumn("accuracy_status", accuracy_status_expr())
            .select(*keep, *SCORED_COLUMNS))


def score_live_rides(rides: DataFrame, zones: DataFrame, rules: DataFrame, fare_model,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """The full serving view over a live-ride table or stream."""
    return score_enriched(enrich_live_rides(rides, zones, rules, keep), fare_model, keep)
