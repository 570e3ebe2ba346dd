"""Profiles of the cleaned history: distributions the ride producer samples from,
seasonality of surge, weather effects and fare quantiles.

Each is a single hash aggregate with map-side partial aggregation, so a hot key
costs one partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretrack.config import HISTOGRAM_BINS, HISTOGRAM_START, HISTOGRAM_WIDTH
from faretrack.functions.timeparts import utc_day_of_week, utc_hour
from faretrack.operators.tagging import weather_state_expr


def distance_histogram(history: DataFrame, start: float = HISTOGRAM_START,
                       width: float = HISTOGRAM_WIDTH, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Ride counts in equal-width distance bins, all bins present, empty ones 0.

    Distances are compared in whole hundredths of a mile, so bin edges do not
    depend on binary rounding of the double values.
    """
    spark: SparkSession = history.sparkSession
    start_c = int(round(start * 100))
    width_c = int(round(width * 100))
    c = F.round(F.col("distance") * 100).cast("long")
    counted = (history
               .where(F.col("distance").isNotNull())
               .select(F.floor((c - start_c) / width_c).cast("long").alias("slot"), c.alias("c"))
               .where((F.col("c") >= start_c) & (F.col("c") < start_c + width_c * bins))
               .groupBy((F.col("slot") + 1).cast("int").alias("bin"))
               .agg(F.count(F.lit(1)).alias("rides")))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(F.broadcast(counted), "bin", "left")
            .select("bin",
                    ((F.lit(start_c) + (F.col("bin") - 1) * width_c) / 100).alias("lower"),
                    ((F.lit(start_c) + F.col("bin") * width_c) / 100).alias("upper"),
                    F.coalesce("rides", F.lit(0)).cast("long").alias("rides")))


def category_mix(history: DataFrame, columns: tuple[str, ...] = ("name", "source")) -> DataFrame:
    """Rides and share of rides per value of each given column, in one scan.

    Each row is exploded into one (column, value) pair per column, counted by a
    single aggregate; shares divide by the per-column total over the tiny result.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    counts = (history.select(pairs.alias("p"))
              .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
              .agg(F.count(F.lit(1)).alias("rides")))
    total = F.sum("rides").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "rides", (F.col("rides") / total).alias("share"))


def surge_by_hour_weekday(history: DataFrame) -> DataFrame:
    """Ride count and mean surge per UTC weekday (Sunday = 1) and hour."""
    return (history.where(F.col("timestamp").isNotNull())
            .groupBy(utc_day_of_week(F.col("timestamp")).alias("day_of_week"),
                     utc_hour(F.col("timestamp")).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("rides"), F.avg("surge_multiplier").alias("avg_surge")))


def weather_fare_effect(history: DataFrame) -> DataFrame:
    """Mean fare and distance per car class and weather state, over positive fares."""
    return (history.where(F.col("price") > 0)
            .groupBy("name", weather_state_expr().alias("weather_state"))
            .agg(F.count(F.lit(1)).alias("rides"), F.avg("price").alias("avg_price"),
                 F.avg("distance").alias("avg_distance")))


def approx_fare_quantiles(history: DataFrame, quantiles=(0.5, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate fare quantiles per car class with mergeable sketches.

    The rank error is at most rows / accuracy, far inside a one-percent bound,
    and the sketches merge map-side, so a hot class does not skew the shuffle.
    """
    q = F.percentile_approx("price", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    agg = (history.groupBy("name")
           .agg(F.count(F.lit(1)).alias("rides"), q.alias("q")))
    return agg.select("name", "rides", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
