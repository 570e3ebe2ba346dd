"""How far the model's features have moved between the rides it learned from and live rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrack.config import FARE_FEATURES
from faretrack.functions.values import nan_to_null

# Features compared as numbers; the others are compared value by value.
MEASURES = ("distance", "surge_multiplier", "temperature", "precipIntensity")


def value_counts(training: DataFrame, live: DataFrame, features=FARE_FEATURES) -> DataFrame:
    """How many rows of each side have each value of each feature.

    A measure's value is in ``number``, any other's in ``label``; a missing value (null or NaN)
    has neither. Counts merge within tasks first, so a value that most rows share costs little.
    """
    def one_side(rows: DataFrame, side: str) -> DataFrame:
        values = [F.struct(F.lit(name).alias("feature"),
                           (nan_to_null(F.col(name).cast("double")) if name in MEASURES else F.lit(None).cast("double"))
                           .alias("number"),
                           (F.lit(None) if name in MEASURES else F.col(name)).cast("string").alias("label"))
                  for name in features]
        counted = rows.select(F.inline(F.array(*values))).groupBy("feature", "number", "label").count()
        return counted.select("feature", "number", "label", *[
            (F.col("count") if name == side else F.lit(0).cast("long")).alias(name) for name in ("training", "live")])

    both = one_side(training, "training").unionByName(one_side(live, "live"))
    return both.groupBy("feature", "number", "label").agg(F.sum("training").alias("training"), F.sum("live").alias("live"))


def largest_gaps(counts: DataFrame) -> DataFrame:
    """Per feature, the largest difference between the two sides' shares of values up to any number.

    ``counts`` has one row per feature and number, with its rows on each side. The values are
    cut into ordered slices of about equal size. What lies in the slices before is added to the
    running counts within a slice, so no task has to sort a whole feature.
    """
    ordered = counts.repartitionByRange("feature", "number").withColumn("slice", F.spark_partition_id())
    ordered = ordered.checkpoint()  # the slices must stay as they are: they are used twice
    earlier = Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    sides = ("training", "live")
    slices = ordered.groupBy("feature", "slice").agg(*[F.sum(side).alias(side) for side in sides]).select(
        "feature", "slice", *[F.coalesce(F.sum(side).over(earlier), F.lit(0)).alias(f"{side}_before") for side in sides],
        *[F.sum(side).over(whole).alias(f"{side}_all") for side in sides])
    so_far = Window.partitionBy("feature", "slice").orderBy("number")
    shares = [(F.col(f"{side}_before") + F.sum(side).over(so_far)) / F.nullif(F.col(f"{side}_all"), F.lit(0))
              for side in sides]
    return (ordered.join(slices, ["feature", "slice"]).select("feature", F.abs(shares[0] - shares[1]).alias("gap"))
            .groupBy("feature").agg(F.max("gap").alias("drift")))


def feature_drift(training: DataFrame, live: DataFrame, features=FARE_FEATURES) -> DataFrame:
    """Per feature: drift between 0 and 1, and the share of missing values on each side.

    For measures, drift is the largest gap between the two cumulative distributions; for other
    features, half the sum of the differences between the shares of each value. Missing values
    take no part in it. It is null when a side has no values at all.
    """
    checkpointed = value_counts(training, live, features).checkpoint()
    missing = F.col("number").isNull() & F.col("label").isNull()
    totals = checkpointed.groupBy("feature").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in ("training", "live")],
        *[F.coalesce(F.sum(F.when(~missing, F.col(side))), F.lit(0)).alias(f"{side}_all") for side in ("training", "live")])
    labels = checkpointed.where("label is not null").join(F.broadcast(totals), "feature")  # totals: a row per feature
    shares = [F.col(side) / F.nullif(F.col(f"{side}_all"), F.lit(0)) for side in ("training", "live")]
    half = F.sum(F.abs(shares[0] - shares[1])) / 2
    by_label = labels.groupBy("feature").agg(F.when(half > 1, 1.0).otherwise(half).alias("drift"))  # 1 but for rounding
    drifts = by_label.unionByName(largest_gaps(checkpointed.where("number is not null")))
    names = training.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    return names.join(totals, "feature", "left").join(drifts, "feature", "left").select(
        "feature", "drift",
        *[(1 - F.col(f"{side}_all") / F.nullif(F.col(f"{side}_rows"), F.lit(0))).alias(f"null_share_{side}")
          for side in ("training", "live")])
