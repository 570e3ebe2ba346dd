"""The boosted-tree fare model: feature sets, training, scoring and evaluation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrack import config as C
from faretrack.functions.money import round_to
from faretrack.functions.partitioning import spread
from faretrack.functions.stats import exact_median
from faretrack.functions.timeparts import utc_day_of_week, utc_hour

TRAINING_COLUMNS = ("price", "distance", "surge_multiplier", "cab_type", "name", "temperature",
                    "precipIntensity", "cluster_id", "hour_of_day", "day_of_week", "timestamp")

_NUMERIC = ("distance", "surge_multiplier", "temperature", "precipIntensity", "cluster_id",
            "hour_of_day", "day_of_week")
_CATEGORICAL = ("cab_type", "name")


def with_features(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Rides at a known pickup (exact name) with cluster_id, UTC hour and weekday (Sunday = 1)."""
    dim = zones.select(F.col("location_name").alias("_loc"), "cluster_id")
    ts = F.col("timestamp")
    return (history.join(dim, history["source"] == dim["_loc"], "inner").drop("_loc")
            .withColumn("hour_of_day", utc_hour(ts))
            .withColumn("day_of_week", utc_day_of_week(ts)))


def training_set(history: DataFrame, zones: DataFrame, cutoff=C.DEFAULT_CUTOFF) -> DataFrame:
    """History before the cutoff (the bare time column is compared, so the filter reaches the scan)."""
    before = history.where(F.col("timestamp") < F.lit(cutoff).cast("timestamp"))
    return with_features(before, zones).select(*TRAINING_COLUMNS)


def holdout_set(history: DataFrame, zones: DataFrame, cutoff=C.DEFAULT_CUTOFF) -> DataFrame:
    """History from the cutoff on, with the training features and the ride id."""
    after = history.where(F.col("timestamp") >= F.lit(cutoff).cast("timestamp"))
    return with_features(after, zones).select("id", *TRAINING_COLUMNS)


def fare_pipeline(iterations: int = C.GBT_ITERATIONS, learning_rate: float = C.GBT_LEARNING_RATE,
                  max_depth: int = C.GBT_MAX_DEPTH, seed: int = C.GBT_SEED, bins: int = 32) -> Pipeline:
    """Mean imputation, class indexing (unseen and null classes get their own index),
    feature assembly and boosted regression trees."""
    imputed = [f"_{c}_f" for c in _NUMERIC]
    indexed = [f"_{c}_i" for c in _CATEGORICAL]
    source = {c: f for c, f in zip(_NUMERIC, imputed)} | {c: f for c, f in zip(_CATEGORICAL, indexed)}
    return Pipeline(stages=[
        Imputer(inputCols=[c for c in _NUMERIC], outputCols=imputed, strategy="mean"),
        StringIndexer(inputCols=list(_CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=[source[c] for c in C.FARE_FEATURES], outputCol="_features"),
        GBTRegressor(featuresCol="_features", labelCol="price", predictionCol="predicted_price",
                     maxIter=iterations, stepSize=learning_rate, maxDepth=max_depth, seed=seed,
                     cacheNodeIds=False, checkpointInterval=10, maxBins=bins),
    ])


def _cast_numeric(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in _NUMERIC else F.col(c)
                       for c in df.columns])


def fit_fare_model(train: DataFrame, **params) -> PipelineModel:
    """Trains on the training rows; the assembled rows are cached for the boosting passes."""
    rows = _cast_numeric(train.select("price", *C.FARE_FEATURES)).where(F.col("price").isNotNull())
    rows = spread(rows).persist()
    try:
        # A split needs a bin for each class; nulls and unseen classes share one more.
        classes = rows.agg(*[F.count_distinct(c) for c in _CATEGORICAL]).first()
        return fare_pipeline(**{"bins": max(32, *(n + 1 for n in classes))} | params).fit(rows)
    finally:
        rows.unpersist()


def predict_fares(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds predicted_price (unrounded) to every row, also rows with null features."""
    return model.transform(df).select(*df.columns, "predicted_price")


def holdout_summary(scored: DataFrame) -> DataFrame:
    """Rows, MAE and MAPE (percent, over non-zero prices), both to 2 places."""
    err = F.abs(F.col("price") - F.col("predicted_price"))
    return scored.agg(
        F.count(F.lit(1)).alias("total_test_rows"),
        round_to(F.avg(err), 2).alias("MAE"),
        round_to(100 * F.avg(F.when(F.col("price") != 0, err / F.abs(F.col("price")))), 2).alias("MAPE"))


def evaluate_fare_model(scored: DataFrame) -> DataFrame:
    """Hold-out regression metrics in one aggregate plus a distributed exact median.

    ``scored`` is read several times, so it should be a stored table.
    """
    e = F.col("predicted_price") - F.col("price")
    both = (F.col("predicted_price") >= 0) & (F.col("price") >= 0)
    sle = F.pow(F.log1p("predicted_price") - F.log1p("price"), 2)
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg(F.when(both, sle)).alias("msle"),
        F.sum(e * e).alias("_sse"),
        F.var_pop("price").alias("_var_y"),
        F.var_pop(e).alias("_var_e"))
    median = exact_median(scored.select(F.abs(e).alias("abs_e")), "abs_e")
    return stats.select(
        "rows", "mae", "mse", "msle", F.lit(median).cast("double").alias("median_absolute_error"),
        (1 - F.col("_sse") / (F.col("_var_y") * F.col("rows"))).alias("r2"),
        (1 - F.col("_var_e") / F.col("_var_y")).alias("explained_variance"))


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The saved boosted model's node table: one row per tree node."""
    return spark.read.parquet(f"{model_path}/stages/*GBTRegressor*/data")


def feature_importance(spark: SparkSession, model_path: str) -> DataFrame:
    """Per feature: splits over all trees, mean loss reduction and mean rows reaching them.

    Read from the saved model's node table with one aggregate. The loss
    reduction of a split is its impurity gain times the rows reaching it,
    the drop in squared error the split achieves.
    """
    nodes = tree_nodes(spark, model_path).select("nodeData.*").where(F.col("leftChild") >= 0)
    per_feature = (nodes.groupBy(F.col("split.featureIndex").alias("idx"))
                   .agg(F.count(F.lit(1)).alias("importance_weight"),
                        F.avg(F.col("gain") * F.col("rawCount")).alias("importance_gain"),
                        F.avg("rawCount").alias("importance_cover")))
    names = spark.createDataFrame(list(enumerate(C.FARE_FEATURES)), "idx int, feature string")
    return (names.join(F.broadcast(per_feature), "idx", "left")
            .select("feature",
                    F.coalesce("importance_weight", F.lit(0)).cast("long").alias("importance_weight"),
                    F.coalesce("importance_gain", F.lit(0.0)).alias("importance_gain"),
                    F.coalesce("importance_cover", F.lit(0.0)).cast("double").alias("importance_cover")))
