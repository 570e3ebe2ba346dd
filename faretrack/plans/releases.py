"""Releases of the batch layer: the tables and models that belong together, switched as one.

A release has a folder of its own. It takes effect with one small file, written last, that
names this folder. So a reader gets the tables and models of one release, never a mix, and a
job that fails half-way changes nothing. Later sessions score rides with the saved models.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrack import config as C
from faretrack.operators import fares, pricing, zones
from faretrack.plans import artifacts
from faretrack.session import dataset_store
from faretrack.sources import tables

# Published tables, and their names in the catalog.
RELEASE_TABLES = {
    "history": "ride_history", "zoned_locations": f"zoned_locations_k{C.DEFAULT_ZONES}", "pricing_rules": "pricing_rules",
    "training_rows": "training_data", "feature_importance": "model_feature_importance",
}
RELEASE_ENTRY = "version string, total_test_rows long, MAE double, MAPE double"


@dataclass(frozen=True)
class Release:
    """One release: its folder and the session that reads it."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/tables/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def models(self) -> str:
        """Folder of the fare model (``pipeline``) and the zone model (``zones``)."""
        return f"{self.folder}/models"

    def fare_model(self) -> PipelineModel:
        return PipelineModel.load(f"{self.models}/pipeline")

    def zone_model(self) -> zones.ZoneModel:
        return zones.ZoneModel.load(self.spark, f"{self.models}/zones")


def _root(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_store(spark, data_dir)}/releases"


def release_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every release of a data folder, with the hold-out error of its fare model."""
    try:
        return spark.read.schema(RELEASE_ENTRY).parquet(f"{_root(spark, data_dir)}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RELEASE_ENTRY)


def current_release(spark: SparkSession, data_dir: str) -> Release | None:
    """The newest release, or None before the first."""
    version = release_log(spark, data_dir).agg(F.max("version")).first()[0]
    return version and Release(spark, f"{_root(spark, data_dir)}/{version}")


def build_release(spark: SparkSession, data_dir: str, cutoff=C.DEFAULT_CUTOFF) -> Release:
    """Computes all tables and models from the input as it is now, then switches to them."""
    version = f"v{time.time_ns():020d}-{uuid4().hex[:8]}"
    release = Release(spark, f"{_root(spark, data_dir)}/{version}")

    def publish(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(release.path(name))
        return release.table(name)

    artifacts.write_history(tables.raw_history(spark, data_dir), release.path("history"))
    history = release.table("history")
    points = tables.pickup_points(spark, data_dir).select("location_name", "lat", "lon")
    zoned, zone_model = zones.zoned_points(points, C.DEFAULT_ZONES)
    zoned = publish("zoned_locations", zoned.coalesce(1))
    publish("pricing_rules", pricing.pricing_rules(history).coalesce(1))
    training = publish("training_rows", fares.training_set(artifacts.between(history, until=cutoff), zoned, cutoff))

    fare_model = fares.fit_fare_model(training)
    fare_model.write().save(f"{release.models}/pipeline")
    zone_model.save(spark, f"{release.models}/zones")
    publish("feature_importance", fares.feature_importance(spark, f"{release.models}/pipeline").coalesce(1))
    holdout = fares.holdout_set(artifacts.between(history, since=cutoff), zoned, cutoff)
    entry = fares.holdout_summary(fares.predict_fares(fare_model, holdout)).withColumn("version", F.lit(version))
    entry.select("version", "total_test_rows", "MAE", "MAPE").coalesce(1).write.mode("append").parquet(
        f"{_root(spark, data_dir)}/log")
    return release


def refresh_batch_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole batch side and publishes it as a new release; returns the rows of each table.

    Everything is computed anew from the input, so a changed input replaces all earlier rows.
    Other jobs of this session and readers of the catalog use the new release from here on.
    """
    release = build_release(spark, data_dir)
    artifacts.use_release(spark, data_dir, release)
    store = artifacts.store(spark, data_dir)
    for name, published in RELEASE_TABLES.items():
        store.publish(published, release.path(name), release.table(name).schema,
                      ("ride_date",) if name == "history" else ())
    counts = [release.table(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for name in RELEASE_TABLES]
    result = counts[0]
    for count in counts[1:]:
        result = result.unionByName(count)
    return result
