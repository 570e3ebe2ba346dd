"""Derived dimensions and models, built once per session and data folder.

Zones, fare rules and the fare model feed many reports. Each is computed on
first use, written to the dataset's store (which also cuts lineage) and then
reused from storage by later jobs in the session.
"""

from __future__ import annotations

import os
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrack import config as C
from faretrack.functions.timeparts import utc_date
from faretrack.operators import cleaning, fares, pricing, zones
from faretrack.session import checkpoint_dir, dataset_store
from faretrack.sources import tables
from faretrack.sources.store import TableStore

_lock = threading.Lock()
_builds: dict[tuple, threading.RLock] = {}
_memo: dict[tuple, object] = {}


def _key(spark: SparkSession, data_dir: str, *parts) -> tuple:
    return (spark.sparkContext.applicationId, os.path.normpath(data_dir), *parts)


def _once(spark: SparkSession, data_dir: str, name: tuple, build):
    key = _key(spark, data_dir, *name)
    with _lock:  # held only to find the artifact's own lock, so that builds do not wait for each other
        building = _builds.setdefault(key, threading.RLock())
    with building:
        if key not in _memo:
            _memo[key] = build()
        return _memo[key]


def once(spark: SparkSession, data_dir: str, name: tuple, build):
    """Builds a named artifact of a data folder once per session."""
    return _once(spark, data_dir, name, build)


def remember(spark: SparkSession, data_dir: str, name: tuple, value) -> None:
    """Records a freshly built artifact, replacing any earlier one."""
    _memo[_key(spark, data_dir, *name)] = value


def store(spark: SparkSession, data_dir: str) -> TableStore:
    return _once(spark, data_dir, ("store",), lambda: TableStore.for_dataset(spark, data_dir))


def prepare_checkpoints(spark: SparkSession) -> None:
    """Makes sure that ``DataFrame.checkpoint`` has a shared folder to write to."""
    checkpoint_dir(spark)


def write_history(raw: DataFrame, path: str) -> None:
    """Cleans the raw rides and writes them as history, partitioned by UTC ride date.

    One date's rides meet in few tasks, so a date gets few files; large dates are split.
    """
    dated = cleaning.clean_rides(raw).withColumn("ride_date", utc_date(F.col("timestamp")))
    dated.hint("rebalance", "ride_date").write.partitionBy("ride_date").parquet(path)


def replace_history(spark: SparkSession, data_dir: str, raw: DataFrame) -> DataFrame:
    """Publishes the cleaned rides as the history table, in place of an earlier version."""
    tables_of = store(spark, data_dir)
    path = tables_of.new_version_path("ride_history")
    write_history(raw, path)
    tables_of.publish_folder("ride_history", path)
    return tables_of.read("ride_history")


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned history, published once per session."""
    return _once(spark, data_dir, ("history",),
                 lambda: replace_history(spark, data_dir, tables.raw_history(spark, data_dir)))


def history(spark: SparkSession, data_dir: str, since=None, until=None) -> DataFrame:
    """The cleaned history, read from the published table.

    ``since`` / ``until`` bound the ride time (from, inclusive / to, exclusive);
    they also bound the ride-date partitions, so only the dates in range are read.
    """
    return between(cleaned_table(spark, data_dir), since, until).drop("ride_date")


def between(dated: DataFrame, since=None, until=None) -> DataFrame:
    """Rides of a history table from ``since`` on and before ``until``; only the dates in range are read."""
    df = dated
    if since is not None:
        df = df.where((F.col("ride_date") >= F.lit(_utc(since).date())) & (F.col("timestamp") >= F.lit(_utc(since))))
    if until is not None:
        df = df.where((F.col("ride_date") <= F.lit(_utc(until).date())) & (F.col("timestamp") < F.lit(_utc(until))))
    return df


def _utc(moment):
    """A naive datetime read as UTC; an aware one converted to UTC."""
    import datetime as dt
    if moment.tzinfo is None:
        return moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def version_dir(spark: SparkSession, data_dir: str, kind: str) -> str:
    """A fresh folder for one saved version of a model."""
    return f"{dataset_store(spark, data_dir)}/models/{kind}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def zone_fit(spark: SparkSession, data_dir: str, k: int = C.DEFAULT_ZONES):
    """(zoned locations table, zone model), published and saved once."""
    def build():
        points = tables.pickup_points(spark, data_dir).select("location_name", "lat", "lon")
        zoned, model = zones.zoned_points(points, k)
        table = store(spark, data_dir).replace(zoned, f"zoned_locations_k{k}", files=1)
        model.save(spark, version_dir(spark, data_dir, f"zones_k{k}"))
        return table, model
    return _once(spark, data_dir, ("zones", k), build)


def zoned_locations(spark: SparkSession, data_dir: str, k: int = C.DEFAULT_ZONES) -> DataFrame:
    return zone_fit(spark, data_dir, k)[0]


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare rules per car class from all history, published once."""
    return _once(spark, data_dir, ("rules",), lambda: store(spark, data_dir).replace(
        pricing.pricing_rules(history(spark, data_dir)), "pricing_rules", files=1))


def _fare_model_fit(spark: SparkSession, data_dir: str, cutoff=C.DEFAULT_CUTOFF):
    """(model, saved folder): trained on history before the cutoff, saved with its zone model."""
    def build():
        zoned = zoned_locations(spark, data_dir)
        train = store(spark, data_dir).replace(
            fares.training_set(history(spark, data_dir, until=cutoff), zoned, cutoff), "training_data")
        model = fares.fit_fare_model(train)
        path = version_dir(spark, data_dir, "fare")
        model.write().save(path + "/pipeline")
        zone_fit(spark, data_dir)[1].save(spark, path + "/zones")
        return model, path
    return _once(spark, data_dir, ("fare_model", str(cutoff)), build)


def fare_model(spark: SparkSession, data_dir: str, cutoff=C.DEFAULT_CUTOFF):
    """The fare model trained on history before the cutoff; the training table is published."""
    return _fare_model_fit(spark, data_dir, cutoff)[0]


def model_dir(spark: SparkSession, data_dir: str, cutoff=C.DEFAULT_CUTOFF) -> str:
    """Folder where the fare model (``pipeline``) and its zone model (``zones``) are saved."""
    return _fare_model_fit(spark, data_dir, cutoff)[1]


def use_release(spark: SparkSession, data_dir: str, release, cutoff=C.DEFAULT_CUTOFF) -> None:
    """Lets the other jobs of this session work with the tables and models of a release."""
    remember(spark, data_dir, ("history",), release.table("history"))
    remember(spark, data_dir, ("zones", C.DEFAULT_ZONES), (release.table("zoned_locations"), release.zone_model()))
    remember(spark, data_dir, ("rules",), release.table("pricing_rules"))
    remember(spark, data_dir, ("fare_model", str(cutoff)), (release.fare_model(), release.models))
