"""Readers for the input tables, each with a declared schema.

Every reader selects by column name, so Parquet scans read only the columns a
job uses, and filters written after the read reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faretrack import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; fail when the files lack a declared column."""
    found = set(spark.read.parquet(path).schema.fieldNames())
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "pickup_points"), schemas.PICKUP_POINTS)


def car_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "car_classes"), schemas.CAR_CLASSES)


def live_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "live_rides"), schemas.LIVE_RIDES)


def ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message archive, one row per delivery."""
    return read_declared(spark, table_path(data_dir, "ride_messages"), schemas.RIDE_MESSAGES)


def raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven columns of the raw export that cleaning needs."""
    return read_declared(spark, table_path(data_dir, "ride_history_raw"), schemas.RAW_HISTORY)


def raw_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ids and pickup positions of the raw export."""
    return read_declared(spark, table_path(data_dir, "ride_history_raw"), schemas.RAW_POSITIONS)
