"""Session settings and the shared folder where jobs keep their tables and models."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Setting that names the folder for written tables and models; defaults to a
# folder inside the cluster's shared checkpoint folder.
STORE_SETTING = "faretrack.store.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session without one uses a folder inside its warehouse folder, which the
    cluster also places on shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def store_dir(spark: SparkSession) -> str:
    """Root folder for tables, models and stream checkpoints written by the jobs."""
    path = spark.conf.get(STORE_SETTING, None)
    return (path or checkpoint_dir(spark) + "/faretrack").rstrip("/")


def dataset_key(data_dir: str) -> str:
    """A short stable name for a data folder, so artifacts of different inputs never mix."""
    norm = os.path.normpath(data_dir)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = "".join(ch if ch.isalnum() else "_" for ch in os.path.basename(norm))[:24]
    return f"{base}_{digest}"


def dataset_store(spark: SparkSession, data_dir: str) -> str:
    """Folder for everything derived from one data folder."""
    return f"{store_dir(spark)}/{dataset_key(data_dir)}"


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings the jobs are planned for: UTC time, AQE with skew handling, Arrow.

    The number of shuffle partitions is the cluster's, unless one is given.
    """
    given = {} if shuffle_partitions is None else {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
    return given | {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def build_session(master: str | None = None, app_name: str = "faretrack",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
