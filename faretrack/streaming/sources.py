"""The ride-message stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrack import schemas


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file, for streaming an archived Parquet file.

    File stream sources watch folders; wrapping the last character in a
    character class turns a file path into a pattern that matches only it.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Ride deliveries from Parquet files under ``path`` (a folder or glob), schema declared.

    New files are picked up in arrival order. ``max_files_per_trigger`` or
    ``max_bytes_per_trigger`` bounds a micro-batch, which always takes at least
    one file; the other files follow in later batches.
    """
    reader = spark.readStream.schema(schemas.RIDE_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def archive_state(spark: SparkSession, path: str) -> str:
    """A name for the source of a stream: it changes when a single archive file is written anew.

    A stream reads each file once, so progress kept under this name lets a rewritten file be
    read again. A folder keeps its name, as its new files are noticed anyway.
    """
    file = F.col("_metadata")
    first = spark.read.schema(schemas.RIDE_MESSAGES).parquet(path).select(
        file["file_name"], F.unix_micros(file["file_modification_time"]), file["file_size"]).limit(1).first()
    single = first is not None and path.rstrip("/").endswith(f"/{first[0]}")
    return f"file-{first[1]}-{first[2]}" if single else "folder"
