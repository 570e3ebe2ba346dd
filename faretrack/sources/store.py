"""Named tables kept in a shared folder and published through the Spark catalog.

A replaced table is written to a fresh version folder and then the catalog
entry is pointed at it, a single metadata change: readers that go through the
catalog see the old version or the new one, never a mix of files. Old versions
stay on storage for readers still using them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faretrack.session import dataset_key, dataset_store


class TableStore:
    """Tables of one dataset: ``<root>/<table>/<version>`` plus a catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        return cls(spark, dataset_store(spark, data_dir) + "/tables", "faretrack_" + dataset_key(data_dir))

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def new_version_path(self, name: str) -> str:
        return f"{self.root}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def replace(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = (),
                files: int | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and publish it; returns the table."""
        path = self.new_version_path(name)
        out = df.coalesce(files) if files else df
        writer = out.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.publish(name, path, df.schema, partition_by)
        return self.read(name)

    def publish(self, name: str, path: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
        """Point the catalog entry at ``path`` with one metadata update.

        A partitioned table is published as a view over its version folder, so
        partitions are discovered from that folder alone and a new version never
        inherits the partitions of an old one.
        """
        table = self.qualified(name)
        if partition_by:
            self.publish_folder(name, path)
            return
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {table}")

    def publish_folder(self, name: str, path: str) -> None:
        """Publish a Parquet folder as a view, which also shows files added to it later."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT * FROM parquet.`{path}`")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str:
        """Where the published version of a table lives."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        info = {r.col_name: r.data_type for r in rows}
        if "Location" in info:
            return info["Location"]
        text = info.get("View Text", "")
        return text[text.index("`") + 1:text.rindex("`")]

    def create_or_truncate(self, name: str, schema: T.StructType) -> DataFrame:
        """Create an empty table with the schema, or empty an existing one keeping its schema.

        Emptying publishes a new, empty version; no file is deleted, and readers
        see the old rows or none.
        """
        if self.exists(name):
            schema = self.read(name).schema
        path = self.new_version_path(name)
        self.spark.createDataFrame([], schema).coalesce(1).write.mode("error").parquet(path)
        self.publish(name, path, schema)
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.insertInto(self.qualified(name))

    def compact(self, name: str, rows_per_file: int = 4_000_000) -> DataFrame:
        """Rewrite a table into few large files and publish it atomically; rows are unchanged.

        The file count follows the row count (a footer-only count for Parquet),
        so each output file holds about ``rows_per_file`` rows.
        """
        current = self.read(name)
        files = max(1, -(-current.count() // rows_per_file))
        path = self.new_version_path(name)
        current.repartition(files).write.mode("error").parquet(path)
        self.publish(name, path, current.schema)
        return self.read(name)
