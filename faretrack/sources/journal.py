"""Append-only tables whose readers see whole commits, and in which a key is stored at most once.

The data of a commit lies in a folder of its own. The commit takes effect with one small file
in the table's journal that names this folder; readers open the folders named there and no
others. So a job that dies half-way leaves nothing behind that a reader could see.

Each journal entry also has the range of keys in its commit. An append looks up its keys only
in commits whose range meets its own. A stream that reads deliveries in order therefore looks
up nothing, while a repeated batch finds its rows stored already and adds none.

One job at a time may write to a table; readers need not wait for it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY = ("folder string, rows long, first_key long, last_key long, origin string, replaces array<string>, "
         "committed_at timestamp")


class JournalTable:
    """An append-only Parquet table under ``root``; ``key`` is its whole-number key column."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "arrival_seq"):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key

    def entries(self) -> list[Row]:
        """All journal entries, also those that a compaction replaced: one small row per commit."""
        try:
            return self.spark.read.schema(ENTRY).parquet(f"{self.root}/journal").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def commits(self) -> list[Row]:
        """Entries whose folders make up the table now."""
        entries = self.entries()
        replaced = {folder for entry in entries for folder in entry.replaces}
        return [entry for entry in entries if entry.folder not in replaced]

    def read(self) -> DataFrame:
        """The table as of now; later commits do not change this frame."""
        return self._read(self.commits())

    def append(self, rows: DataFrame, origin: str | None = None) -> int:
        """Stores the rows whose key the table lacks and returns their number.

        ``rows`` is evaluated more than once, so it should be persisted or stored. Rows without
        a key are all stored; ``origin`` names where they come from, and a second append of the
        same origin then adds nothing.
        """
        commits = self.commits()
        if origin is not None and any(entry.origin == origin for entry in self.entries()):
            return 0
        rows = rows.select(*self.schema.names)
        count, first, last = rows.agg(F.count(F.lit(1)), F.min(self.key), F.max(self.key)).first()
        if not count:
            return 0
        near = [] if first is None else [entry for entry in commits if entry.first_key is not None
                                         and entry.first_key <= last and entry.last_key >= first]
        if near:
            rows = rows.join(self._read(near).select(self.key), self.key, "left_anti").select(*self.schema.names)
        folder = self._write(rows)
        count, first, last = self._bounds(folder) if near else (count, first, last)
        if count:
            self._commit(folder, count, first, last, origin, [])
        return count

    def compact(self, rows_per_file: int = 4_000_000) -> None:
        """Rewrites the table into few large files of neighbouring keys; its rows stay the same."""
        commits = self.commits()
        if len(commits) < 2:
            return
        files = max(1, -(-sum(entry.rows for entry in commits) // rows_per_file))
        ordered = self._read(commits).repartitionByRange(files, F.col(self.key), F.xxhash64(*self.schema.names))
        folder = self._write(ordered)
        self._commit(folder, *self._bounds(folder), None, [entry.folder for entry in commits])

    def publish(self, view: str) -> None:
        """Shows the table as of now to SQL users, as a view of the catalog."""
        folders = ",".join(entry.folder for entry in self.commits())
        source = f"parquet.`{self.root}/data/{{{folders}}}`" if folders else "VALUES (1)"
        columns = [f"CAST({'`' + f.name + '`' if folders else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
                   for f in self.schema.fields]
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(columns)} FROM {source}"
                       + ("" if folders else " WHERE false"))

    def _read(self, commits: list[Row]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/data/{entry.folder}" for entry in commits])

    def _write(self, rows: DataFrame) -> str:
        folder = uuid4().hex
        rows.write.parquet(f"{self.root}/data/{folder}")
        return folder

    def _bounds(self, folder: str) -> Row:
        stored = self.spark.read.schema(self.schema).parquet(f"{self.root}/data/{folder}")
        return stored.agg(F.count(F.lit(1)), F.min(self.key), F.max(self.key)).first()

    def _commit(self, folder: str, count: int, first: int | None, last: int | None, origin: str | None,
                replaces: list[str]) -> None:
        entry = self.spark.createDataFrame([(folder, count, first, last, origin, replaces, None)], ENTRY)
        (entry.withColumn("committed_at", F.current_timestamp()).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/journal"))
