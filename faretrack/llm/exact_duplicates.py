"""Find exact copies among documents with a stream that remembers every text it has seen.

The state of the stream has one entry per digest, on disk and without expiry: how many texts
had it, the row that stays, and where that row lies (file and position). A text whose digest
is known already is a hit. Hits are compared with the text at that place byte by byte, so
even two texts with one digest stay apart. A later run over the same state folder reads new
files only, and still finds copies of the oldest text.

All steps are Spark's own operators and functions, without Python on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrack.llm.tables import join_shared_keys, written
from faretrack.session import checkpoint_dir
from faretrack.streaming.sources import single_file_glob

# The state lies on disk, without space set aside in advance for each of its partitions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _located(docs: DataFrame, text_col: str, id_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Id, normalised text, its digest, and the place of each row in its file."""
    text = F.translate(F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("row"))
    return rows.withColumn("digest", digest(F.col("text")))


def remember_texts(stream: DataFrame, folder: str) -> None:
    """Take in all new rows (id, digest, file, row) of a stream; changed entries go to ``folder``/groups."""
    entries = stream.groupBy("digest").agg(F.max(F.struct("id", "file", "row")).alias("kept"), F.count("*").alias("size"))

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/groups/batch_id={batch_id}")

    settings = stream.sparkSession.conf
    before = {name: settings.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        settings.set(name, value)
    try:
        query = (entries.writeStream.outputMode("update").foreachBatch(store)
                 .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            settings.unset(name) if value is None else settings.set(name, value)
    query.awaitTermination()


def regroup_unequal(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Hits whose text differs from the one kept for their digest, grouped by the texts themselves."""
    hits = groups.where("size > 1")
    kept = rows.join(hits.select("digest", "kept.file", "kept.row", "size"), ["file", "row", "digest"]).select(
        "digest", F.col("text").alias("kept_text"), "size")
    compared = join_shared_keys(rows.join(hits.select("digest"), "digest", "left_semi"), written(kept, "kept"), "digest", "size")
    unequal = written(compared.where("text <> kept_text").drop("kept_text"), "unequal")
    own = unequal.groupBy("text").agg(F.max(F.struct("id", "file", "row")).alias("kept"), F.count("*").alias("size"),
                                      F.count("*").alias("uses"))
    return written(join_shared_keys(unequal, own, "text", "uses").drop("text"), "regrouped")


def group_exact_copies(spark: SparkSession, path: str, text_col: str = "text", id_col: str = "doc_id",
                       state_dir: str | None = None, digest: Callable[[Column], Column] = content_digest) -> DataFrame:
    """One row per document of a Parquet file or folder: the id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are the same but for the case of the letters A to Z; a null text
    counts as empty. Of equal texts, the row with the largest id stays, and keep_id is its id.
    Rows without an id come before all others. Of repeated rows with the largest id, the last
    by file and place stays. An empty table gives no rows.

    ``state_dir`` keeps the memory of the stream for later runs, in which only files that are
    new are taken in; without it, a run starts afresh. Files must not change once they are read.
    """
    folder = state_dir or f"{checkpoint_dir(spark)}/corpus/exact-{uuid4().hex}"
    docs = spark.read.parquet(path)
    stream = spark.readStream.schema(docs.schema).parquet(single_file_glob(path))
    remember_texts(_located(stream, text_col, id_col, digest).drop("text"), folder)

    batches = spark.read.parquet(f"{folder}/groups")
    latest = batches.groupBy("digest").agg(F.max_by(F.struct("kept", "size"), "batch_id").alias("entry"))
    groups = written(latest.select("digest", "entry.*"), "groups")
    rows = _located(docs, text_col, id_col, digest)
    regrouped = regroup_unequal(rows, groups)
    less = regrouped.groupBy("digest").agg(F.count("*").alias("unequal"))
    equal = groups.join(less, "digest", "left").select(
        "digest", "kept", (F.col("size") - F.coalesce("unequal", F.lit(0))).alias("size"), F.col("size").alias("uses"))

    light = rows.select("id", "file", "row", "digest", F.sha2("text", 256).alias("text_sha256"))
    by_digest = join_shared_keys(light.join(regrouped, ["file", "row"], "left_anti"), equal, "digest", "uses")
    by_text = light.join(regrouped.select("file", "row", "kept", "size"), ["file", "row"])
    is_kept = (F.col("file") == F.col("kept.file")) & (F.col("row") == F.col("kept.row"))
    return by_digest.unionByName(by_text).select(
        F.col("id").alias(id_col), F.col("kept.id").alias("keep_id"), F.col("size").alias("group_size"),
        is_kept.alias("kept"), "text_sha256")
