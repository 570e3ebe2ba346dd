"""Prepare a corpus for training: from raw documents to packed sequences, stage by stage.

Each stage is a function of the session, the documents its predecessor kept, and the data
folder. Its result is written to the shared checkpoint folder and read back, so a stage
starts from files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrack.llm.decontamination import mark_benchmark_text
from faretrack.llm.language_id import identify_languages, learn_languages
from faretrack.llm.near_duplicates import group_near_duplicates
from faretrack.llm.secret_scan import mask_secrets
from faretrack.llm.sequence_packing import pack_documents
from faretrack.llm.tables import written


def _judged(docs: DataFrame, mark: Callable[[DataFrame], DataFrame], keep: str) -> DataFrame:
    """Rows for which a condition holds on what ``mark`` adds to their text.

    The rows keep their own columns, also one that has the name of an added column.
    """
    own = docs.toDF(*[f"own_{name}" for name in docs.columns]).withColumn("text", F.col("own_text"))
    return mark(own).where(keep).select(*[F.col(f"own_{name}").alias(name) for name in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labels name; ``lang`` keeps its given value.

    Documents without a letter go, so also those with a null or empty text. Repeated rows are
    judged alike. If no document has a label, no language can be told, and all others stay.
    """
    model = learn_languages(docs)
    return _judged(docs, lambda own: identify_languages(own, model), "lang_accepted")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the row with the smallest id; rows without an id come last.

    Every row counts for itself: a repeated row stays once, and an id with two unlike texts keeps both.
    """
    own = docs.toDF(*[f"own_{name}" for name in docs.columns])
    # Keys are written out first, as a second run of the same plan may number the rows otherwise.
    rows = written(own.withColumn("row_key", F.monotonically_increasing_id()), "rows")
    groups = group_near_duplicates(rows, "own_text", "row_key").join(rows.select("row_key", "own_doc_id"), "row_key")
    rank = F.struct(F.col("own_doc_id").isNull(), "own_doc_id", "row_key")
    kept = groups.groupBy("group_id").agg(F.min_by("row_key", rank).alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").select(own.columns).toDF(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items.

    A null or empty text is clean, and repeated rows are judged alike. An empty benchmark, or one
    of nulls, leaves all documents.
    """
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _judged(docs, lambda own: mark_benchmark_text(own, benchmark), "not contaminated")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by a mark of its kind; null texts stay null."""
    return mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids.

    A null or empty text is a piece with the end token alone; a repeated row is packed again.
    """
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scan", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
