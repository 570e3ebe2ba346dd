"""Corpus jobs over the tables of a data folder; each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrack.llm.decontamination import mark_benchmark_text
from faretrack.llm.exact_duplicates import group_exact_copies
from faretrack.llm.language_id import predicted_languages
from faretrack.llm.license_scan import scan_licenses
from faretrack.llm.near_duplicates import group_near_duplicates
from faretrack.llm.nearest_neighbours import nearest_neighbours
from faretrack.llm.repeated_passages import remove_repeated_passages
from faretrack.llm.secret_scan import secret_digests
from faretrack.llm.sequence_packing import pack_documents
from faretrack.llm.token_counts import count_tokens
from faretrack.llm.vector_codes import compress_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of the group stays."""
    return group_near_duplicates(_table(spark, data_dir, "documents"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document, to keep out text that must not be trained on."""
    found = scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.array_sort(F.array_distinct("license_matches.license")).alias("licenses"),
                        "license_matches")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return count_tokens(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces in training sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    marked = mark_benchmark_text(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                 _table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("found_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"), "contaminated",
                         "marked_spans")


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 35 words or more that the corpus has elsewhere too."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, and where they stand."""
    return secret_digests(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    return predicted_languages(_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are the same text, and which of each group stays."""
    return group_exact_copies(spark, f"{data_dir}/documents.parquet")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code for every vector, and how far it is from the vector."""
    return compress_vectors(_table(spark, data_dir, "embeddings"))
