"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on whole numbers, so every run and every cluster gives the same codes.
Parts and entries go through a Walsh-Hadamard transform, which multiplies squared distances
by the padded length and changes nothing else. Its coefficients are compared in sequency
order, the slowest wave first. An entry is dropped once its sum so far exceeds the distance
of another one, so most entries cost a few coefficients instead of all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrack.llm.tables import join_shared_keys, written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Coefficients that all entries are compared by first, and how many follow at a time.
FIRST_WAVES, MORE_WAVES = 2, 4
# Vectors that are compared at a time.
BLOCK_VECTORS = 1024


def sequency_order(size: int) -> np.ndarray:
    """The rows of a Hadamard matrix of this size, a power of two, by how often their sign changes."""
    row = np.arange(size)
    # The sign at column c is the parity of the bits that row and column share; it changes
    # between two columns if the row holds an odd number of the bits in which they differ.
    changes = np.zeros(size, dtype=np.int64)
    for column in range(1, size):
        shared = row & (column ^ (column - 1))
        odd = np.zeros(size, dtype=np.int64)
        while shared.any():
            odd ^= shared & 1
            shared >>= 1
        changes += odd
    return np.argsort(changes, kind="stable")


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The integer transform of each row, padded with zeros to a power of two, in sequency order."""
    size = 1 << max(0, int(rows.shape[1] - 1).bit_length())
    values = np.zeros((len(rows), size), dtype=np.int64)
    values[:, :rows.shape[1]] = rows
    half = 1
    while half < size:
        pairs = values.reshape(len(rows), -1, 2, half)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        half *= 2
    return values[:, sequency_order(size)]


def nearest_entries(parts: np.ndarray, waves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the nearest codebook entry (the first of equals) and the squared distance.

    ``waves`` holds the transformed entries.
    """
    own, size = walsh_hadamard(parts), waves.shape[1]
    sums = np.zeros((len(own), len(waves)), dtype=np.int64)
    for wave in range(min(FIRST_WAVES, size)):
        sums += (own[:, wave, None] - waves[None, :, wave]) ** 2
    # The whole distance of the likeliest entry bounds that of the nearest.
    bound = ((own - waves[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for start in range(FIRST_WAVES, size, MORE_WAVES):
        some = slice(start, start + MORE_WAVES)
        sums += ((own[row, some] - waves[entry, some]) ** 2).sum(axis=1)
        near = sums <= bound[row]
        row, entry, sums = row[near], entry[near], sums[near]
    order = np.lexsort((entry, sums, row))
    first = order[np.searchsorted(row[order], np.arange(len(own)))]
    return entry[first], sums[first] // size


def largest_component(width: int) -> int:
    """The bound on scaled components below which no sum of squares leaves 64 bits."""
    size = 1 << max(0, int(width - 1).bit_length())
    return 1 << (30 - size.bit_length())


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), PARTS, -1)


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Usable rows as vec_id, label and vector, with components as whole numbers and a length divisible by PARTS."""
    rows = table.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                        F.transform(vector_col, lambda x: x.cast("double")).alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 0
    missing = -width % PARTS
    limit = float(largest_component((width + missing) // PARTS))
    scaled = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(limit)), F.lit(-limit))))
    return rows.where(F.size("vector") == width).where(F.size("vector") > 0).select(
        "vec_id", "label", F.concat(scaled, F.array_repeat(F.lit(0).cast("long"), missing)).alias("vector"))


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) after one round; entries that no part is nearest to stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        waves = [walsh_hadamard(book) for book in books]
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            for block in pa.Table.from_batches([batch]).to_batches(BLOCK_VECTORS):
                parts = _matrix(block.column(0))
                for part, found in enumerate(waves):
                    entries, _ = nearest_entries(parts[:, part], found)
                    np.add.at(sums[part], entries, parts[:, part])
                    counts[part] += np.bincount(entries, minlength=len(books[part]))
        used = np.flatnonzero(counts)
        width = books.shape[2]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(sums.reshape(-1, width)[used].reshape(-1)), pa.array(np.repeat(counts.reshape(-1)[used], width))],
            names=["entry", "component", "total", "uses"])

    sums = vectors.select("vector").mapInArrow(add_up, "entry long, component long, total long, uses long")
    # Tasks send one row per component and used entry, whatever the number of vectors; the exact
    # sum of many tasks may need more than 64 bits.
    totals = sums.groupBy("entry", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                                    F.sum("uses").alias("uses"))
    means = totals.collect()
    codebooks = codebooks.copy()
    flat = codebooks.reshape(-1, codebooks.shape[2])
    for row in means:
        flat[row.entry, row.component] = int(row.total) // row.uses
    return codebooks


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> DataFrame:
    """The id, code, error, label_error and codebooks_sha256 of every usable vector.

    Components are multiplied by 1024 and rounded down. A vector is cut into four parts, each
    with a codebook of 256 entries that starts as the parts of the smallest ids and follows
    its nearest parts for four rounds. ``code`` holds two hex digits per part; ``error`` is
    the squared distance between the vector and its entries, and label_error its sum over all
    vectors of the label, where null is a label too.

    A vector takes no part if it is null or empty, or has null, NaN or infinite components, or
    another length than most have. A length not divisible by four is filled up with zeros.
    Components of ten thousands and more, far from any embedding's, count as the largest that
    64-bit sums allow. Repeated rows each count and get a code; rows without an id come last
    when codebooks start. Fewer than 256 vectors give as many entries; none give no rows.
    """
    spark = table.sparkSession
    vectors = written(whole_vectors(table, id_col, vector_col, label_col), "vectors")
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").toArrow()
    layout = f"vec_id {table.schema[id_col].dataType.simpleString()}, label {table.schema[label_col].dataType.simpleString()}"
    if not first.num_rows:
        return spark.createDataFrame([], f"{layout}, code string, error long, label_error long, codebooks_sha256 string").drop(
            "label").withColumnRenamed("vec_id", id_col)
    codebooks = np.ascontiguousarray(_matrix(first["vector"].combine_chunks()).transpose(1, 0, 2))
    for _ in range(ROUNDS):
        codebooks = improved(vectors, codebooks)
    shared = spark.sparkContext.broadcast(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waves = [walsh_hadamard(book) for book in shared.value]
        for batch in batches:
            for block in pa.Table.from_batches([batch]).to_batches(BLOCK_VECTORS):
                parts = _matrix(block.column(2))
                found = [nearest_entries(parts[:, part], book) for part, book in enumerate(waves)]
                codes = np.stack([entries for entries, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), block.column(1), pa.array([row.tobytes().hex() for row in codes]),
                     pa.array(sum(errors for _, errors in found))], names=["vec_id", "label", "code", "error"])

    coded = written(vectors.mapInArrow(assign, f"{layout}, code string, error long"), "codes")
    # Equal labels are joined by their text, so that null can be one of them.
    named = coded.withColumn("label", F.to_json(F.struct("label")))
    sums = named.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("uses"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return join_shared_keys(named, sums, "label", "uses").select(
        F.col("vec_id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
