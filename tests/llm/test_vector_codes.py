"""Vector codes against plain distances to every codebook entry."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from faretrack.llm.vector_codes import compress_vectors, nearest_entries, sequency_order, walsh_hadamard

COLUMNS = "vec_id long, embedding array<float>, label string, code string"


def plain_codes(vectors):
    """Codes, errors and codebooks by comparing each part with each entry."""
    parts = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64).reshape(len(vectors), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()
    for turn in range(5):
        apart = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=2)
        if turn < 4:
            for part, entry in {(p, e) for row in nearest for p, e in enumerate(row.tolist())}:
                books[part, entry] = parts[nearest[:, part] == entry, part].sum(axis=0) // (nearest[:, part] == entry).sum()
    return nearest, apart.min(axis=2).sum(axis=1), hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()


def test_codes_equal_those_of_plain_distances(spark):
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(700, 20)), 1).astype(np.float32)  # coarse, so that distances tie
    vectors[300:400] = vectors[0]
    labels = [None if i % 3 == 0 else "a" if i % 3 == 1 else "b" for i in range(700)]
    rows = [(i, vector.tolist(), label, "own") for i, (vector, label) in enumerate(zip(vectors, labels))]
    odd = [(-1, None, "a", ""), (-2, [None] * 20, "a", ""), (-3, [float("nan")] * 20, "a", ""), (-4, [float("inf")] * 20, "a", ""),
           (-5, [1.0] * 3, "a", ""), (-6, [], None, "")]
    found = compress_vectors(spark.createDataFrame(odd + rows[::-1], COLUMNS)).orderBy("vec_id").collect()
    codes, errors, digest = plain_codes(vectors)
    by_label = Counter()
    for label, error in zip(labels, errors.tolist()):
        by_label[label] += error
    assert [tuple(row) for row in found] == [
        (i, bytes(code.tolist()).hex(), int(error), by_label[label], digest)
        for i, (code, error, label) in enumerate(zip(codes, errors, labels))]


def test_few_vectors_odd_lengths_and_empty_tables(spark):
    rows = [(1, [0.5, 1e30, -1e30], None, ""), (1, [0.5, 1e30, -1e30], None, ""), (None, [0.0, 0.0, 0.0], "a", "")]
    found = compress_vectors(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((row.vec_id or 0, row.code, row.error) for row in found) == [(0, "02020200", 0)] + [(1, "00000000", 0)] * 2
    assert compress_vectors(spark.createDataFrame([], COLUMNS)).columns == found[0].__fields__
    assert compress_vectors(spark.createDataFrame([(1, None, "", "")], COLUMNS)).count() == 0


def test_waves_are_in_order_and_keep_distances():
    one, two = np.random.default_rng(1).integers(-9999, 9999, (2, 50, 13))
    assert (((walsh_hadamard(one) - walsh_hadamard(two)) ** 2).sum(axis=1) == 16 * ((one - two) ** 2).sum(axis=1)).all()
    waves = walsh_hadamard(np.eye(8, dtype=np.int64)).T
    assert (np.diff(waves, axis=1) != 0).sum(axis=1).tolist() == list(range(8)) and sorted(sequency_order(8)) == list(range(8))
    entries, apart = nearest_entries(one, walsh_hadamard(np.concatenate([two, one])))
    assert entries.tolist() == list(range(50, 100)) and not apart.any()
