"""Stages of the corpus pipeline, on tables with repeated ids."""

from __future__ import annotations

import corpus_pipeline


def words(name, count=40):
    return " ".join(f"{name}{i}" for i in range(count))


def test_near_duplicates_are_dropped_by_row_not_by_id(spark):
    rows = [(7, words("a")), (7, words("a")),  # a repeated row
            (3, words("b")), (9, words("b")), (9, words("c")),  # one id with two texts, of which one is a copy
            (None, words("c")), (None, words("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda row: row[1]) == [
        (7, words("a")), (3, words("b")), (9, words("c")), (None, words("d"))]
