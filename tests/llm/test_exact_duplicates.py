"""Exact copies, against a dictionary of all texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from faretrack.llm.exact_duplicates import group_exact_copies

TEXTS = [None, "", "One text", "ONE TEXT", "one  text", "É", "é", "x" * 100_000, "X" * 100_000] + ["hot"] * 40 + [str(i) for i in range(30)]


def plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


def stored(spark, folder, rows, files=3):
    spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(files).write.mode("append").parquet(folder)


def test_copies_are_grouped_and_the_largest_id_stays(spark, scratch_dir):
    rows = list(enumerate(TEXTS))
    stored(spark, scratch_dir + "/docs", [(*row, "own") for row in rows])
    found = group_exact_copies(spark, scratch_dir + "/docs")
    assert sorted(map(tuple, found.collect())) == plain_groups(rows)


def test_texts_with_one_digest_stay_apart(spark, scratch_dir):
    rows = list(enumerate(TEXTS))
    stored(spark, scratch_dir + "/docs", [(*row, "own") for row in rows])
    weak = group_exact_copies(spark, scratch_dir + "/docs", digest=lambda text: F.substring(F.sha2(text, 256), 1, 1))
    assert sorted(map(tuple, weak.collect())) == plain_groups(rows)


def test_a_later_run_remembers_old_texts_and_reads_new_files_only(spark, scratch_dir):
    docs, state = scratch_dir + "/docs", scratch_dir + "/state"
    stored(spark, docs, [(5, "old", ""), (6, "other", "")])
    group_exact_copies(spark, docs, state_dir=state)
    stored(spark, docs, [(9, "OLD", ""), (7, "new", "")])
    found = group_exact_copies(spark, docs, state_dir=state)
    assert sorted(map(tuple, found.collect())) == plain_groups([(5, "old"), (6, "other"), (9, "OLD"), (7, "new")])
    again = group_exact_copies(spark, docs, state_dir=state)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found.collect()))


def test_missing_and_repeated_ids_and_an_empty_table(spark, scratch_dir):
    stored(spark, scratch_dir + "/docs", [(None, "a", ""), (1, "a", ""), (1, "a", ""), (None, "b", "")])
    found = group_exact_copies(spark, scratch_dir + "/docs").collect()
    assert sorted((row.doc_id or 0, row.keep_id or 0, row.group_size, row.kept) for row in found) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True)]
    stored(spark, scratch_dir + "/empty", [], files=1)
    assert group_exact_copies(spark, scratch_dir + "/empty").count() == 0
