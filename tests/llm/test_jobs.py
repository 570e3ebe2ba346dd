"""Corpus jobs and the pipeline on whole tables with nulls and repeated rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from faretrack.llm import jobs
from tests.conftest import data_dir
from tests.llm.test_text_operators import WORD

SECRETS = {"assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                      r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
           "access": (r"(AKIA[A-Z0-9]+)", 16), "hex": (r"([0-9a-f]+)", 32)}


def digest(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def texts_of(table):
    """Ids and texts of a table as plain values, with None for null."""
    frame = pd.read_parquet(f"{data_dir('odd')}/{table}.parquet")
    key = frame.columns[0]
    return [(None if pd.isna(i) else i, None if pd.isna(text) else text) for i, text in zip(frame[key], frame["text"])]


def rows_alike(got, expected):
    assert Counter(map(tuple, got)) == Counter(expected)


def test_secret_digests_follow_the_patterns(spark):
    expected = []
    for i, text in texts_of("documents"):
        spans = [(m.start(), list(SECRETS).index(kind), m.end(), kind) for kind, (pattern, least) in SECRETS.items()
                 for m in re.finditer(pattern, text or "") if len(m.group(1)) >= least]
        counts = Counter(span[3] for span in spans)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        expected.append((i, *(counts[kind] for kind in SECRETS), digest(joined)))
    found = jobs.document_secrets(spark, data_dir("odd")).collect()
    rows_alike([row[:5] for row in found], expected)
    assert all(digest(",".join(s for s in row.spans.split(",") if not s.startswith("random"))) == row.base_sha256
               for row in found)


def lowered_words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_contamination_digests_name_the_items(spark):
    windows = {}
    for item, text in texts_of("benchmark"):
        run = lowered_words(text)
        size = min(13, len(run))
        for start in range(len(run) - size + 1 if run and item is not None else 0):
            windows.setdefault(tuple(run[start:start + size]), set()).add(str(item))
    sizes, expected = {len(window) for window in windows}, []
    for i, text in texts_of("documents"):
        run, hit, items = lowered_words(text), set(), set()
        for size in sizes:
            for start in range(len(run) - size + 1):
                if named := windows.get(tuple(run[start:start + size])):
                    hit |= set(range(start, start + size))
                    items |= named
        expected.append((i, len(run), len(hit), len(items), digest(",".join(sorted(items))),
                         len(hit) > 0 and 20 * len(hit) >= len(run)))
    rows_alike([row[:6] for row in jobs.benchmark_contamination(spark, data_dir("odd")).collect()], expected)


def test_digests_of_text_without_repeated_passages(spark):
    runs = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in texts_of("documents")]
    starts = Counter(tuple(run[at:at + 35]) for _, run in runs for at in range(len(run) - 34))
    expected = []
    for i, run in runs:
        cut = {at + k for at in range(len(run) - 34) if starts[tuple(run[at:at + 35])] > 1 for k in range(35)}
        expected.append((i, len(run), len(cut), digest(" ".join(w for at, w in enumerate(run) if at not in cut))))
    rows_alike(jobs.unrepeated_text(spark, data_dir("odd")).collect(), expected)


@pytest.fixture
def corpus(spark, scratch_dir):
    """A data folder whose documents have columns named like those that operators add."""
    def make(docs):
        docs.selectExpr("*", "'own' as score", "'own' as n_words", "'own' as lang_pred", "'own' as group_id").write.parquet(
            f"{scratch_dir}/documents.parquet")
        spark.read.parquet(f"{data_dir('odd')}/benchmark.parquet").write.parquet(f"{scratch_dir}/benchmark.parquet")
        return scratch_dir
    return make


def test_every_stage_keeps_columns_and_only_the_documents_it_should(spark, corpus):
    folder = corpus(spark.read.parquet(f"{data_dir('odd')}/documents.parquet"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).persist()
        assert kept.schema.names == docs.schema.names and 0 < kept.count() <= docs.count()
        assert kept.where("score <> 'own' or n_words <> 'own' or lang_pred <> 'own' or group_id <> 'own'").count() == 0
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(row.doc_id for row in docs.collect())


def test_the_pipeline_takes_an_empty_table(spark, corpus):
    folder = corpus(spark.read.parquet(f"{data_dir('odd')}/documents.parquet").where("false"))
    assert corpus_pipeline.run(spark, folder).count() == 0
