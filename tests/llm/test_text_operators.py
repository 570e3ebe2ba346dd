"""Operators that add columns to whole texts, against plain Python versions of the same rules."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from faretrack.llm.decontamination import mark_benchmark_text
from faretrack.llm.language_id import held_out, identify_languages, learn_languages
from faretrack.llm.license_notices import NOTICES
from faretrack.llm.license_scan import scan_licenses
from faretrack.llm.secret_scan import find_secrets, learn_string_model, mask_secrets, scan_secrets, train_string_model, random_strings
from faretrack.llm.token_counts import TokenCounter, count_tokens, tokenizer_file
from tests.conftest import data_dir

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def documents(spark, texts):
    """A row per text, with a column whose name a result also has."""
    rows = [(i, text, "own") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def plain_marks(text, items):
    """Words of a text inside occurring windows, by comparing every window with every item."""
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    hit, found = set(), set()
    for item, item_text in items:
        run = WORD.findall((item_text or "").translate({c: c + 32 for c in range(65, 91)}))
        size = min(13, len(run))
        for start in range(len(run) - size + 1 if run else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == run[start:start + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("characters", [100, 1_000_000])  # many automatons, and one for all items
def test_benchmark_text_is_marked_as_by_comparing_all_windows(spark, characters):
    draw = random.Random(5)

    def words(count):
        return " ".join(draw.choice(["the", "A", "b,", "é", "c-d", "12"]) for _ in range(count))

    items = [(i, words(draw.randint(1, 40))) for i in range(3, 12)]
    items += [(20, "one, two three"), (21, None), (22, ""), (23, "!!"), (3, items[0][1])]
    texts = [None, "", "...", "ONE two three", "one two", words(400), "x" * 9]
    texts += [f"{words(20)} {draw.choice(items[:9])[1]} zz {words(9)}" for _ in range(15)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = mark_benchmark_text(documents(spark, texts), benchmark, with_clean_text=True,
                                 automaton_characters=characters)
    for row in marked.collect():
        count, hit, found = plain_marks(row.text, items)
        assert (row.n_words, row.n_hit, row.found_items) == (count, hit, found)
        assert row.contaminated == (hit > 0 and 20 * hit >= count)
        assert len(WORD.findall((row.clean_text or "").lower())) == count - hit


def test_long_items_need_thirteen_words_in_a_row(spark):
    item = " ".join(f"w{i}" for i in range(30))
    texts = [" ".join(f"w{i}" for i in range(4, 4 + size)) for size in (12, 13, 20)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    hits = mark_benchmark_text(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [row.n_hit for row in hits] == [0, 13, 20]


def test_an_empty_benchmark_marks_nothing(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    row = mark_benchmark_text(documents(spark, ["a b c"]), benchmark).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (3, 0, False)


@pytest.fixture(scope="module")
def library_tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def test_token_counts_equal_the_library(spark, library_tokenizer):
    texts = [None, "", "Don't  STOP\n\n42 times", "<|endoftext|> x <|startoftext|>", "ΣΑΣ İı ﬁ é é", "ab" * 5000, "a", "a"]
    rows = count_tokens(documents(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        expected = len(library_tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), expected, expected > 2048)


def test_token_counts_of_mixed_characters_equal_the_library(library_tokenizer):
    counter, draw = TokenCounter(tokenizer_file("word_bpe_49k.json")), random.Random(2)
    signs = [chr(c) for c in [*range(0x250), *range(0x300, 0x400), *range(0x2000, 0x2070), 0x1F600, 0xAC00]]
    signs += ["the", " ", "'s", "<|endoftext|>"] * 20
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=draw.randint(0, 12)))
        assert counter.count(text) == len(library_tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


# The credentials below are made up for these tests.
def test_secrets_of_known_kinds_are_found_where_they_stand():
    model = train_string_model(random_strings(2000), ["documentation", "internationally", "Requirement"] * 50)
    cases = {
        'x token = "abcd1234efgh"': [(2, 23, "assign")],
        "PASSWORD:short api_key=abcdefgh api-key=abcdefgh": [(15, 31, "assign")],
        "token:secret:abcdefgh1": [],
        "AKIAABCDEFGHIJKL AKIAABC": [(0, 16, "access")],
        "é " + "0a" * 16 + "g " + "0a" * 15: [(2, 34, "hex")],
        "": [], "paſſword=abcdefghij": [],
    }
    for text, expected in cases.items():
        assert [s for s in find_secrets(text, model) if s[2] != "random"] == expected, text
    assert [s[2] for s in find_secrets("key wJq7rXUtnFEMIK7MDENGbPxRfiCY3kq9", model)] == ["random"]
    assert find_secrets("internationallyinternationally documentation", model) == []


def test_random_keys_are_found_and_names_with_numbers_are_not(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "text")
    model = learn_string_model(docs)
    names = ["release-notes-2024-11-30-draft", "docs/guide/chapter12/section3", "test_convolution_layer_forward_3d",
             "src/main/java/com/example/Util2", "user_profile_image_1280x720"]
    assert [name for name in names if find_secrets(name, model)] == []
    keys = [key for key in random_strings(1000, seed=1) if re.search(r"\d", key) and re.search("[A-Za-z]", key)]
    assert sum(bool(find_secrets(key, model)) for key in keys) > 0.97 * len(keys)


def test_secrets_in_a_table_are_masked(spark):
    docs = documents(spark, [None, "", "my secret: abcdefghijk end", "plain words " * 50])
    assert [len(row.secrets) for row in scan_secrets(docs).orderBy("doc_id").collect()] == [0, 0, 1, 0]
    masked = mask_secrets(docs).orderBy("doc_id")
    assert masked.columns == docs.columns
    assert [row.text for row in masked.collect()][:3] == [None, "", "my [secret] end"]


def test_license_statements_are_found_within_other_text(spark):
    filler = "some words of no meaning that stand around it " * 30
    texts = [None, "", filler + "Released under the MIT License. " + filler,
             filler + "\nLicensed under the Apache License, Version 2.0.\n", "This work is licensed under the GNU "
             "General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "the MIT License", filler]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[m["license"] for m in row.license_matches] for row in rows] == [
        [], [], ["MIT"], ["Apache-2.0"], ["GPL-3.0"], ["CC-BY-NC-4.0"], [], []]
    match = rows[2].license_matches[0]
    assert (match["first"], match["end"], match["containment"]) == (270, 275, 1.0)


def test_languages_are_learned_from_labels_and_held_out_texts_are_told_apart(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    model = learn_languages(docs.where(~held_out()))
    tested = identify_languages(docs.where(held_out()), model)
    right = tested.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    odd = identify_languages(documents(spark, [None, "", "123 !?", "The of and that."]), model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score, row.lang_accepted) for row in odd[:3]] == [("und", 0.0, False)] * 3
    assert odd[3].lang_pred == "en" and 0 < odd[3].score <= 1


def test_license_statements_equal_a_search_for_every_template(spark):
    def words(text):
        return WORD.findall(text.lower())

    draw = random.Random(8)
    bsd3 = [text for name, text in NOTICES if name.startswith("BSD")]
    texts = [" ".join([bsd3[0], "some conditions of it", bsd3[1]]), bsd3[0], "x " * 50 + "ALL RIGHTS\n reserved.", "all rights", ""]
    for _ in range(60):
        parts = [" ".join(f"w{draw.randrange(99)}" for _ in range(draw.randint(5, 80))) for _ in range(3)]
        name, text = draw.choice(NOTICES)
        parts.insert(draw.randint(0, 3), text if draw.random() < 0.7 else " ".join(text.split()[:-4]))
        texts.append(" ".join(parts))
    for text, row in zip(texts, scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()):
        own, contained = words(text), {}
        for name, wording in NOTICES:
            run = words(wording)
            size = min(5, len(run))
            wanted = {tuple(run[i:i + size]) for i in range(len(run) - size + 1)}
            share = len(wanted & {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}) / len(wanted)
            if share >= 0.8:
                contained[name] = max(contained.get(name, (0, 0)), (share * len(wanted), share))
        if {"BSD-2-Clause", "BSD-3-Clause"} <= set(contained):
            del contained["BSD-2-Clause"]
        found = {match["license"] for match in row.license_matches}
        # Each text has one statement; of wordings that are alike, the one that fits best is reported.
        assert found == ({max(contained, key=contained.get)} if contained else set()), text


def test_unlearned_languages_and_noise_are_rejected_and_short_clean_texts_stay(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).where("lang is not null")
    clean = docs.where(held_out()).withColumn("text", F.substring_index("text", " ", 12))
    foreign = ["Wczoraj wieczorem poszliśmy do kina, żeby obejrzeć nowy film", "Сегодня утром мы пошли на рынок за хлебом",
               "Eilen illalla menimme elokuviin katsomaan uutta elokuvaa ja söimme jäätelöä",
               "Ma reggel korán keltem, mert dolgoznom kellett a kertben", "qzx vkjw xqzt wvkq zzxj kqvw jxqz vwkx"]
    for left_out in (None, "de"):
        model = learn_languages(docs.where(~held_out() & F.coalesce(F.col("lang") != F.lit(left_out), F.lit(True))))
        found = identify_languages(clean.unionByName(documents(spark, foreign), allowMissingColumns=True), model)
        accepted = {row.lang: row.share for row in found.groupBy("lang").agg(
            F.avg(F.col("lang_accepted").cast("double")).alias("share")).collect()}
        assert accepted.pop(None) == 0
        assert accepted.pop(left_out, 0) < 0.2
        assert min(accepted.values()) > 0.93


def test_without_labels_no_language_is_told(spark):
    for docs in (documents(spark, []), documents(spark, ["some words", None, "12"])):
        model = learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
        rows = identify_languages(docs, model).orderBy("doc_id").collect()
        assert [(row.lang_pred, row.score, row.lang_accepted) for row in rows] == [
            ("und", 0.0, True), ("und", 0.0, False), ("und", 0.0, False)][:len(rows)]


def test_operators_take_empty_tables(spark):
    docs, model = documents(spark, []), train_string_model(random_strings(10), [])
    assert count_tokens(docs).count() == scan_licenses(docs).count() == scan_secrets(docs, model=model).count() == 0
