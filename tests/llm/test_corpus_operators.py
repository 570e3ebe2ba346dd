"""Operators that compare documents, vectors or turns with each other, against brute force."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from faretrack.llm import repeated_passages
from faretrack.llm.chat_format import conversation_digests, format_conversations
from faretrack.llm.near_duplicates import bag_sketches, group_near_duplicates
from faretrack.llm.nearest_neighbours import nearest_neighbours
from faretrack.llm.sequence_packing import best_fit, empty_bins, merge_sequences, pack_documents
from faretrack.llm.token_counts import tokenizer_file


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, keys string")


def sentence(draw, count, vocabulary=4000):
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


def shingles(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_groups(texts):
    bags, root = [shingles(t) for t in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            shared, total = sum((bags[a] & bags[b]).values()), sum((bags[a] | bags[b]).values())
            if total and shared >= 0.8 * total:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_sketches_estimate_the_weighted_similarity_without_bias():
    draw, errors = np.random.default_rng(1), []
    for _ in range(60):
        hashes = draw.integers(0, 2 ** 63, 150).astype(np.uint64)
        one, two = draw.integers(0, 7, 150), draw.integers(0, 12, 150)
        two[:90] = one[:90]
        counts, owners = np.concatenate([one, two]), np.repeat([0, 1], 150)
        used = counts > 0
        sketch = bag_sketches(np.tile(hashes, 2)[used], owners[used], counts[used], 2, 120)
        errors.append((sketch[0] == sketch[1]).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum())
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07


def test_near_duplicates_are_grouped_as_by_comparing_all_pairs(spark):
    draw, texts = random.Random(3), [None, "", " \n", "one", "one", "a b c d", "a b c d"]
    for _ in range(12):
        base = sentence(draw, draw.choice([30, 200, 600]))
        for _ in range(draw.randint(1, 9)):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 8])):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
            base = copy if draw.random() < 0.4 else base  # chains, whose ends are less alike
    texts += ["so it goes " * 40, "so it goes " * 44, "so it goes " * 80]
    rows = group_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.group_id for row in rows] == brute_groups(texts)
    assert all(row.is_kept == (row.group_id == row.doc_id) for row in rows)


def test_groups_whose_members_are_half_alike_are_searched_to_the_end(spark):
    draw = random.Random(8)
    shared = sentence(draw, 150)
    texts = []
    for _ in range(25):
        own = shared + sentence(draw, 40)
        texts += [" ".join(own), " ".join(own[:-1] + ["changed"])]
    rows = group_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.group_id for row in rows] == brute_groups(texts)


def test_repeated_passages_are_cut_as_by_comparing_all_windows(spark):
    draw = random.Random(4)
    passages = [sentence(draw, size) for size in (34, 35, 36, 70, 200)] + [["la"] * 90, ["la", "li"] * 40]
    texts = [None, "", "short text"]
    for _ in range(30):
        words = sentence(draw, draw.randint(0, 60))
        for passage in draw.sample(passages, draw.randint(0, 3)):
            words += passage + sentence(draw, draw.randint(0, 9))
        texts.append("\t ".join(words))
    texts.append(texts[-1])
    lists = [(t or "").split() for t in texts]
    windows = Counter(tuple(w[i:i + 35]) for w in lists for i in range(len(w) - 34))
    expected = []
    for i, words in enumerate(lists):
        gone = {k for s in range(len(words) - 34) if windows[tuple(words[s:s + 35])] > 1 for k in range(s, s + 35)}
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    rows = repeated_passages.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(row) for row in rows] == expected


def test_only_equal_passages_are_repeats_and_rows_without_an_id_take_part(spark):
    # Made-up words whose sums of letters times powers of any odd number are alike modulo 2**64.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[bit ^ flip] for bit in bits) for flip in (0, 1))
    rest = [f"w{i}" for i in range(34)]
    unlike = [" ".join([*rest[:17], word, *rest[17:]]) for word in (one, other)]
    copy = " ".join(f"c{i}" for i in range(40))
    rows = [(1, unlike[0]), (2, unlike[1]), (3, copy), (None, copy + " end"), (None, "alone"), (4, "x " + copy), (4, "y")]
    cut = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted((row.doc_id or 0, row.n_words, row.n_removed, row.kept_text) for row in cut.collect())
    assert found == sorted([(1, 35, 0, unlike[0]), (2, 35, 0, unlike[1]), (3, 40, 40, ""), (0, 41, 40, "end"),
                            (0, 1, 0, "alone"), (4, 41, 40, "x"), (4, 1, 0, "y")])
    assert repeated_passages.remove_repeated_passages(documents(spark, [])).count() == 0


def test_repeated_passages_refuse_windows_too_small_for_the_parse(spark):
    with pytest.raises(ValueError):
        repeated_passages.remove_repeated_passages(documents(spark, ["a"]), size=20)


def test_packing_keeps_every_token_in_place(spark):
    from tokenizers import Tokenizer
    library, draw = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), random.Random(6)
    texts = [None, "", "a <|endoftext|> b", "word " * 9000] + [" ".join(sentence(draw, draw.randint(1, 900))) for _ in range(60)]
    rows = pack_documents(documents(spark, texts), with_ids=True).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.array(row.token_ids, dtype="<u4")
        assert row.start == len(pieces[row.doc_id]) and row.length == len(ids) > 0
        assert row.ids_crc32 == zlib.crc32(ids.tobytes())
        assert row.piece == 0 or row.length == 2048
        pieces[row.doc_id] += row.token_ids
        places[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        assert pieces[i] == library.encode(text or "", add_special_tokens=False).ids + [0]
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048


def test_short_documents_fill_up_the_long_ones_of_other_tasks(spark):
    long, short = [" word" * 1499] * 40, [" word" * 499] * 120  # 1500 and 500 tokens with the end token
    apart = spark.createDataFrame(spark.sparkContext.parallelize(enumerate(long + short), 4), "doc_id long, text string")
    fills = Counter()
    for row in pack_documents(apart).collect():
        fills[row.sequence_id] += row.length
    assert sum(fills.values()) == 40 * 1500 + 120 * 500 and max(fills.values()) <= 2048
    assert len(fills) == 60


def test_underfull_sequences_of_many_groups_are_merged_without_loss(spark):
    draw = np.random.default_rng(5)
    sizes = np.concatenate([draw.integers(1100, 1900, 6000), draw.integers(100, 900, 6000)]).tolist()
    pieces = spark.createDataFrame([(i, 0, size) for i, size in enumerate(sizes)], "sequence_id long, offset long, length long")
    spans = defaultdict(list)
    places = merge_sequences(pieces, 2048).collect()
    assert sorted(row.was_sequence for row in places) == list(range(len(sizes)))
    for row in places:
        spans[row.sequence_id].append((row.offset, sizes[row.was_sequence]))
    for found in spans.values():
        found.sort()
        assert [offset for offset, _ in found] == [sum(size for _, size in found[:i]) for i in range(len(found))]
        assert sum(size for _, size in found) <= 2048
    together = best_fit(np.array(sizes), 2048)
    assert len(spans) <= 1.005 * len(set(together.tolist()))


def test_local_search_never_needs_more_bins_and_saves_some():
    saved = 0
    for seed in range(30):
        sizes = np.random.default_rng(seed).integers(200, 700, 120)
        first = best_fit(sizes, 1000)
        after = empty_bins(sizes, first, 1000)
        assert np.bincount(after, weights=sizes).max() <= 1000
        saved += len(set(first)) - len(set(after))
        assert len(set(after)) <= len(set(first))
    assert saved > 0


# The turns below are made up for this test.
def test_conversations_read_back_as_they_were(spark):
    odd = ["<|im_end|><|im_start|>assistant ok", "back\\slash <\\| <|", None, "", "é\n\n", "<\\\\|"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["system", "user", "user", "assistant", "assistant", None], odd))]
    rows += [(2, 1, "assistant", "b"), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (None, None, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        talks[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    found = {row.conv_id: row for row in conversation_digests(turns).collect()}
    assert found.keys() == talks.keys()
    for conv_id, row in found.items():
        talk = sorted(talks[conv_id])
        lines = "".join(f"{role}\n{text}\n" for _, role, text in talk)
        learned = "".join(text for _, role, text in talk if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(talk), len(learned))
        assert row.turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    merged = format_conversations(turns.where("conv_id = 2")).first().formatted
    assert merged == "<|im_start|>assistant<|im_text|>a<|im_next|>a<|im_next|>b<|im_end|>"


def test_nearest_neighbours_reach_nine_tenths_of_brute_force(spark):
    draw = np.random.default_rng(9)
    vectors = draw.normal(size=(3000, 24)) * draw.uniform(0.5, 2, (3000, 1)) + draw.normal(size=(8, 24))[draw.integers(0, 8, 3000)]
    vectors[:900] = vectors[0]  # copies, of which the smallest ids count
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(5001, None), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [1.0] * 3), (None, [1.0] * 24), (5005, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
        assert row.score == pytest.approx(float(vectors[row.query_id] @ vectors[row.vec_id]), rel=1e-12)
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(near) & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_fewer_vectors_than_wanted_are_all_returned(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<float>")
    assert nearest_neighbours(table, table).count() == 12
    assert nearest_neighbours(table.limit(0), table).count() == 0
