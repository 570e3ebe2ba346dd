"""The prefix tree of conversations, against sums over every prefix in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from faretrack.llm.conversation_tree import conversation_tree, subtree_sums

COLUMNS = "conv_id long, turn long, role string, text string, n_children string"


def plain_tree(talks):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children.get(node, 0),
               leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())


# The turns below are made up for these tests.
@pytest.mark.parametrize("task_turns", [20_000, 40])
def test_tree_equals_sums_over_all_prefixes(spark, task_turns):
    draw = random.Random(3)
    talks = {c: [(draw.choice("ab"), draw.choice(["", "é", "yes"])) for _ in range(draw.randint(0, 6))] for c in range(2, 60)}
    talks[90] = [("a", "long")] * 70  # a chain
    talks[91] = talks[92] = talks[90][:50] + [("b", "other")]
    rows = [(c, turn, role, text or draw.choice([None, ""]), "own") for c, talk in talks.items()
            for turn, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*talks, 90]], "conv_id long")
    found = conversation_tree(spark.createDataFrame(rows, COLUMNS), ids, task_turns)
    assert set(map(tuple, found.collect())) == set(plain_tree(talks))


def test_odd_turns_and_missing_ids(spark):
    rows = [(1, 2, "a", "z", ""), (1, None, None, None, ""), (1, 2, "a", "z", ""), (None, 1, "a", "x", "")]
    found = conversation_tree(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((row.depth, row.conv_id or 0, row.n_convs) for row in found) == [
        (0, 1, 2), (1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)]
    assert conversation_tree(spark.createDataFrame([], COLUMNS)).count() == 0


def test_decomposition_sums_subtrees_of_any_shape():
    draw = random.Random(5)
    for width in (1, 2, 30):
        parents = [-1, -1] + [max(0, i - draw.randint(1, width)) for i in range(2, 200)]
        values = [(draw.randint(0, 9), i) for i in range(200)]
        sizes, expected = [1] * 200, [list(v) for v in values]
        for node in range(199, -1, -1):
            if parents[node] >= 0:
                sizes[parents[node]] += sizes[node]
                expected[parents[node]] = [a + b for a, b in zip(expected[parents[node]], expected[node])]
        assert [list(s) for s in subtree_sums(parents, sizes, values)] == expected
