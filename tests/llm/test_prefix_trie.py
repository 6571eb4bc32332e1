"""The trie of conversation beginnings against one built from plain dictionaries; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from adoptscope.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Members, children and ends of every beginning, by brute force."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        ends[turns].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                  sum(not children[other] for other in below), saved,
                  hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return rows


def random_conversations(seed, n):
    rnd = random.Random(seed)
    turns = [(rnd.choice(["user", "assistant"]), rnd.choice(["hi", "go on then", "", "a b"])) for _ in range(3)]
    found = {i: tuple(rnd.choices(turns, k=rnd.choice([0, 1, 1, 2, 3, 6]))) for i in rnd.sample(range(1000), n)}
    return found | {2000 + i: tuple(turns) * 4 for i in range(n // 3)}


@pytest.mark.parametrize("seed, block", [(1, 1), (2, 3), (3, 7), (4, 100_000)])
def test_equals_a_plain_trie_in_blocks_of_any_size(spark, monkeypatch, seed, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_CONVERSATIONS", block)
    conversations = random_conversations(seed, 60)
    rows = [(conv, i, role, text, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = prefix_trie.shared_beginnings(spark.createDataFrame(rows, TURNS), ids).collect()
    assert {tuple(row) for row in found} == plain_trie(conversations) and len(found) == len(set(found))


def test_nulls_ties_and_no_turns(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", "hello", None), (2, 5, "", "", None), (2, 6, "user", "hello", None),
            (3, 1, "user", "b", None), (3, 1, "user", "a", None), (3, 1, "user", "a", None), (None, 1, "user", "lost", None)]
    found = prefix_trie.shared_beginnings(spark.createDataFrame(rows, TURNS))
    deepest = {row.conv_id: row.depth for row in found.collect() if row.n_children == 0}
    assert deepest == {1: 2, 3: 3}  # 1 and 2 are equal
    assert prefix_trie.shared_beginnings(spark.createDataFrame([], TURNS)).count() == 0


def test_range_minimum_finds_both_ends():
    rnd = np.random.default_rng(0)
    for n in (1, 2, 7, 64, 100):
        values = rnd.integers(0, 5, n)
        table = prefix_trie.RangeMinimum(values)
        at, bound = (a.ravel() for a in np.meshgrid(np.arange(n), np.arange(6)))
        left, right = table.reach_left(at, bound), table.reach_right(at, bound)
        for i, b, a, z in zip(at, bound, left, right):
            assert (values[a + 1:z + 1] >= b).all()
            assert (a == 0 or values[a] < b) and (z == n - 1 or values[z + 1] < b)
        assert (table.least(left, right) == [values[a:z + 1].min() for a, z in zip(left, right)]).all()
