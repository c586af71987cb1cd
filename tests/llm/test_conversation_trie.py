"""The conversation trie against one built in memory. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from valuora.llm import conversation_trie as ops

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a int"


def brute_force(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        n, below = len(members[node]), children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (n - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, n, len(below),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found(spark, conversations):
    rows = [(conv, k, role, text, "clash", 1) for conv, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = ops.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert trie.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                            "saved_tokens", "ends_sha256"]
    return sorted(map(tuple, trie.collect()), key=repr)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    made = {conv: [(rng.choice(["user", ""]), rng.choice(["é", "no", ""])) for _ in range(rng.randint(0, 6))]
            for conv in rng.sample(range(20_000), 120)}
    long = [("user", f"turn {k}") for k in range(300)]
    return made | {7: long, 30_000: long, 30_001: long[:150] + [("user", "other")] * 60, 30_002: []}


def test_equals_a_trie_in_memory(spark, conversations):
    assert found(spark, conversations) == brute_force(conversations)


def test_small_blocks_and_a_full_sketch_change_nothing(spark, conversations, monkeypatch):
    monkeypatch.setattr(ops, "BLOCK_TURNS", 7)
    monkeypatch.setattr(ops, "BLOCK_IDS", 3)
    monkeypatch.setattr(ops, "_cells", lambda a, b: [a % 300 + 1, b % 300 + 1_000])
    assert found(spark, conversations) == brute_force(conversations)


def test_nulls_repeated_turns_and_missing_ids(spark):
    rows = [(1, None, None, "x", "", 0), (1, 0, "user", None, "", 0), (1, 0, "user", None, "", 0),
            (None, 0, "user", "x", "", 0)]
    got = sorted(map(tuple, ops.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert got == brute_force({1: [("", "x"), ("user", ""), ("user", "")]})


def test_no_conversations(spark):
    assert ops.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
