"""The prefix trie against a brute-force one. All conversations are made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from promosight.llm.conversation_trie import Parentheses, prefix_trie


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


def built(spark, conversations, partitions=5, **options):
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(partitions)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = [tuple(r) for r in prefix_trie(frame, ids, **options).collect()]
    assert len(nodes) == len(set(nodes))
    return set(nodes)


@pytest.fixture(scope="module")
def conversations():
    """Shared starts, a large group of copies, one long conversation and some without turns."""
    rnd = random.Random(3)
    turns = [("user", "a" * k) for k in range(4)] + [("assistant", "é" * k) for k in range(3)]
    found = {i: [rnd.choice(turns) for _ in range(rnd.randint(0, 5))] for i in range(300)}
    found |= {i: [turns[1], turns[4], turns[2]] for i in range(300, 520)}
    return found | {1000: [turns[1]] * 300, 1001: [turns[1]] * 299 + [turns[0]], 1002: []}


def test_closing_parentheses():
    rnd = random.Random(0)
    for n in (1, 2, 9, 40, 3000):
        bits, stack, close = [], [], {}
        while len(bits) < 2 * n:
            if len(close) + len(stack) < n and (not stack or rnd.random() < 0.6):
                stack.append(len(bits))
                bits.append(1)
            else:
                close[stack.pop()] = len(bits)
                bits.append(0)
        assert Parentheses(np.array(bits)).find_close().tolist() == [close[k] for k in sorted(close)]


@pytest.mark.parametrize("shard_turns", [1, 50, 400_000])
def test_trie_equals_brute_force(spark, conversations, shard_turns):
    """Shards of one batch make many shared spines, also within the group of copies."""
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert built(spark, conversations, shard_turns=shard_turns) == brute_force(conversations)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "", "first"), (None, 1, "user", "x")]
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1}


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(empty).collect() == []
    only = prefix_trie(empty, spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.ends_sha256) for r in only] == [(5, 0, 2, 1, hashlib.sha256(b"5,7").hexdigest())]
