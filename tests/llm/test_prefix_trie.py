"""The trie against one built from nested dictionaries, on conversations made up for these tests."""

import hashlib

import numpy as np
import pytest

from devpulse.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def expected(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        below = [rows[p] for p in members if len(p) == len(path) + 1 and p[:-1] == path]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        rows[path] = (
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
            sum(r[5] for r in below) or 1, own + sum(r[6] for r in below), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(rows.values(), key=str)


@pytest.mark.parametrize(("top_nodes", "in_memory"), [(10_000, 100_000), (20, 3), (2, 50)])
def test_totals_of_every_subtree(spark, top_nodes, in_memory):
    draw = np.random.default_rng(1)
    conversations = {-7: [], 900: []}
    for c in range(300):
        shared = [("user", "hello"), ("assistant", "é" * 3)] if c % 3 else []
        conversations[c] = shared + [(("user", "", "assistant")[k], f"t{k}") for k in draw.integers(0, 3, draw.integers(0 if shared else 1, 9))]
    conversations[300] = [("user", f"long {k}") for k in range(2000)]
    rows = [(c, None if k == 0 else k, role or None, text, "x", "y") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    order = draw.permutation(len(rows))
    table = spark.createDataFrame([rows[k] for k in order], SCHEMA)
    without = spark.createDataFrame([(-7,), (900,), (900,), (None,)], "conv_id long")
    found = prefix_trie(table, without, top_nodes, in_memory)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(conversations)


def test_repeated_turns_null_ids_and_an_empty_table(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a"), (2, None, None, None)]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in found.collect()) == [(0, 1, 2), (1, 1, 1), (1, 2, 1), (2, 1, 1)]
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_queue_returns_items_in_order_from_memory_and_files():
    draw = np.random.default_rng(2)
    queue, held = SpillingQueue(5), []
    for step in range(500):
        if held and draw.integers(3) == 0:
            assert queue.first() == min(held)
            assert queue.pop() == min(held)
            held.remove(min(held))
        else:
            item = (int(draw.integers(100)), step)
            queue.push(item)
            held.append(item)
    assert [queue.pop() for _ in held] == sorted(held)
    assert queue.first() is None
