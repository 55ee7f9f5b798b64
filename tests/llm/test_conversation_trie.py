"""The trie against one built from lists in memory.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from arena_analytics.llm.conversation_trie import numbered_turns, prefix_trie
from arena_analytics.llm.spilling_queue import SpillingQueue

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = []
    for path, convs in members.items():
        subtree = [p for p in members if p[:len(path)] == path]
        children = [p for p in subtree if len(p) == len(path) + 1]
        leaves = [p for p in subtree if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p)
        ids = ",".join(map(str, sorted(ends[path])))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                     len(children), len(leaves), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(conversations):
    return [(c, k, role, text, "x") for c, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shard_members", [1, 7, 1 << 16])
def test_equals_a_trie_in_memory(spark, shard_members):
    pick = random.Random(1)
    say = lambda: (pick.choice(["user", "assistant"]), pick.choice(["", "yes", "né", "why?"]))
    same = [("user", "Hello"), ("assistant", "Hello!")]
    conversations = {c - 20: pick.choice([[], same]) + [say() for _ in range(pick.randint(0, 4))]
                     for c in range(0, 12_000, 100)}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows = rows_of(conversations)
    pick.shuffle(rows)
    found = prefix_trie(numbered_turns(spark.createDataFrame(rows, SCHEMA)), ids, shard_members)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "b", ""), (1, 0, "user", "c", ""), (1, 0, "user", "c", ""),
            (2, 5, "user", "b", ""), (2, 9, None, None, ""), (3, -4, "user", "b", ""),
            (3, 7, "", "", ""), (None, 1, "user", "lost", ""), (4, 0, "us", "erb", "")]
    found = prefix_trie(numbered_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    b, c, none = ("user", "b"), ("user", "c"), ("", "")
    assert sorted(map(tuple, found), key=str) == brute_force(
        {1: [b, c, c], 2: [b, none], 3: [b, none], 4: [("us", "erb")]})
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(numbered_turns(empty)).count() == 0


def test_a_very_long_conversation_and_text(spark):
    turns = [("user", str(k % 7)) for k in range(2500)] + [("user", "é" * 1_000_000)]
    found = prefix_trie(numbered_turns(spark.createDataFrame(
        rows_of({5: turns, 6: turns, 7: turns[:-1]}), SCHEMA))).collect()
    assert len(found) == len(turns) + 1
    root = next(r for r in found if r.depth == 0)
    assert (root.n_convs, root.n_leaves, root.saved_tokens) == (3, 1, 2 * 2500 + 1_000_000)


def test_queue_order_with_spills():
    pick, queue, held = random.Random(2), SpillingQueue(limit=50), []
    for step in range(20_000):
        if pick.random() < 0.6 and step < 15_000:
            entry = (pick.randint(0, 10**6), step)
            queue.push(entry)
            held.append(entry)
        elif held:
            held.sort()
            assert queue.peek() == held[0] and queue.pop() == held.pop(0)
    assert queue.peek() == (min(held) if held else None)
