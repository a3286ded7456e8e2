"""The trie of conversations against one that lists the members of every beginning."""

import hashlib
import random
from collections import defaultdict

import pytest

from repopulse.llm import prefix_trie
from repopulse.llm.prefix_trie import conversation_paths, pack, trie_nodes

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """``conversations`` maps an id to its list of (role, text)."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(i) for i in sorted(members[node]) if len(conversations[i]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(conversations):
    return [(i, k, role, text) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shard_turns", [7, 1 << 16])
def test_shared_beginnings(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    pick = random.Random(2)
    conversations = {i: [(pick.choice(["user", "assistant"]), pick.choice(["", "a", "é中", "yes"])) for _ in range(pick.randint(1, 6))]
                     for i in range(-20, 300)}
    # One beginning and one whole conversation are very common.
    conversations |= {i: [("user", "hello"), ("assistant", "x" * (i % 3))] for i in range(1000, 1200)}
    found = trie_nodes(conversation_paths(spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(4)))
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)


def test_long_conversation_and_many_ends(spark):
    conversations = {1: [("user", str(k % 50)) for k in range(3000)], 2: [("user", "0")] * 5}
    conversations |= {i: [("user", "same")] for i in range(10, 10 + 2 * prefix_trie.PIECE + 5)}
    found = trie_nodes(conversation_paths(spark.createDataFrame(rows_of(conversations), SCHEMA)))
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, "user", "first"), (1, 2, None, None), (1, 1, "user", "second"), (2, 0, "user", "first"), (2, 0, "user", "first"),
            (None, 0, "user", "nobody's")]
    found = trie_nodes(conversation_paths(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(map(tuple, found.collect()), key=str) == expected(
        {1: [("user", "first"), ("user", "second"), ("", "")], 2: [("user", "first"), ("user", "first")]})


def test_no_conversations(spark):
    assert trie_nodes(conversation_paths(spark.createDataFrame([], SCHEMA))).isEmpty()


def test_double_array_leads_to_every_row():
    pick = random.Random(4)
    rows = sorted([pick.randint(1, 40) for _ in range(pick.randint(0, 5))] for _ in range(500))
    base, check = pack(rows)
    slots = {}
    for row in rows:
        slot = 0
        for depth, turn in enumerate(row):
            assert check[base[slot] + turn] == slot
            slot = base[slot] + turn
            assert slots.setdefault(slot, row[:depth + 1]) == row[:depth + 1]
