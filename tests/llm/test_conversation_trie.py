"""The prefix trie against one built by walking every prefix. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventflow.llm.conversation_trie import conversation_steps, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, steps string"


def trie_by_hand(conversations):
    """Every node as ``prefix_trie`` returns it, from {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        own = children[prefix]
        leaves[prefix] = sum(leaves[c] for c in own) if own else 1
        size = len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = sum(saved[c] for c in own) + (len(members[prefix]) - 1) * size
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(conversations[c]) == len(prefix))
        rows.append((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None,
                     len(members[prefix]), len(own), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def chats():
    """Branching conversations, a third of them alike, with empty parts and very large ids."""
    rng, chats = random.Random(3), {}
    for conv in range(120):
        chats[conv * 10 ** 14] = [("user" if i % 2 else "", rng.choice(["hi", "", "é日本", "why " * 50]))
                                  for i in range(rng.randrange(1, 7))]
    for conv in range(60):
        chats[-conv - 1] = [("user", "same start"), ("assistant", "same answer")]
    chats[7] = [("user", f"turn {i}") for i in range(900)]
    return chats


@pytest.mark.parametrize("range_turns", [200_000, 40, 3])
def test_nodes_match_a_walk_over_all_prefixes(spark, chats, range_turns):
    rows = [(conv, at, role or None, text or None, "x") for conv, turns in chats.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    steps = conversation_steps(spark.createDataFrame(rows, SCHEMA))
    got = sorted([tuple(r) for r in prefix_trie(steps, range_turns).collect()], key=str)
    assert got == trie_by_hand(chats)


def test_null_turns_come_first_and_rows_without_conversation_are_left_out(spark):
    rows = [(1, None, "user", "first", None), (1, 0, "user", "second", None), (None, 0, "user", "lost", None),
            (2, 5, "user", "first", None), (2, 6, "user", "second", None), (2, 6, "user", "second", None)]
    nodes = prefix_trie(conversation_steps(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in nodes) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 2, 1)]


def test_conversations_without_turns_belong_to_the_root(spark):
    steps = spark.createDataFrame([(4, []), (3, [])], "conv_id long, steps array<struct<digest:string,size:long>>")
    (root,) = prefix_trie(steps).collect()
    assert tuple(root)[:7] == (3, 0, None, 2, 0, 1, 0)
    assert root.ends_sha256 == hashlib.sha256(b"3,4").hexdigest()
    assert prefix_trie(steps.limit(0)).count() == 0
