"""The trie of conversation prefixes against a plain version over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cloudspend.llm.prefix_trie import TernaryTree, medians_first, prefix_trie, with_end_digests

SCHEMA = "conv_id long, turn long, role string, text string, turn_id string, name string"


def conversations(seed=3):
    """Made-up turns that often begin alike, with ties, repeats, missing values and one long conversation."""
    draw = random.Random(seed)
    rows = []
    for conv in range(120):
        for turn in range(draw.choice([1, 2, 3, 3, 4, 9])):
            rows.append((conv, turn, draw.choice(["user", "assistant"]), "ab"[: draw.randint(0, 2)], "x", None))
    rows += [(200 + i, turn, "user", f"text {turn}", None, None) for i in range(30) for turn in range(3)]
    rows += [(300, turn, "user", "ä" * (turn % 7), None, None) for turn in range(400)]
    rows += [(301, None, None, None, None, None), (301, None, "user", "a", None, None), (301, 1, "user", None, None, None)]
    rows += [(302, 1, "user", "b", None, None), (302, 1, "user", "a", None, None), (302, 1, "user", "a", None, None)]
    return [*rows, (None, 0, "user", "a", None, None)]


def plain_nodes(rows, every=()):
    """The nodes by going through all prefixes of all conversations."""
    convs = {conv: [] for conv in every}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    lists = {conv: [turn[2:] for turn in sorted(own)] for conv, own in convs.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, own in lists.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
            if depth:
                children[tuple(own[: depth - 1])].add(tuple(own[:depth]))
    leaves, saved, found = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        own = members[prefix]
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = sum(saved[c] for c in children[prefix]) + ((len(own) - 1) * len(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(lists[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        found.add((min(own), len(prefix), parent, len(own), len(children[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def nodes_of(trie):
    rows = [tuple(row) for row in with_end_digests(trie).drop("turn_id").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("shard_turns", [3, 60, 1_000_000])
def test_nodes_equal_a_plain_version_whatever_the_shards(spark, shard_turns):
    rows = conversations()
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), shard_turns=shard_turns)
    assert nodes_of(trie) == plain_nodes(rows)


def test_conversations_without_turns_end_in_the_root(spark):
    rows = [(1, 0, "user", "a", None, None), (2, 0, "user", "a", None, None)]
    every = spark.createDataFrame([(2,), (7,), (7,), (None,)], "conv_id long")
    assert nodes_of(prefix_trie(spark.createDataFrame(rows, SCHEMA), every)) == plain_nodes(rows, [7])


def test_no_conversations_have_no_nodes(spark):
    assert nodes_of(prefix_trie(spark.createDataFrame([], SCHEMA))) == set()


def test_turns_and_members_can_be_looked_up(spark):
    trie = prefix_trie(spark.createDataFrame([(5, 0, "user", "hello", None, None), (6, 0, "user", "hello", None, None)], SCHEMA))
    leaf = trie.nodes.where("depth = 1").join(trie.turns, "turn_id").first()
    assert (leaf["role"], leaf["text"], leaf["n_convs"], leaf["saved_tokens"]) == ("user", "hello", 2, 5)
    assert sorted(row["conv_id"] for row in trie.ends.where(f"end_conv_id = {leaf['end_conv_id']}").collect()) == [5, 6]


def test_ternary_tree_finds_the_same_node_for_equal_lists():
    tree = TernaryTree()
    lists = [[3, 1], [3], [1, 2, 3], [3, 1], [2], []]
    nodes = [tree.insert(turns) for turns in lists]
    assert nodes[0] == nodes[3] and nodes[5] == 0 and len(set(nodes)) == 5
    assert [[tree.turn[node] for node in tree.path(end)[1:]] for end in nodes] == lists


def test_medians_come_first():
    assert list(medians_first(7))[0] == 3
    assert sorted(medians_first(10)) == list(range(10))
