"""The trie of conversation prefixes: which conversations begin alike, and what sharing saves.

Every distinct turn gets a number, so a conversation becomes a list of numbers.
Equal lists are one class. The classes are dealt into shards by ranges of their
order, which spreads a common first turn over many shards. Each shard puts its
classes into a ternary search tree, the median first, and sums up the subtrees.
Nodes on a shard's first or last path may go on in its neighbours; these few are
merged afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.conversations import turn_rows
from cloudspend.llm.frames import blocks_of, written

#: Turns that one shard holds, about; a longer conversation has a shard of its own.
SHARD_TURNS = 20_000

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NAMES = ["key", "parent_key", "conv_id", "parent_conv_id", "depth", "turn_id", "n_chars", "end_conv_id", *_COUNTS]
_NODES = ", ".join(f"{name} {'binary' if name.endswith('key') else 'long'}" for name in _NAMES)


@dataclass
class PrefixTrie:
    """``nodes`` of the trie, the members that end in each (``ends``) and the distinct ``turns``.

    nodes: conv_id (the smallest member), depth, parent_conv_id, turn_id (the last
    turn), n_convs, n_children, n_leaves, saved_tokens and end_conv_id, which
    leads to ``ends`` (end_conv_id, conv_id). turns: turn_id, role, text, n_chars.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


class TernaryTree:
    """Lists of turn numbers; siblings of the trie form a search tree of lower and higher numbers.

    Node 0 is the root. A node is always made after its parent, so going through
    the nodes backwards meets every child before its parent.
    """

    def __init__(self) -> None:
        self.turn, self.parent = [-1], [-1]
        self._low, self._equal, self._high = [0], [0], [0]

    def insert(self, turns: list[int]) -> int:
        """The node of the whole list; nodes on the way are made where they are missing."""
        node = 0
        for turn in turns:
            links, place = self._equal, node
            while (child := links[place]) and self.turn[child] != turn:
                links, place = (self._low if turn < self.turn[child] else self._high), child
            if not child:
                child = links[place] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(node)
                for new in (self._low, self._equal, self._high):
                    new.append(0)
            node = child
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = []
        while node:
            found.append(node)
            node = self.parent[node]
        return [0, *reversed(found)]


def medians_first(n: int) -> Iterator[int]:
    """0 to ``n`` - 1, the middle of every range before the rest of it."""
    ranges = [(0, n)]
    for start, end in ranges:
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def shard_nodes(classes: list[tuple[list[int], list[int], int, int]]) -> list[tuple]:
    """Rows of all nodes for sorted classes (turn numbers, their lengths, members, smallest member).

    A node on the first or last path has a ``key`` of its whole prefix, and its
    children, leaves and savings leave out what lies on these paths.
    """
    tree, ends, chars = TernaryTree(), {}, {}
    for i in medians_first(len(classes)):
        ends[tree.insert(classes[i][0])] = i
        chars |= zip(classes[i][0], classes[i][1], strict=True)
    end_of = {i: node for node, i in ends.items()}
    keys = {0: b""}
    for node in chain(tree.path(end_of[0]), tree.path(end_of[len(classes) - 1])):
        if node not in keys:
            keys[node] = hashlib.sha256(keys[tree.parent[node]] + tree.turn[node].to_bytes(8)).digest()
    size = len(tree.turn)
    members, least, depth = [0] * size, [math.inf] * size, [0] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, i in ends.items():
        members[node], least[node] = classes[i][2:]
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    for node in range(size - 1, 0, -1):
        parent = tree.parent[node]
        members[parent] += members[node]
        least[parent] = min(least[parent], least[node])
        if node not in keys:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * chars[tree.turn[node]]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    rows = []
    for node in range(size):
        turn, parent = tree.turn[node], tree.parent[node]
        open_parent = keys.get(parent)
        rows.append((
            keys.get(node), open_parent, least[node], None if open_parent is not None or not node else least[parent], depth[node],
            turn if node else None, chars[turn] if node else 0, classes[ends[node]][3] if node in ends else None,
            members[node], children[node], leaves[node], saved[node],
        ))
    return rows


def merged_paths(nodes: pa.Table) -> pa.Table:
    """Nodes on the edges of shards, one row a key, with their whole subtrees summed up."""
    rows = nodes.sort_by([("depth", "descending")]).to_pylist()
    by_key = {row["key"]: row for row in rows}
    for row in rows:
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["n_chars"]
        if parent := by_key.get(row["parent_key"]):
            row["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
    return pa.Table.from_pylist(rows, schema=nodes.schema)


def _built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
    if classes:
        types = [pa.binary() if name.endswith("key") else pa.int64() for name in _NAMES]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*shard_nodes(classes), strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, _NAMES)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for one sequence of d turns, equal in role and text,
    with which its members begin; the root (depth 0) has all conversations.
    ``saved_tokens`` adds up, over the node and all below it, the code points that
    need no second processing when members share their prefix.

    Turns go by number, those without one first, equal numbers by role and text.
    A missing role or text is empty; a row without conversation id is left out.
    ``conversations`` (conv_id) may name further conversations that have no turns.
    Without any conversation there is no node. A conversation's turn numbers are
    held in one task, its texts are not.
    """
    rows = turn_rows(turns)
    name = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256))
    rows = rows.withColumn("name", name)
    distinct = rows.groupBy("name").agg(F.min("role").alias("role"), F.min("text").alias("text"))
    # Numbers follow the order of role and text, so they also put equal turn numbers in order.
    numbered = distinct.orderBy("role", "text").select(
        "name", F.monotonically_increasing_id().alias("turn_id"), "role", "text", F.char_length("text").cast("long").alias("n_chars")
    )
    dictionary = written(numbered, "trie-turns")
    coded = rows.select("conv_id", "turn", "name").join(dictionary.select("name", "turn_id", "n_chars"), "name")
    lists = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "turn_id", "n_chars"))).alias("list"))
    lists = lists.select("conv_id", F.col("list.turn_id").alias("ids"), F.col("list.n_chars").alias("chars"))
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        nothing = F.array().cast("array<long>")
        lists = every.join(lists, "conv_id", "full").select("conv_id", *[F.coalesce(c, nothing).alias(c) for c in ("ids", "chars")])
    lists = written(lists, "trie-conversations")
    classes = written(lists.groupBy("ids", "chars").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least")), "trie-classes")
    total = classes.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    shards = classes.repartitionByRange(blocks_of(total, shard_turns), "ids").sortWithinPartitions("ids")
    nodes = written(shards.mapInArrow(_built, _NODES), "trie-nodes")

    paths = nodes.where("key is not null").groupBy("key", "parent_key", "depth", "turn_id", "n_chars").agg(
        *[F.min(c).alias(c) for c in ("conv_id", "parent_conv_id", "end_conv_id")], *[F.sum(c).alias(c) for c in _COUNTS]
    )
    merged = written(paths.select(_NAMES).groupBy().applyInArrow(merged_paths, _NODES), "trie-paths")
    inner = nodes.where("key is null")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = inner.where("parent_key is not null").join(above, "parent_key").withColumn("parent_conv_id", F.col("above"))
    shown = ["conv_id", "depth", "parent_conv_id", "turn_id", *_COUNTS, "end_conv_id"]
    found = merged.select(shown).union(inner.where("parent_key is null").select(shown)).union(below.select(shown))
    ends = lists.join(classes, ["ids", "chars"]).select(F.col("least").alias("end_conv_id"), "conv_id")
    return PrefixTrie(found, ends, dictionary.drop("name"))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = None, None
    for batch in batches:
        rows = pd.DataFrame({"end": batch.column(0).to_numpy(), "id": batch.column(1).to_numpy()})
        done = []
        for end, ids in rows.groupby("end", sort=False)["id"]:
            text = ",".join(map(str, ids.tolist())).encode()
            if end == current:
                state.update(b"," + text)
                continue
            if state:
                done.append((current, state.hexdigest()))
            current, state = int(end), hashlib.sha256(text)
        yield pa.RecordBatch.from_pydict({"end_conv_id": pa.array([d[0] for d in done], pa.int64()), "ends_sha256": pa.array([d[1] for d in done], pa.string())})
    if state:
        yield pa.RecordBatch.from_pydict({"end_conv_id": pa.array([current], pa.int64()), "ends_sha256": [state.hexdigest()]})


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256``, the SHA-256 of the ids that end in each node.

    The ids stand in ascending order, joined by commas; without any it is the
    digest of nothing. Ids are hashed as they stream by, so a large group of equal
    conversations takes time but no memory.
    """
    ordered = trie.ends.repartition("end_conv_id").sortWithinPartitions("end_conv_id", "conv_id").select("end_conv_id", "conv_id")
    digests = ordered.mapInArrow(_id_digests, "end_conv_id long, ends_sha256 string")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes.join(digests, "end_conv_id", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).drop("end_conv_id")
