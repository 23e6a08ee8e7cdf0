"""The prefix trie of a set of conversations, with the savings of sharing common beginnings.

Sorted conversations are cut into ranges, and each range becomes a ternary
search tree over the turns that occur in it, encoded by a dictionary of its
own.  Inserting the median conversation first, then the medians of both
halves, keeps the tree balanced.  Nodes are created after their parents, so one
pass backwards over them adds up members, leaves and savings.

A range shares nodes only with its neighbours, along the paths of its first
and its last conversation.  Knowing how many turns those share with the
neighbours, every range counts what no other one does, so the parts of such a
node are merged by plain sums.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import blake2b, sha256
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.llm.turn_paths import TURN, conversation_paths, in_shards
from chartwise.operators import materialize

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_SCHEMA = (
    "shard int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, ends string, key string, parent_key string"
)


def median_order(n: int) -> Iterator[int]:
    """0 to n-1, medians first: the middle, then the middles of both halves, and so on."""
    spans = deque([(0, n)])
    while spans:
        start, end = spans.popleft()
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += [(start, middle), (middle + 1, end)]


def ternary_tree(sequences: list[list[int]]) -> tuple[list[int], list[tuple[int, int]], list[int]]:
    """Insert sorted sequences; returns each node's parent, each node's (sequence, depth) and each sequence's node.

    Node 0 is the empty beginning; every other node stands for the first
    ``depth`` items of its sequence.
    """
    item, low, high, down = [-1], [0], [0], [0]
    parent, origin, ends = [0], [(0, 0)], [0] * len(sequences)
    for number in median_order(len(sequences)):
        node = 0
        for depth, wanted in enumerate(sequences[number], 1):
            links, at = down, node
            while (found := links[at]) and item[found] != wanted:
                links, at = (low if wanted < item[found] else high), found
            if not found:
                found = links[at] = len(item)
                item.append(wanted)
                for column in (low, high, down):
                    column.append(0)
                parent.append(node)
                origin.append((number, depth))
            node = found
        ends[number] = node
    return parent, origin, ends


def _path_nodes(parent: list[int], node: int) -> list[int]:
    """The nodes from the root to ``node``."""
    path = [node]
    while node:
        node = parent[node]
        path.append(node)
    return path[::-1]


def _range_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """All trie nodes of one range; nodes that a neighbour shares keep a key and their ends as text."""
    rows = rows.sort_values(["path", "conv_id"])
    shard, before, after = (int(rows[c].iloc[0]) for c in ("shard", "shared_before", "shared_after"))
    members: dict[bytes, list[int]] = {}
    sizes: list[list[int]] = []
    for path, conv_id, size in zip(rows["path"], rows["conv_id"].tolist(), rows["sizes"]):
        if path not in members:
            members[path] = []
            sizes.append(size)
        members[path].append(conv_id)
    paths = list(members)
    codes = np.unique(np.frombuffer(b"".join(paths), f"S{TURN}"), return_inverse=True)[1].tolist()
    starts = np.cumsum([0, *(len(p) // TURN for p in paths)]).tolist()
    parent, origin, last = ternary_tree([codes[a:b] for a, b in zip(starts, starts[1:])])

    n = len(parent)
    convs, least, children, leaves, saved = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n
    ends, inner = {}, [False] * n
    for node, ids in zip(last, members.values()):
        convs[node], least[node] = len(ids), ids[0]
        ends[node] = ",".join(map(str, ids))
    counted_before = set(_path_nodes(parent, last[0])[: before + 1])
    goes_on = set(_path_nodes(parent, last[-1])[: after + 1])
    for node in range(n - 1, -1, -1):
        number, depth = origin[node]
        new = node not in counted_before
        if not inner[node] and node not in goes_on:
            leaves[node] = 1
        if node:
            saved[node] += int(sizes[number][depth - 1]) * (convs[node] - new)
            up = parent[node]
            inner[up] = True
            children[up] += new
            convs[up] += convs[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])

    keys = {}
    for node in counted_before | goes_on:
        number, depth = origin[node]
        keys[node] = blake2b(paths[number][: depth * TURN], digest_size=16).hexdigest()
    out = []
    for node in range(n):
        text, key, up = ends.get(node, ""), keys.get(node), parent[node]
        out.append(
            (shard, origin[node][1], least[node], least[up] if node and up not in keys else None)
            + (convs[node], children[node], leaves[node], saved[node])
            + (None if key else sha256(text.encode()).hexdigest(), text if key else None, key)
            + (keys.get(up) if node else None,)
        )
    names = [part.split()[0] for part in NODE_SCHEMA.split(", ")]
    return pd.DataFrame(out, columns=names).astype({"parent_conv_id": "Int64"})


def _shared_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many first turns two paths share; -1 if one is missing."""
    return pd.Series([-1 if x is None or y is None else len(commonprefix([x, y])) // TURN for x, y in zip(a, b)])


def _with_neighbours(shards: DataFrame) -> DataFrame:
    """Add how many turns the ends of each range share with the ranges before and after it."""
    order = Window.orderBy("shard")  # one row per range
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    ends = ends.select(
        "shard", "first", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after")
    )
    shared_turns = F.pandas_udf(_shared_turns, "int")
    shared = ends.select(
        "shard",
        shared_turns("before", "first").alias("shared_before"),
        shared_turns("last", "after").alias("shared_after"),
    )
    return shards.join(materialize(shared, "range-ends"), "shard")


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the ids that end at each key; a key's rows follow each other in the order of the ids."""
    key, digest = None, None
    for batch in batches:
        for row_key, ends in zip(batch["key"], batch["ends"]):
            if row_key == key:
                digest.update(b",")
            else:
                if key is not None:
                    yield pd.DataFrame({"key": [key], "ends_sha256": [digest.hexdigest()]})
                key, digest = row_key, sha256()
            digest.update(ends.encode())
    if key is not None:
        yield pd.DataFrame({"key": [key], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A beginning of ``depth`` turns is a node; its members are the conversations
    that start so.  Returned are ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (that of the beginning one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (characters that storing every shared turn once saves in
    the subtree) and ``ends_sha256`` (digest of the ids, in ascending order and
    joined by commas, of the members that have no further turn).

    ``conversations`` may list ids that have no turns; they end at the root.
    Null roles and texts are empty, repeated rows are further turns, and rows
    without a conversation id are left out.  No conversations, no rows.
    """
    paths = conversation_paths(turns, F.char_length(F.coalesce("text", F.lit(""))))
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id is not null").distinct()
        silent = silent.join(paths.select("conv_id"), "conv_id", "left_anti")
        nothing = [F.lit(b"").alias("path"), F.array().cast("array<long>").alias("sizes")]
        paths = paths.unionByName(silent.select("conv_id", *nothing))
    shards = _with_neighbours(in_shards(paths))
    nodes = materialize(shards.groupBy("shard").applyInPandas(_range_nodes, NODE_SCHEMA), "trie-nodes")

    whole, parts = nodes.filter("key is null"), nodes.filter("key is not null")
    ends = parts.filter("ends <> ''").select("key", "shard", "ends").repartition("key")
    ends = ends.sortWithinPartitions("key", "shard").mapInPandas(_hash_ends, "key string, ends_sha256 string")
    merged = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in COUNTS],
    )
    merged = materialize(merged.join(ends, "key", "left"), "shared-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.filter("parent_key is not null").drop("parent_conv_id").join(parents, "parent_key")
    nothing_ends = F.sha2(F.lit(""), 256)
    shared = merged.join(parents, "parent_key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing_ends))
    known = whole.filter("parent_key is null")
    return known.select(columns).unionByName(below.select(columns)).unionByName(shared.select(columns))
