"""The trie of conversation prefixes: which turns many conversations begin with, and what sharing them saves.

Distinct conversations are sorted by their turns, so those that begin alike are neighbours.
Inside a partition, a union-find joins neighbours by the length of their common prefix, longest
first: every merge makes a branching node of the trie or widens one. Prefixes that reach over a
partition's ends are contracted to sums, one per partition, which are merged by prefix.

Copies of a conversation are one sorted row. The turns themselves don't travel: each is known by
a 128-bit digest and its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import cut_lineage

# Bytes of joined ids that are handed on at a time, and turns that one task sorts and joins.
PIECE, TURNS = 1 << 20, 500_000
NO_ENDS = hashlib.sha256().hexdigest()


def turn_lists(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation the digests and UTF-8 lengths of its turns in order, and a digest of them all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn").alias("at"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    lists = (turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        lists = lists.join(ids, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.array()))
    whole = F.unhex(F.md5(F.array_join(F.transform("turns.digest", F.hex), "")))
    return lists.select("conv_id", F.col("turns.digest").alias("key"), F.col("turns.size").alias("sizes"), whole.alias("whole"))


def copies(lists: DataFrame) -> DataFrame:
    """Per distinct conversation: conv_id (the smallest), n_copies, and ends, the SHA-256 of all its ids.

    Ids are sorted over all tasks and joined into pieces first, so a group with very many copies
    is hashed piece by piece and never held at once.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, size, out = None, [], 0, []
        for batch in batches:
            for whole, conv in zip(batch.column("whole").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (whole != now or size > PIECE):
                    out.append((now, int(ids[0]), len(ids), ",".join(ids)))
                    ids, size = [], 0
                now = whole
                ids.append(str(conv))
                size += len(ids[-1]) + 1
            yield _rows(out, "whole", "conv_id", "n", "ids")
            out = []
        yield _rows([(now, int(ids[0]), len(ids), ",".join(ids))] if ids else [], "whole", "conv_id", "n", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, first, n, state, out = None, 0, 0, None, []
        for batch in batches:
            for whole, conv, more, ids in zip(*(batch.column(c).to_pylist() for c in ("whole", "conv_id", "n", "ids"))):
                if whole == now:
                    state.update(b",")
                else:
                    if state:
                        out.append((first, n, state.hexdigest()))
                    now, first, n, state = whole, conv, 0, hashlib.sha256()
                state.update(ids.encode())
                n += more
            yield _rows(out, "conv_id", "n_copies", "ends")
            out = []
        yield _rows([(first, n, state.hexdigest())] if state else [], "conv_id", "n_copies", "ends")

    pieces = (lists.select("whole", "conv_id").repartitionByRange("whole", "conv_id").sortWithinPartitions("whole", "conv_id")
              .mapInArrow(join_ids, "whole binary, conv_id long, n long, ids string"))
    return (pieces.repartition("whole").sortWithinPartitions("whole", "conv_id")
            .mapInArrow(digest, "conv_id long, n_copies long, ends string"))


_TYPES = {"whole": pa.binary(), "ids": pa.string(), "ends": pa.string()}


def _rows(rows: list[tuple], *names: str) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES.get(name, pa.int64())) for name, c in zip(names, columns)], list(names))


def common_turns(a: Column, b: Column) -> Column:
    """How many turns two lists of digests begin with alike."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    return F.when(differ == 0, F.size(a)).otherwise(differ - 1)


def partition_borders(rows: DataFrame) -> list[tuple[int, int, int]]:
    """For the partitions of sorted ``rows`` that aren't empty, in order: the partition, how many turns its
    first conversation shares with the last one before it (-1 if there is none), and how many all of
    its conversations share with that one."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first or batch.column("key")[:1], batch.column("key")[batch.num_rows - 1:]
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), first, last], ["part", "first", "last"])

    # One row per partition.
    found = (rows.select("key").mapInArrow(ends, "part int, first array<binary>, last array<binary>")
             .withColumn("before", F.lag("last").over(Window.orderBy("part"))))
    shared = F.when(F.col("before").isNull(), -1).otherwise(common_turns(F.col("first"), F.col("before")))
    found = found.select("part", shared.alias("shared"), common_turns(F.col("first"), F.col("last")).alias("own"))
    return sorted(tuple(r) for r in found.select("part", "shared", F.least("shared", "own")).collect())


def _neighbours(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the next one."""
    both = np.minimum(lengths[:-1], lengths[1:])
    pair = np.repeat(np.arange(len(both)), both)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(both) - both, both)
    differ = (keys[starts[:-1][pair] + at] != keys[starts[1:][pair] + at]).any(axis=1)
    np.minimum.at(both, pair[differ], at[differ])
    return both


class Nodes(NamedTuple):
    """Branching nodes and ends of a partition's conversations, each by its depth and its first and last conversation."""

    depth: list
    parent: list
    first: list
    last: list
    low: list  # smallest conv_id
    members: list
    leaves: list
    children: list
    all_bytes: list  # of the last turns of all members, over all nodes below
    own_bytes: list  # once per node


def _join(keys: np.ndarray, reach: list, starts: np.ndarray, lengths: np.ndarray, ids: list, n_copies: list, before: int, after: int) -> Nodes:
    """The forest of one partition's sorted conversations; conversation i is node i, and merges add nodes.

    ``before`` and ``after`` are the turns shared with the partitions beside it. Sums hold this
    partition's share only: a prefix that began in an earlier one is counted there.
    """
    n, start = len(lengths), starts.tolist()
    shared = _neighbours(keys, starts, lengths)
    leaves = (np.append(shared, after) < lengths).astype(int).tolist()
    nodes = Nodes(lengths.tolist(), [-1] * n, list(range(n)), list(range(n)), ids, n_copies, leaves, [0] * n, [0] * n, [0] * n)
    depth, parent, first, last, low, members, leaves, children, all_bytes, own_bytes = nodes
    component, top = list(range(n)), list(range(n))

    def find(i: int) -> int:
        while component[i] != i:
            component[i] = i = component[component[i]]
        return i

    def attach(node: int, to: int) -> None:
        d, s = depth[to], start[first[node]]
        begun = max(d, before) if first[node] == 0 else d
        parent[node] = to
        last[to], low[to] = max(last[to], last[node]), min(low[to], low[node])
        members[to] += members[node]
        leaves[to] += leaves[node]
        children[to] += begun == d
        all_bytes[to] += all_bytes[node] + members[node] * (reach[s + depth[node]] - reach[s + d])
        own_bytes[to] += own_bytes[node] + max(0, reach[s + depth[node]] - reach[s + min(begun, depth[node])])

    for i in np.argsort(-shared, kind="stable").tolist():
        a, b, d = find(i), find(i + 1), int(shared[i])
        if depth[top[a]] > d:
            left, top[a] = top[a], len(depth)
            for column, value in zip(nodes, (d, -1, first[left], last[left], low[left], 0, 0, 0, 0, 0)):
                column.append(value)
            attach(left, top[a])
        attach(top[b], top[a])
        component[b] = a
    return nodes


def _began(borders: list[tuple[int, int, int]], place: int) -> np.ndarray:
    """For each number of turns that reach into a partition from the one before, where that prefix began."""
    deepest = borders[place][1]
    parts = np.full(deepest + 1, -1)
    while deepest >= 0:
        place -= 1
        part, _, through = borders[place]
        parts[through + 1:deepest + 1] = part
        deepest = min(deepest, through)
    return parts


NODE_COLUMNS = ("part long, depth long, conv_id long, parent_conv_id long, parent_part long, n_convs long, n_children long, "
                "n_leaves long, all_bytes long, own_bytes long, ends string")


def partition_nodes(rows: DataFrame, borders: list[tuple[int, int, int]]) -> DataFrame:
    """The trie nodes of each partition of sorted ``rows``. One that reaches over the partition's ends has the
    ``part`` where it began and needs adding up; ``parent_part`` marks such a parent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table, part = pa.Table.from_batches(batches).to_pydict(), TaskContext.get().partitionId()
        place = [p for p, _, _ in borders].index(part)
        before, after = borders[place][1], borders[place + 1][1] if place + 1 < len(borders) else -1
        began = _began(borders, place)
        keys = np.frombuffer(b"".join(k for key in table["key"] for k in key), np.uint64).reshape(-1, 2)
        lengths = np.array([len(k) for k in table["key"]])
        starts = np.cumsum(lengths) - lengths
        reach = np.cumsum([0, *(s for sizes in table["sizes"] for s in sizes)])
        nodes = _join(keys, reach.tolist(), starts, lengths, table["conv_id"], table["n_copies"], before, after)
        depth, parent, first, last, low, members, leaves, children, all_bytes, own_bytes = map(np.array, nodes)

        def open_part(node: np.ndarray, d: np.ndarray) -> np.ndarray:
            """Where the prefix of ``d`` turns began if it reaches over the partition's ends, else -1."""
            from_before = (first[node] == 0) & (d <= before)
            to_after = (last[node] == len(lengths) - 1) & (d <= after)
            return np.where(from_before, began[np.minimum(d, before)] if before >= 0 else -1, np.where(to_after, part, -1))

        # Between a node and its parent lie prefixes with the same members: a row each.
        above = np.where(parent < 0, -1, depth[parent])
        for some in np.array_split(np.arange(len(depth)), len(depth) // 100_000 + 1):
            times = (depth - above)[some]
            v = np.repeat(some, times)
            d = above[v] + 1 + np.arange(len(v)) - np.repeat(np.cumsum(times) - times, times)
            s, bottom = starts[first[v]], d == depth[v]
            begun = np.where(first[v] == 0, before, -1)
            up = np.where(d - 1 > above[v], v, parent[v])
            up_part = np.where(d > 0, open_part(up, d - 1), -1)
            ends = [table["ends"][i] if i < len(lengths) and b else None for i, b in zip(v.tolist(), bottom.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(open_part(v, d)), pa.array(d), pa.array(low[v]), pa.array(low[up], mask=(d == 0) | (up_part >= 0)), pa.array(up_part),
                pa.array(members[v]), pa.array(np.where(bottom, children[v], d + 1 > begun).astype(np.int64)), pa.array(leaves[v]),
                pa.array(all_bytes[v] + members[v] * (reach[s + depth[v]] - reach[s + np.maximum(d - 1, 0)])),
                pa.array(own_bytes[v] + reach[s + depth[v]] - reach[s + np.clip(np.maximum(d - 1, begun), 0, depth[v])]),
                pa.array(ends, pa.string())], [c.split()[0] for c in NODE_COLUMNS.split(", ")])

    return rows.mapInArrow(run, NODE_COLUMNS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of the conversations in ``turns`` (conv_id, turn, role, text; other columns are ignored).

    A node is a distinct sequence of first turns, the root being the empty one. Its members are the
    conversations that begin with it: conv_id is the smallest and n_convs their number. Returned too:
    depth, parent_conv_id (null for the root), n_children, n_leaves (childless nodes in its subtree),
    saved_bytes (over its subtree, what storing each turn once saves: the last turn's UTF-8 bytes for every
    member but one) and ends_sha256 (of the ids of members that end here, ascending and joined by commas).

    Turns are ordered by ``turn``, nulls first; equal numbers are put in an order that depends on their text,
    so repeated rows are turns of their own. A null role or text is an empty one. Rows without a conv_id are
    left out. ``conversations`` may name further conv_ids, which have no turns. Without conversations there
    is no node.
    """
    lists = cut_lineage(turn_lists(turns, conversations))
    total = lists.agg(F.sum(F.size("key") + 1)).first()[0] or 0
    tasks = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TURNS + 1)
    # The smallest conversation of each group of copies stands for it.
    rows = cut_lineage(copies(lists).join(lists.select("conv_id", "key", "sizes"), "conv_id")
                       .repartitionByRange(tasks, "key").sortWithinPartitions("key"))
    nodes = cut_lineage(partition_nodes(rows, partition_borders(rows)))

    # Prefixes that reach over the ends of partitions: at most one conversation's length a partition.
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "all_bytes", "own_bytes")]
    across = cut_lineage(nodes.where("part >= 0").groupBy("part", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), F.max("parent_part").alias("parent_part"),
        *sums, F.max("ends").alias("ends")))
    parents = across.select(F.col("part").alias("parent_part"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent"))
    found = nodes.where("part < 0").unionByName(across).join(broadcast_if_small(parents), ["parent_part", "depth"], "left")
    return found.select("conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), "n_convs", "n_children",
                        "n_leaves", (F.col("all_bytes") - F.col("own_bytes")).alias("saved_bytes"),
                        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
