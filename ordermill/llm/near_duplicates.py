"""Near-duplicate documents by the Jaccard similarity of their word shingles.

One hash function orders all shingles, and each distinct set keeps its bottom-k
sketch: its smallest hashes. Inverted lists of runs of retained values bring together
sets whose sketches overlap. The sketch of a union estimates each pair's similarity and
filters the pairs; the full sets confirm what is left.

Large groups cost no pairs within them. Equal sets are one from the start. Every list
first links its members to one of them only; members that this leaves in different
components are then compared with all others of their lists. Near copies share many lists
that begin with the same set, so such lists are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import cut_lineage
from .selection import documents_in
from .words import scramble, shingles, word_hashes

# Retained hashes of a set, and how many neighbouring ones make a key. Two sets at the lowest
# similarity allowed, 0.8, share no key once in a hundred thousand pairs; at 0.85, once in two million.
SKETCH, RUN = 32, 3
# Retained hashes for comparing the members of a list, and how many members of that size are compared at a time.
# Of smaller sets more are, as many as need the same memory.
WIDE, BLOCK = 1024, 1024


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for _, hashes, counts in word_hashes(batch.column("text")):
        for words in np.split(hashes, np.cumsum(counts)[:-1]):
            yield np.unique(shingles(words, width))


def sketch_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size of its shingle set, two sums that identify it, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), int(s.sum()), int(scramble(s.view(np.uint64)).sum().astype(np.int64)), s[:SKETCH])
                    for s in _sets(batch, width)]
            size, low, high, sketch = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(size, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(high, pa.int64()), pa.array(sketch, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "low", "high", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, low long, high long, sketch array<long>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()),
                                              pa.array([s.tobytes() for s in _sets(batch, width)], pa.binary())], ["id", "set"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, set binary")


def estimated(a: Column, b: Column) -> Column:
    """Similarity of two sets from their sketches: the share of both among the smallest
    hashes of their union. Exact for sets no larger than a sketch."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def confirm(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets have a Jaccard similarity of ``percent`` or more."""
    sets = _full_sets(documents_in(docs, pairs.select(F.explode(F.array("a", "b")))), width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.int64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long"))


def _overlaps(sketches: list[np.ndarray]) -> np.ndarray:
    """One row of bits per sketch, one column per value that more than one of them holds."""
    values, at, times = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    shared = times[at] > 1
    column = (np.cumsum(times > 1) - 1)[at[shared]]
    rows = np.repeat(np.arange(len(sketches)), [len(x) for x in sketches])[shared]
    bits = np.zeros((len(sketches), np.count_nonzero(times > 1) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (rows, column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
    return bits


def compare_lists(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) from different components of a list that may be similar enough.

    ``members`` has key, id, component, apart and the list's ``members`` and ``largest`` set. Long lists are
    dealt out as pairs of blocks. Longer sketches, of 32 bits a value, bound the similarity here:
    sets no larger than one are compared whole, and of their pairs one per two components
    is enough.
    """

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), np.sort(s[:WIDE].astype(np.uint32)).tobytes()) for s in _sets(batch, width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array([n for n, _ in sets], pa.int64()),
                                              pa.array([x for _, x in sets], pa.binary())], ["id", "n", "wide"])

    wide = documents_in(docs, members.select("id")).mapInArrow(widen, "id long, n long, wide binary")
    blocks = F.ceil(F.col("members") / BLOCK / F.sqrt(WIDE / F.least("largest", F.lit(WIDE)))).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = (members.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", "id", "component", "apart", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own"))
    tasks = cut_lineage(tasks)
    parts = max(1, tasks.count() // 4096)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, i, j), group in rows.groupby(["key", "i", "j"]):
            if len(group) < 2 or not group["apart"].any():
                continue
            ids, n, component, own = (group[c].to_numpy() for c in ("id", "n", "component", "own"))
            sketches = [np.frombuffer(x, np.uint32) for x in group["wide"]]
            bits, linked = _overlaps(sketches), set()
            for x in np.flatnonzero(group["apart"].to_numpy()):
                near = (component != component[x]) & (100 * np.minimum(n, n[x]) >= percent * np.maximum(n, n[x]))
                near &= (own != own[x]) if i != j else True
                near = np.flatnonzero(near)
                both = np.bitwise_count(bits[near] & bits[x]).sum(axis=1, dtype=np.int64)
                exact = (n[near] <= WIDE) & (n[x] <= WIDE)
                # What sketches of similar sets share, less five standard deviations.
                least = percent / (100 + percent) * (1 + np.minimum(n[near], n[x]) / np.maximum(n[near], n[x])) * WIDE
                close = np.where(exact, 100 * both >= percent * (n[near] + n[x] - both),
                                 both >= np.minimum(least, np.minimum(n[near], n[x])) - 2.5 * np.sqrt(WIDE))
                for y, sure in zip(near[close], exact[close]):
                    pair = (min(component[x], component[y]), max(component[x], component[y]))
                    if pair not in linked:
                        found.append((max(ids[x], ids[y]), min(ids[x], ids[y])))
                        if sure:
                            linked.add(pair)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64").drop_duplicates()

    return (tasks.join(wide, "id").withColumn("part", F.pmod(F.xxhash64("key", "i", "j"), F.lit(parts)))
            .groupBy("part").applyInPandas(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored): n_shingles,
    component_id (the smallest doc_id that links lead to) and kept (it is that document).

    Documents link when their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` per cent or more, 80 at least. Texts of fewer words are one shingle; null
    texts and texts without words have none and link with nothing. Rows that share a
    doc_id are one document if their texts are equal.
    """
    measured = cut_lineage(sketch_sets(docs, width))
    sets = measured.where("n_shingles > 0").groupBy("n_shingles", "low", "high").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("sketch").alias("sketch"))
    sets = cut_lineage(sets)
    sketches = sets.select("id", "n_shingles", "sketch")

    # Sets that differ need more shingles than this to be similar enough.
    enough = percent / (100 - percent) if percent < 100 else float("inf")
    keys = F.transform(F.sequence(F.lit(0), F.size("sketch") - RUN),
                       lambda i: F.xxhash64(*[F.get("sketch", i + k) for k in range(RUN)]))
    postings = sketches.where(F.col("n_shingles") >= max(enough, RUN)).select("id", "n_shingles", F.explode(keys).alias("key"))
    lists = postings.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    postings = cut_lineage(postings.join(lists.select("key", "first"), "key"))

    def likely(pairs: DataFrame) -> DataFrame:
        """Distinct pairs with their estimated similarity, if it leaves them a chance."""
        a, b = (sketches.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
                for x in "ab")
        return (pairs.distinct().join(a, "a").join(b, "b")
                .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                .select("a", "b", estimated(F.col("s_a"), F.col("s_b")).alias("likeness"))
                .where(F.col("likeness") >= percent / 100 - 0.35))

    def labelled(rows: DataFrame, labels: DataFrame, column: str, name: str) -> DataFrame:
        return (rows.join(labels.select(F.col("node").alias(column), F.col("component").alias(name)), column, "left")
                .withColumn(name, F.coalesce(name, column)))

    # Each set with the first one of its lists: the likeliest pair of each set, then those pairs that still join components.
    stars = cut_lineage(likely(postings.where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))))
    best = stars.groupBy("a").agg(F.max_by("b", F.struct("likeness", -F.col("b"))).alias("b"))
    links = cut_lineage(confirm(best, docs, width, percent))
    labels = connected_components(links, "a", "b")
    more = labelled(labelled(stars.select("a", "b"), labels, "a", "ca"), labels, "b", "cb").where("ca <> cb").select("a", "b")
    more = cut_lineage(more.join(best, ["a", "b"], "left_anti"))
    links = cut_lineage(links.unionAll(confirm(more, docs, width, percent)))
    labels = connected_components(links, "a", "b")

    # What its lists' first sets leave apart is compared with all other members of its lists. Two members have been compared.
    joined = postings.select("id", "n_shingles", "first", F.col("first").alias("key")).distinct()
    placed = labelled(labelled(joined, labels, "id", "component"), labels, "first", "main")
    apart = placed.withColumn("apart", F.col("component") != F.col("main"))
    lists = apart.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.max("n_shingles").alias("largest"), F.max("apart").alias("open")).where("open")
    rest = cut_lineage(compare_lists(apart.join(lists.select("key", "members", "largest"), "key"), docs, width, percent))
    rest = labelled(labelled(rest, labels, "a", "ca"), labels, "b", "cb").where("ca <> cb").select("a", "b")
    links = links.unionAll(confirm(rest, docs, width, percent))
    labels = connected_components(links, "a", "b")

    components = labelled(sets.select("n_shingles", "low", "high", "id"), labels, "id", "component_id").drop("id")
    return (measured.drop("sketch").join(components, ["n_shingles", "low", "high"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
