"""Near-duplicate embeddings by cosine similarity.

Filters bring similar vectors together. A filter is a direction, and every vector
belongs to the same number of filters: those whose directions are closest to it.
Directions are structured as random product codes: a rotated vector is split into blocks,
each block has its own list of random code words, and every combination of one word per
block is a direction. So a vector finds its filters among millions from a few short lists.
How many codes are needed is measured on random pairs at the cosine limit.
Vectors that share a filter are compared by the side of random planes they lie on, which
gives groups that hold all links; the exact cosines are computed within the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import cut_lineage

# Vectors compared at a time, and rows that one group of comparisons holds about.
BLOCK, ROWS_PER_GROUP = 512, 20_000
SIGN_BITS = 256
# Lists of up to so many members are compared together.
FEW = 16


class ProductCode:
    """A random rotation and the code words of three blocks."""

    def __init__(self, dimensions: int, words: int, seed: int):
        rng = np.random.Generator(np.random.PCG64(seed))
        self.rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        self.borders = [round(i * dimensions / 3) for i in range(4)]
        self.words = []
        for low, high in zip(self.borders, self.borders[1:]):
            block = rng.standard_normal((max(1, high - low), words))[:high - low]
            length = np.maximum(np.linalg.norm(block, axis=0), 1e-12)
            self.words.append(block / length * math.sqrt((high - low) / dimensions))

    def filters(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """For each unit vector the numbers of the ``n`` directions closest to it, or of all if there are fewer."""
        count = self.words[0].shape[1]
        ranks = _best_ranks(n)
        ranks = ranks[(ranks < count).all(axis=1)]
        n, rows = min(n, count**3), max(1, (1 << 20) // count)
        out = [np.zeros((0, n), np.int64)]
        for begin in range(0, len(vectors), rows):
            turned, total, number = vectors[begin:begin + rows] @ self.rotation, 0.0, 0
            for a, b, words, rank in zip(self.borders, self.borders[1:], self.words, ranks.T):
                near = turned[:, a:b] @ words
                best = np.argpartition(-near, min(n, count) - 1, axis=1)[:, :n]
                near = np.take_along_axis(near, best, axis=1)
                order = np.argsort(-near, axis=1, kind="stable")
                total = total + np.take_along_axis(near, order, axis=1)[:, rank]
                number = number * count + np.take_along_axis(best, order, axis=1)[:, rank]
            out.append(np.take_along_axis(number, np.argpartition(-total, n - 1, axis=1)[:, :n], axis=1))
        return np.concatenate(out)


@cache
def _best_ranks(n: int) -> np.ndarray:
    """Ranks of three words that can be among the ``n`` best sums: fewer than ``n`` others are at least as good in all three."""
    return np.array([(i, j, k) for i in range(n) for j in range(n // (i + 1)) for k in range(n // ((i + 1) * (j + 1)))])


def plan_codes(dimensions: int, count: int, cosine: float, filters_per_vector: int, seed: int, missed: float = 0.001) -> tuple[int, int]:
    """Words per block and number of codes with which ``count`` vectors miss at most the share ``missed`` of pairs at ``cosine``.

    Codes are rotated at random, so each brings a pair together with a chance that depends
    on its cosine alone. Directions grow with the vectors, so that unrelated ones rarely
    share a filter, but only as far as a code still finds half of the pairs.
    """
    rng = np.random.Generator(np.random.PCG64(seed))
    x, y = rng.standard_normal((2, 1000, dimensions))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-12)
    cosine = max(-1.0, min(1.0, cosine))
    y = cosine * x + math.sqrt(1 - cosine**2) * y
    words = max(64, math.ceil((1000 * count) ** (1 / 3)))
    while words**3 > filters_per_vector:
        found = 0
        for k, part in enumerate(np.split(np.arange(len(x)), 4)):
            code = ProductCode(dimensions, words, seed + k)
            found += sum(len(np.intersect1d(a, b)) > 0 for a, b in zip(*(code.filters(v[part], filters_per_vector) for v in (x, y))))
        chance = found / (len(x) + 3)  # no miss in a sample doesn't mean that there are none
        if chance >= 0.5:
            return words, math.ceil(math.log(missed) / math.log(1 - chance))
        words //= 2
    return 1, 1  # one direction: all vectors are compared


def _unit(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack(embeddings.to_numpy())
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _labels(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that links lead to, for each row of a symmetric matrix of links."""
    label, linked = ids, linked | np.eye(len(ids), dtype=bool)
    while True:
        lower = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def find_filters(vectors: DataFrame, plans: dict[int, tuple[int, int]], filters_per_vector: int, seed: int) -> DataFrame:
    """(id, size, filter) for all filters of all ``vectors`` (id, embedding); ``plans`` has words and codes by length of vectors."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[tuple[int, int], ProductCode] = {}
        for batch in batches:
            for size, group in batch.groupby(batch["embedding"].map(len)):
                words, codes = plans[size]
                for k in range(codes):
                    if (size, k) not in known:
                        known[size, k] = ProductCode(size, words, seed + k)
                    found = known[size, k].filters(_unit(group["embedding"]), filters_per_vector)
                    yield pd.DataFrame({"id": np.repeat(group["id"].to_numpy(), found.shape[1]), "size": size, "filter": found.ravel() * codes + k})

    return vectors.select("id", "embedding").mapInPandas(find, "id long, size int, filter long")


def sign_vectors(vectors: DataFrame, seed: int) -> DataFrame:
    """(id, sign): on which side of SIGN_BITS random planes each vector lies."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["embedding"].map(len)):
                planes = np.random.Generator(np.random.PCG64(seed)).standard_normal((size, SIGN_BITS))
                bits = np.packbits(_unit(group["embedding"]) @ planes > 0, axis=1)
                yield pd.DataFrame({"id": group["id"], "sign": [b.tobytes() for b in bits]})

    return vectors.select("id", "embedding").mapInPandas(sign, "id long, sign binary")


def compare_members(members: DataFrame, values: DataFrame, compare, compare_pairs=None) -> DataFrame:
    """Compare all members (key, id, members) of each list, long lists as pairs of blocks.

    ``values`` has what to compare, by id. ``compare`` gets the rows of one pair of blocks
    and whether they are two, and returns an array of rows (a, b, links). Lists of a few
    members are compared all at once if ``compare_pairs`` is given: it gets their rows and
    the positions of both sides of all pairs.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    tasks = cut_lineage(members.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                        .select("key", "id", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    parts = max(1, tasks.count() // ROWS_PER_GROUP)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found, lists = [np.zeros((0, 3), np.int64)], ["key", "i", "j"]
        if compare_pairs is not None:
            few = rows.groupby(lists)["id"].transform("size") <= FEW
            short, rows = rows[few].sort_values(lists), rows[~few]
            own = short.groupby(lists).ngroup().to_numpy()
            for step in range(1, FEW):
                x = np.flatnonzero(own[:-step] == own[step:])
                found.append(compare_pairs(short, x, x + step))
        found += [compare(group, i != j) for (_, i, j), group in rows.groupby(lists) if len(group) > 1]
        out = pd.DataFrame(np.concatenate(found), columns=["a", "b", "links"])
        return out if compare_pairs is None else out.drop_duplicates()

    return (tasks.join(values, "id").withColumn("part", F.pmod(F.xxhash64("key", "i", "j"), F.lit(parts)))
            .groupBy("part").applyInPandas(run, "a long, b long, links long"))


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.9, filters_per_vector: int = 64, seed: int = 5) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding; other columns are ignored):
    n_links (other vectors with a cosine of ``cosine`` or more), component_id (the
    smallest vec_id that links lead to) and kept (it is that vector).

    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing; so do vectors of different lengths. No pair below ``cosine`` links. Of
    the pairs at ``cosine`` about one in a thousand is missed, of closer ones fewer,
    however many vectors there are.
    """
    x = F.col("embedding")
    sound = F.coalesce(F.exists(x, lambda v: v != 0) & ~F.exists(
        x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))), F.lit(False))
    rows = vectors.select("vec_id", x.cast("array<double>").alias("embedding")).withColumn("embedding", F.when(sound, x))
    distinct = cut_lineage(rows.where(x.isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    # One row per length of vectors.
    sizes = distinct.groupBy(F.size("embedding").alias("size")).count().collect()
    plans = {r["size"]: plan_codes(r["size"], r["count"], cosine, filters_per_vector, seed) for r in sizes}
    postings = cut_lineage(find_filters(distinct, plans, filters_per_vector, seed))
    lists = postings.groupBy("size", "filter").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = postings.join(lists, ["size", "filter"]).select(F.xxhash64("size", "filter").alias("key"), "id", "members")

    # Vectors on the same side of most planes may be similar enough; the bound is five deviations above what is expected at ``cosine``.
    apart = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    bound = SIGN_BITS * apart + 5 * math.sqrt(SIGN_BITS * apart * (1 - apart))

    def by_sign(rows: pd.DataFrame, _: bool) -> np.ndarray:
        ids = rows["id"].to_numpy()
        bits = np.frombuffer(b"".join(rows["sign"]), np.uint64).reshape(len(ids), -1)
        unlike = sum(np.bitwise_count(column[:, None] ^ column).astype(np.int64) for column in bits.T)
        label = _labels(unlike <= bound, ids)
        return np.column_stack([ids, label, np.zeros_like(ids)])[ids != label]

    def pairs_by_sign(rows: pd.DataFrame, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        ids = rows["id"].to_numpy()
        bits = np.frombuffer(b"".join(rows["sign"]), np.uint64).reshape(len(ids), -1)
        near = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64) <= bound
        return np.column_stack([ids[x], ids[y], np.zeros_like(x)])[near]

    likely = compare_members(members, sign_vectors(distinct, seed), by_sign, pairs_by_sign)
    groups = connected_components(likely.select("a", "b"), "a", "b")

    def exactly(rows: pd.DataFrame, two: bool) -> np.ndarray:
        found = [np.zeros((0, 3), np.int64)]
        for _, same in rows.groupby(rows["embedding"].map(len)):
            ids, copies, own = (same[c].to_numpy() for c in ("id", "copies", "own"))
            unit = _unit(same["embedding"])
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            label = _labels(linked, ids)
            found.append(np.column_stack([ids, label, np.zeros_like(ids)])[ids != label])
            if two:  # pairs within a block are counted where it meets itself
                linked &= own[:, None] != own
            found.append(np.column_stack([ids, ids, linked @ copies]))
        return np.concatenate(found)

    # Every group holds all links of its members: they are counted there, without a row per pair.
    whole = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    members = groups.join(whole, "component").select(F.col("component").alias("key"), F.col("node").alias("id"), "members")
    found = cut_lineage(compare_members(members, distinct, exactly).groupBy("a", "b").agg(F.sum("links").alias("links")))
    counts, labels = found.where("a = b").select(F.col("a").alias("id"), "links"), connected_components(found.where("a <> b"), "a", "b")
    classes = (distinct.join(counts, "id", "left").join(labels, distinct["id"] == labels["node"], "left")
               .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (rows.join(classes, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
