"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash of all edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first())


def _nearer_root(edges: DataFrame) -> DataFrame:
    """One round of hooking every node's neighbours to the smallest node it sees."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    root = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(root, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(root.select("a", F.col("m").alias("b"))).distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that has an edge to another node; component
    is the smallest node of its connected component.

    Every round links each node's larger neighbours to the smallest node it sees,
    then each node's smaller neighbours to their smallest one, until all edges
    point at their component's smallest node. The number of rounds grows with the
    logarithm of the number of nodes, not with the length of a chain. Edges with a
    null end or from a node to itself are ignored.
    """
    now = cut_lineage(edges.where(F.col(src) != F.col(dst))
                      .select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct())
    seen, print_now = None, _fingerprint(now)
    while print_now != seen and print_now[0]:
        seen, now = print_now, cut_lineage(_nearer_root(now))
        print_now = _fingerprint(now)
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
