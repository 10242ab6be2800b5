"""Mixing the documents of several sources to target weights.

A source is a stream of words: its documents in a random but repeatable order,
begun again when the target asks for more words than the source has. The words a
source owes the mix are cut into blocks. A splitting tree deals the blocks among
output shards: every node splits its block counts per source between its two
halves by a draw from the multivariate hypergeometric distribution, as if the
blocks were shuffled together and dealt out. Each shard then takes its own,
disjoint blocks from a permutation of the source's blocks and shuffles them.

Everything is built-in Spark expressions; texts are read once, to count words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Documents whose offsets are summed up in one window; a source has as many windows as it needs.
DOCUMENTS_PER_WINDOW = 1000
# A prime to step through a source's blocks with; SECOND_STEP serves sources whose block count it divides.
STEP, SECOND_STEP = 1_000_000_007, 998_244_353


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights, share: float, most_repeats: float) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, weigh ``weights``, repeated as often as
    needed. All targets together are ``share`` times all sizes; a target ends at
    ``most_repeats`` times its source's size and the excess goes to the others by
    weight. Filling up in order of size per weight finds the level at which this
    holds in one pass.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    # Fewest words per weight first: the first source that the common level does not fill sets the level.
    before = Window.orderBy("_ratio", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("_ratio", "_rank").rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    leveled = (sources.withColumn("_rank", rank).withColumn("_weight", weight)
               .withColumn("_cap", F.col("source_size") * float(most_repeats))
               .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
               .withColumn("_level", (F.sum("source_size").over(whole) * float(share)
                                      - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(rest))
               .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(whole)))
    return (leveled.withColumn("target", F.coalesce(F.least("_cap", F.col("_level") * F.col("_weight")), "_cap"))
            .drop("_weight", "_cap", "_ratio", "_level").withColumnRenamed("_rank", "source_rank"))


def _uniform(*parts) -> Column:
    """A number from 0 to 1 that depends on nothing but its arguments."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)) / float(1 << 53)


def hypergeometric(u: Column, total: Column, good: Column, draws: Column) -> Column:
    """How many of ``good`` among ``total`` blocks are among ``draws`` random ones,
    for a uniform ``u``: the inverse of the distribution function.

    Probabilities follow from one another by their ratio, over ten standard
    deviations to either side of the mean; what lies beyond is below 1e-20.
    """
    # Products of counts don't fit whole numbers once there are billions of blocks.
    mean = draws.cast("double") * good / F.greatest(total, F.lit(1))
    width = F.sqrt(mean * (1 - good / F.greatest(total, F.lit(1)))) * 10 + 10
    low = F.greatest(F.lit(0), draws - (total - good), F.floor(mean - width)).cast("long")
    high = F.least(good, draws, F.ceil(mean + width)).cast("long")

    def following(p: Column, x: Column) -> Column:
        return p * (good - x) * (draws - x) / (x + 1) / (total - good - draws + x + 1)

    start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), low.alias("at"))
    mass = F.aggregate(F.sequence(low, high), start, lambda s, x: F.struct(
        following(s.p, x).alias("p"), (s.sum + s.p).alias("sum"), s.at.alias("at")), lambda s: s.sum)
    return F.when(low >= high, low).otherwise(F.element_at(F.transform(F.array(mass * u), lambda want: F.aggregate(
        F.sequence(low, high), start, lambda s, x: F.struct(
            following(s.p, x).alias("p"), (s.sum + s.p).alias("sum"),
            F.when(s.sum <= want, x).otherwise(s.at).alias("at")), lambda s: s.at)), 1))


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """The splitting tree: (source_rank, blocks) to (shard, source_rank, first, count).

    ``first`` and ``count`` name places in the permuted order of the source's blocks;
    those of different shards are disjoint and cover all blocks.
    """
    counts = F.transform(F.array_sort(F.collect_list(F.struct("source_rank", "blocks"))), lambda x: x.blocks)
    tree = quotas.agg(counts.alias("counts")).select(
        F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("to"), "counts",
        F.transform("counts", lambda _: F.lit(0).cast("long")).alias("first"))
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)
    middle = F.floor((F.col("shard") + F.col("to") + 1) / 2).cast("long")
    start = F.struct(F.array().cast("array<long>").alias("left"), total(F.col("counts")).alias("rest"),
                     F.floor(total(F.col("counts")) * (middle - F.col("shard")) / (F.col("to") - F.col("shard")))
                     .cast("long").alias("draws"))

    def draw(s: Column, i: Column) -> Column:
        good = F.get("counts", i)
        x = hypergeometric(_uniform(F.lit(seed), "shard", "to", i), s.rest, good, s.draws)
        return F.element_at(F.transform(F.array(x), lambda n: F.struct(
            F.concat(s.left, F.array(n)).alias("left"), (s.rest - good).alias("rest"),
            (s.draws - n).alias("draws"))), 1)

    left = F.aggregate(F.sequence(F.lit(0), F.size("counts") - 1), start, draw, lambda s: s.left)
    halves = F.transform(F.array(left), lambda x: F.array(
        F.struct("shard", middle.alias("to"), x.alias("counts"), F.col("first").alias("first")),
        F.struct(middle.alias("shard"), F.col("to").alias("to"),
                 F.zip_with("counts", x, lambda a, b: a - b).alias("counts"),
                 F.zip_with("first", x, lambda a, b: a + b).alias("first"))))
    whole = F.array(F.struct("shard", "to", "counts", "first"))
    halved = F.inline(F.when(F.col("to") - F.col("shard") > 1, F.element_at(halves, 1)).otherwise(whole))
    for level in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        if level == 10:
            tree = tree.repartition("shard")
        tree = tree.select(halved)
    return (tree.select("shard", F.posexplode(F.arrays_zip("counts", "first")).alias("source_rank", "_part"))
            .select("shard", "source_rank", F.col("_part.first").alias("first"), F.col("_part.counts").alias("count"))
            .where("count > 0"))


def permuted(place: Column, blocks: Column, step: Column) -> Column:
    """The block at a place of the permuted order: ``place`` times ``step``, modulo the number of blocks."""
    return F.pmod(place.cast("decimal(19,0)") * step.cast("decimal(19,0)"), blocks.cast("decimal(19,0)")).cast("long")


class Mix:
    """A mix of documents: ``documents`` has one row per document with its size and its
    source's target; ``pieces`` has one row per run of a document's words in a block,
    with its output ``shard``, its ``position`` there, the ``pass`` over the source it
    belongs to, the document's words before it (``start``) and its ``words``."""

    def __init__(self, documents: DataFrame, pieces: DataFrame):
        self.documents, self.pieces = documents, pieces

    def taken(self) -> DataFrame:
        """The documents with ``taken``, the words that the mix takes, repeats counted, and the ``shards`` they go to."""
        words = self.pieces.groupBy(F.col("doc_id").alias("_id"), F.col("source_rank").alias("_rank")).agg(
            F.sum("words").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
        return (self.documents.join(words, F.col("doc_id").eqNullSafe(F.col("_id"))
                                    & (F.col("source_rank") == F.col("_rank")), "left")
                .drop("_id", "_rank").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long"))))


def mix_sources(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, most_repeats: float = 2.0,
                block_words: int = 512, shard_words: int = 1 << 18, seed: int = 17) -> Mix:
    """Mix ``docs`` (doc_id, text, source; other columns are ignored) to target weights.

    Null texts have no words and are never taken. Rows that share doc_id and source
    count as one document whose size is their sum. An empty table gives empty results.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size")).groupBy("doc_id", "source").agg(
        F.sum("size").alias("size")).withColumn("_order", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)))
    sized = cut_lineage(sized)
    windows = max(1, math.ceil(sized.count() / DOCUMENTS_PER_WINDOW))
    sized = sized.withColumn("_window", F.floor(F.col("_order") * windows / float(1 << 30)))

    per_window = cut_lineage(sized.groupBy("source", "_window").agg(F.sum("size").alias("_words")))
    sources = cut_lineage(
        source_targets(per_window.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most_repeats)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("quota") / block_words).cast("long")))
    earlier = Window.partitionBy("source").orderBy("_window").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_window.withColumn("_offset", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).alias("w")
               .join(sources.alias("s"), F.col("w.source").eqNullSafe(F.col("s.source")))
               .select(F.col("w.source").alias("_source"), F.col("_window").alias("_w"), "_offset", "source_rank",
                       "source_size", "target", "quota"))
    within = Window.partitionBy("source_rank", "_window").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = cut_lineage(
        sized.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_window") == F.col("_w")))
        .withColumn("_offset", F.col("_offset") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .select("doc_id", "source", "source_rank", "size", "source_size", "target", "quota", "_offset"))

    # A document's words in the stream, once for each pass over its source, cut at block borders.
    begin = F.col("pass") * F.col("source_size") + F.col("_offset")
    runs = (placed.where("size > 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most_repeats) - 1))))
            .withColumn("_begin", begin).withColumn("_end", F.least(F.col("quota"), begin + F.col("size")))
            .where("_begin < _end"))
    pieces = (runs.withColumn("block", F.explode(F.sequence(F.floor(F.col("_begin") / block_words),
                                                            F.floor((F.col("_end") - 1) / block_words))))
              .withColumn("_from", F.greatest("_begin", F.col("block") * block_words))
              .select("doc_id", "source_rank", "pass", "block", (F.col("_from") - F.col("_begin")).alias("start"),
                      (F.least("_end", (F.col("block") + 1) * block_words) - F.col("_from")).alias("words")))

    total = sources.agg(F.sum("quota")).first()[0] or 0
    step = F.when(F.col("blocks") % STEP == 0, SECOND_STEP).otherwise(STEP)
    dealt = (deal_blocks(sources, max(1, math.ceil(total / shard_words)), seed)
             .join(sources.select("source_rank", "blocks"), "source_rank")
             .withColumn("_place", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("count") - 1)))
             .select("source_rank", "shard", permuted(F.pmod("_place", "blocks"), F.col("blocks"), step).alias("block")))
    local = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "source_rank", "block"), "source_rank", "block",
                                                "pass", "doc_id", "start")
    return Mix(placed.drop("quota", "_offset"),
               pieces.join(dealt, ["source_rank", "block"]).withColumn("position", F.row_number().over(local) - 1))
