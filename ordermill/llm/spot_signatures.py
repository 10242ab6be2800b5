"""Document fingerprints by spot signatures.

Common words such as "the" are scattered over any prose, but hardly over menus, lists and
legal lines. Each of them is an anchor: it and the chain of content words that follow it make a
signature, and a text's set of signatures is its fingerprint. Editing part of a text changes
the signatures there and no others, so two texts are as alike as their sets, by Jaccard
similarity.

Everything is built-in Spark expressions over one row per document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .quality import COMMON_WORDS

# Content words in a chain.
CHAIN = 2
ANCHORS = sorted({word for words in COMMON_WORDS.values() for word in words})


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted distinct 32-bit signatures of ``text``.

    The start of a text counts as an anchor too, so every text with a word has a signature. A chain
    that the end of the text cuts short is shorter. Letters count as small; marks only part words.
    A null text, or one without letters and digits, has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def chains(words: Column) -> Column:
        # Each content word with the anchor before it, "" at the start, or null where there is none.
        before = lambda i: F.when(i == 0, "").otherwise(F.get(words, i - 1))
        marked = F.transform(words, lambda w, i: F.when(~w.isin(ANCHORS), F.struct(
            w.alias("word"), F.when((i == 0) | before(i).isin(ANCHORS), before(i)).alias("anchor"))))
        return F.filter(marked, lambda m: m.isNotNull())

    def hashes(content: Column) -> Column:
        chained = F.transform(content, lambda c, i: F.when(c.anchor.isNotNull(), F.xxhash64(
            c.anchor, c.word, *[F.get(content, i + k).word for k in range(1, chain)]).bitwiseAND(0xFFFFFFFF)))
        return F.filter(chained, lambda h: h.isNotNull())

    # Texts of common words only are one chain.
    only = lambda words: F.when(F.size(words) > 0, F.array(F.xxhash64(words).bitwiseAND(0xFFFFFFFF))).otherwise(F.array().cast("array<long>"))
    found = _let(words, lambda w: _let(_let(chains(w), hashes), lambda h: F.when(F.size(h) > 0, h).otherwise(only(w))))
    return F.array_sort(F.array_distinct(found))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), lambda x: use(x)), 1)


def fingerprint(signatures: Column) -> Column:
    """Signatures as text: eight hexadecimal digits each, ascending."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of signatures, 0 to 1; 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored) with its signatures and fingerprint."""
    return docs.select("doc_id", signatures(F.col("text")).alias("signatures")).withColumn("fingerprint", fingerprint(F.col("signatures")))


def find_similar(queries: DataFrame, prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Which rows of ``prints`` are like each row of ``queries`` (both doc_id and signatures): pairs of query_id
    and group_id with their likeness, ``least`` or more.

    Documents with equal fingerprints are one group, named by its smallest doc_id. Empty fingerprints are like nothing.
    Sets are partitioned by length: similar ones are in the same partition or neighbouring ones. Of those,
    only sets that share one of their first signatures can be similar, and only they are compared.
    """
    def groups(rows: DataFrame, name: str) -> DataFrame:
        whole = rows.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min("doc_id").alias(name))
        return cut_lineage(whole.withColumn("n", F.size("signatures")))

    length = F.floor(F.log("n") / math.log(1 / least) + 1e-9) if least < 1 else F.col("n")
    # Two sets that share this many fewer signatures than they have are too different.
    first = F.slice("signatures", F.lit(1), (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int"))
    stored, asked = groups(prints, "group_id"), groups(queries, "asked_id")
    lists = stored.select("group_id", length.alias("part"), F.explode(first).alias("signature"))
    near = F.explode(F.sequence(length - 1, length + 1)) if least < 1 else length
    wanted = asked.select("asked_id", "n", "signatures", near.alias("part")).select("asked_id", "part", F.explode(first).alias("signature"))
    pairs = wanted.join(lists, ["part", "signature"]).select("asked_id", "group_id").distinct()
    sides = (pairs.join(asked.select("asked_id", F.col("signatures").alias("a"), F.col("n").alias("n_a")), "asked_id")
             .join(stored.select("group_id", F.col("signatures").alias("b"), F.col("n").alias("n_b")), "group_id"))
    alike = (sides.where(F.least("n_a", "n_b") >= least * F.greatest("n_a", "n_b") - 1e-9)
             .withColumn("likeness", likeness(F.col("a"), F.col("b"))).where(F.col("likeness") >= least - 1e-12))
    return (queries.select(F.col("doc_id").alias("query_id"), "signatures").join(asked, "signatures")
            .join(alike.select("asked_id", "group_id", "likeness"), "asked_id").select("query_id", "group_id", "likeness"))
