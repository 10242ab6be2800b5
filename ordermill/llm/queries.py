"""The operators applied to stored tables with production parameters.

Each function takes (spark, tables_dir) and returns one row per document, page, vector
or piece, with the columns that reports and audits of a corpus need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .embedding_duplicates import embedding_duplicates
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .packing import pack_documents
from .quality import judge_quality
from .secrets import listed, scan_secrets
from .toxicity import score_toxicity
from .url_filter import judge_urls
from .whitening import whiten

# Hosts and paths of a crawl that are always taken or never.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight 5, 2, 1 takes, and the shards they go to."""
    mix = mix_sources(table(spark, tables_dir, "documents"))
    return mix.taken().select("doc_id", "size", "source_size", "target", "taken", "shards")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 per cent or more."""
    return near_duplicates(table(spark, tables_dir, "documents"), width=3, percent=85)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine similarity of 0.9 or more."""
    return embedding_duplicates(table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict on each document."""
    return judge_quality(table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, a digest of those of known form, and all spans."""
    found = scan_secrets(table(spark, tables_dir, "documents")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along the four leading components of all of them, one row per component."""
    rows = whiten(table(spark, tables_dir, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained"))
    return (rows.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error", parts.alias("at", "of"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("of.whitened").alias("whitened"),
                    F.col("of.explained").alias("explained"), "identity_error"))
