"""From raw documents to training sequences, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.mixing import mix_sources
from ordermill.llm.near_duplicates import near_duplicates
from ordermill.llm.packing import pack_documents
from ordermill.llm.quality import judge_quality
from ordermill.llm.secrets import redact, scan_secrets
from ordermill.llm.selection import rows_in
from ordermill.session import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return rows_in(docs, judge_quality(docs).where("kept").select("doc_id"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return rows_in(docs, near_duplicates(docs).where("kept").select("doc_id"))


def secret_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    text = redact(F.coalesce("text", F.lit("")), F.col("secrets"))
    clean = scan_secrets(docs).withColumn("text", F.when(F.size("secrets") > 0, text).otherwise(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them. One taken in part is passed on whole."""
    times = mix_sources(docs).pieces.groupBy("doc_id").agg(F.countDistinct("pass").alias("_times"))
    return (docs.join(times, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of each document and its place in a training sequence."""
    return pack_documents(docs, with_ids=True)


STAGES = [("quality rules", quality_rules), ("near-duplicate removal", near_duplicate_removal), ("secret removal", secret_removal),
          ("source mixing", source_mixing), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
