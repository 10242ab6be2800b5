"""Sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files that a job takes into one micro-batch: enough to keep a cluster busy and to spread a micro-batch's fixed cost.
FILES_PER_BATCH = 16


def epoch_log_writer(path: str):
    """A foreachBatch function storing each micro-batch under ``epoch=<id>``.

    Dynamic partition overwrite makes a replayed batch replace its own partition.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(path))
    return write


def run_until_done(query, timeout_s: float | None = None):
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
