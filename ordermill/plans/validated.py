"""Silver and gold from order lines that pass all checks; the rest is kept in quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import scratch_folder
from ..sources.tables import CatalogTables, TableStore, read_input
from .layers import GOLD_TABLE, SILVER_TABLE, bronze_rows, clean, daily_sales, report
from .quality import line_reasons

BATCH_QUARANTINE, LINE_QUARANTINE = "quarantined_batches", "quarantined_lines"


def check_batches(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Every batch that ``batches`` lists or ``lines`` come from, with the first check it fails: ``batch`` if it isn't
    listed as landed with as many lines as declared, ``redelivery`` if an earlier good batch has its file name, else null."""
    counts = lines.groupBy("export_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    listed = batches.select("export_id", "file_name", "exported_at", "landed", "declared_rows").join(counts, "export_id", "full")
    good = F.coalesce(F.col("landed") & (F.col("declared_rows") == F.coalesce("actual_rows", F.lit(0))), F.lit(False))
    place = F.row_number().over(Window.partitionBy("file_name", "good").orderBy("exported_at", "export_id"))
    return (listed.withColumn("good", good).withColumn("place", place)
            .withColumn("failed_check", F.when(~F.col("good"), "batch").when(F.col("place") > 1, "redelivery"))
            .select("export_id", "file_name", "declared_rows", F.coalesce("actual_rows", F.lit(0)).alias("actual_rows"), "failed_check"))


def route_lines(typed: DataFrame, batches: DataFrame) -> DataFrame:
    """Typed order lines with the first check they fail, null for those that pass: ``batch`` and ``redelivery`` as their
    batch does, then ``line``, whose ``reasons`` are listed."""
    verdicts = broadcast_if_small(batches.select("export_id", "failed_check"))
    lines = typed.join(verdicts, "export_id", "left").withColumn("reasons", line_reasons())
    return lines.withColumn("failed_check", F.coalesce("failed_check", F.when(F.size("reasons") > 0, "line"))).select(
        *typed.columns, "failed_check", "reasons")


def validated_gold_refresh(spark: SparkSession, tables_dir: str, database: str = "validated_sales", at=None) -> DataFrame:
    """Gold of the lines that pass, after replacing the silver, gold and quarantine tables of ``database``.

    Every order line ends up in silver's input or in the quarantine of lines, repeats included.
    """
    tables, work = CatalogTables(spark, database), TableStore(spark, scratch_folder(spark, "validated"))
    typed = bronze_rows(spark, tables_dir)
    tables.replace(check_batches(read_input(spark, tables_dir, "export_batches"), read_input(spark, tables_dir, "order_rows")), "checked_batches")
    checked = tables.read("checked_batches")
    tables.replace(checked.where("failed_check IS NOT NULL"), BATCH_QUARANTINE)
    # One pass over the lines deals them out to two folders.
    work.replace(route_lines(typed, checked).withColumn("passed", F.col("failed_check").isNull().cast("int")), "lines", partition_by=["passed"])
    lines = work.read("lines")
    tables.replace(lines.where("passed = 0").drop("passed"), LINE_QUARANTINE)
    tables.replace(clean(lines.where("passed = 1").select(*typed.columns), at=at), SILVER_TABLE)
    tables.replace(daily_sales(tables.read(SILVER_TABLE)), GOLD_TABLE)
    for name in (BATCH_QUARANTINE, LINE_QUARANTINE, GOLD_TABLE):
        report(tables.read(name), name)
    return tables.read(GOLD_TABLE)
