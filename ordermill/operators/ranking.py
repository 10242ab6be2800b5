"""Exact global ranks and running sums computed without moving a whole table into one task.

Distinct values are range-partitioned; each range ranks its own values with a
window partitioned by range, and a per-range offset (one row per range) turns
local ranks into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sum_before(values: DataFrame, column: str, weight: str, name: str, descending: bool = True,
               ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows that come before a row by ``column``, whose
    values are distinct and not null; 0 for the first."""
    ranges = ranges or int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(column).desc() if descending else F.col(column).asc()
    # Range bounds come from a sample, so the assignment is stored once and reused.
    ranged = values.repartitionByRange(ranges, order).withColumn("_r", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_r").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range (at most ``ranges`` rows) reaches the driver, which turns
    # the sums into running offsets.
    sums = sorted((r[0], r[1]) for r in ranged.groupBy("_r").agg(F.sum(weight)).collect())
    offsets, total = [], 0
    for r, size in sums:
        offsets += [F.lit(r), F.lit(total)]
        total += size
    offset = F.element_at(F.create_map(*offsets), F.col("_r")) if offsets else F.lit(0)
    return ranged.withColumn(name, offset + F.coalesce(F.sum(weight).over(before), F.lit(0))).drop("_r")


def global_rank(df: DataFrame, column: str, name: str = "rank", descending: bool = True,
                dense: bool = False, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the rank of ``column`` over the whole frame (1 = first).

    ``dense`` gives 1, 1, 2; otherwise equal values share a rank with gaps after
    (1, 1, 3). Null values get a null rank.
    """
    values = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v"))
              .agg((F.lit(1) if dense else F.count(F.lit(1))).alias("_n")))
    ranks = sum_before(values, "_v", "_n", "_before", descending, ranges)
    return (df.join(ranks.select("_v", (F.col("_before") + 1).cast("int").alias(name)), df[column].eqNullSafe(F.col("_v")), "left").drop("_v"))
