"""Exact nearest-rank percentiles per group, computed without holding a group in one task.

Values are counted per (group, value), range-partitioned on (group, value), and
cumulated inside each range; a table with one row per (range, group) supplies
the counts of earlier ranges. The percentile q of a group of n rows is the
smallest value whose cumulative count reaches ceil(q * n).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(df: DataFrame, keys, value: str, quantiles: dict[str, float], ranges: int | None = None) -> DataFrame:
    """One row per group: the keys and one column per entry of ``quantiles``
    (name -> q in (0, 1]) holding the nearest-rank percentile of ``value``.
    Null values are ignored."""
    keys = list(keys)
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_v").asc()]
    # Range bounds come from a sample, so the assignment is stored once and reused.
    ranged = counts.repartitionByRange(ranges, *order).withColumn("_r", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_r", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_local", F.sum("_n").over(within))
    per_range = ranged.groupBy("_r", *keys).agg(F.sum("_n").alias("_size"))
    # One row per (range, group): the window below is as small as the range count.
    before = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_r", *keys, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                               F.sum("_size").over(Window.partitionBy(*keys)).alias("_total"))
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in ["_r", *keys]], "_offset", "_total")
    cond = [ranged[c].eqNullSafe(offsets[f"_o_{c}"]) for c in ["_r", *keys]]
    cum = ranged.join(offsets, cond).withColumn("_cum", F.col("_offset") + F.col("_local"))
    hits = []
    for name, q in quantiles.items():
        # Decimal arithmetic, so n * q is exact before the ceiling.
        target = F.ceil(F.col("_total").cast("decimal(20,0)") * F.lit(Decimal(str(q))))
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_n") < target)
        hits.append(F.max(F.when(hit, F.col("_v"))).alias(name))
    return cum.groupBy(*keys).agg(*hits)
