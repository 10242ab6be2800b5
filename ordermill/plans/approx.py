"""Approximate and sampled views for dashboards and manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import parse_amount
from ..sources.tables import read_input
from .layers import silver_rows
from .common import order_day


def approx_distinct_orders_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Distinct order ids per order day and category by HyperLogLog++ sketches
    (relative standard deviation ``rsd``); sketches merge map-side."""
    s = silver_rows(spark, tables_dir).withColumn("order_day", order_day())
    s = s.where(F.col("order_day").isNotNull() & F.col("category").isNotNull() & F.col("orderid").isNotNull())
    return s.groupBy("order_day", "category").agg(F.approx_count_distinct("orderid", rsd).alias("approx_orders"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts per category and currency,
    from mergeable quantile summaries (rank error about 1/accuracy)."""
    s = silver_rows(spark, tables_dir).withColumn("_amount", parse_amount("amount").cast("double"))
    s = s.where(F.col("category").isNotNull() & F.col("currency").isNotNull() & F.col("_amount").isNotNull())
    g = s.groupBy("category", "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("category", "currency", "lines", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_hitter_skus(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Product codes carrying at least ``share`` of all lines. Counts are exact:
    one aggregation pass, combined map-side, so a hot code costs one row per task."""
    rows = read_input(spark, tables_dir, "order_rows").where(F.col("sku").isNotNull())
    counts = rows.groupBy("sku").agg(F.count(F.lit(1)).alias("est_lines")).checkpoint()
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") >= F.lit(share * total))


def _unit_hash(cols, seed: int):
    """A deterministic pseudo-random number in [0, 1) per row content and seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.abs(h % F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52)))


# Sampled lines that are ranked in one window.
LINES_PER_WINDOW = 1000


def stratified_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, minimum: int = 5, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the lines of every category, at least ``minimum`` (or
    all) from small ones, drawn uniformly without replacement and reproducibly.

    Each line gets a seeded hash of its content in [0, 1), and every category takes
    exactly the k lines with the smallest hash. A slightly larger draw is ranked in
    windows over ranges of the hash, whose sizes give each range its first rank.
    """
    s = silver_rows(spark, tables_dir).where(F.col("category").isNotNull())
    cols = ["export_id", "orderid", "sku", "category", "quantity", "orderstatus"]
    s = s.withColumn("_u", _unit_hash([F.col(c) for c in s.columns if c != "extraction_at"], seed))
    # Only the reported columns and the hash are kept, stored once: the sampling
    # below reads this narrow copy twice instead of rebuilding silver.
    s = s.select(*cols, "_u").checkpoint()
    sizes = s.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    k = F.greatest(F.least(F.col("_n"), F.lit(minimum)), F.round(F.col("_n") * fraction)).cast("bigint")
    margin = F.col("_k") + F.lit(4.0) * F.sqrt(F.col("_k")) + F.lit(10.0)
    plan = (sizes.withColumn("_k", k).withColumn("_p", F.least(F.lit(1.0), margin / F.col("_n")))
            .withColumn("_ranges", F.ceil(margin / LINES_PER_WINDOW)))
    drawn = (s.join(plan.drop("_n"), "category").where(F.col("_u") < F.col("_p"))
             .withColumn("_range", F.floor(F.col("_u") / F.col("_p") * F.col("_ranges"))).checkpoint())
    earlier = Window.partitionBy("category").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = drawn.groupBy("category", "_range").count().select(
        "category", "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy("category", "_range").orderBy("_u", "export_id", "orderid", "sku")
    return (drawn.withColumn("_r", F.row_number().over(within)).join(first, ["category", "_range"])
            .where(F.col("_r") + F.col("_first") <= F.col("_k")).select(*cols))
