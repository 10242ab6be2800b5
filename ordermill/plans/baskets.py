"""What is bought together: order sizes, category and product pairs, bundles,
promotions.

Pairs are never enumerated per order. Orders are first reduced to their set of
items and counted per distinct set (map-side combined), and pairs are expanded
once per distinct set, weighted by how many orders share it. Product pairs are
further restricted to products frequent enough to reach the support threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import ratio
from ..functions.text import strip
from ..operators.graph import connected_components
from .common import is_nonempty
from .layers import silver_rows


def order_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders have 1, 2, ... silver lines, with the units of those orders."""
    s = silver_rows(spark, tables_dir).where(F.col("orderid").isNotNull())
    per_order = s.groupBy("orderid").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("_u"))
    return per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"),
                                          F.coalesce(F.sum("_u"), F.lit(0)).alias("units"))


def item_sets(pairs: DataFrame, order: str, item: str) -> DataFrame:
    """Distinct item sets with the number of orders holding exactly that set."""
    per_order = pairs.groupBy(order).agg(F.array_sort(F.collect_set(item)).alias("items"))
    return per_order.groupBy("items").agg(F.count(F.lit(1)).alias("weight"))


def set_pairs(sets: DataFrame) -> DataFrame:
    """(a, b, weight) for every unordered pair a < b of each weighted item set."""
    many = sets.where(F.size("items") >= 2)
    one = many.select("items", "weight", F.explode("items").alias("a"))
    two = one.select("a", "weight", F.explode("items").alias("b"))
    return two.where(F.col("a") < F.col("b"))


def multi_category_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category pairs occurring together in orders, with the number of such orders."""
    s = silver_rows(spark, tables_dir).where(F.col("orderid").isNotNull() & is_nonempty("category"))
    pairs = set_pairs(item_sets(s.select("orderid", "category"), "orderid", "category"))
    return (pairs.groupBy(F.col("a").alias("category_a"), F.col("b").alias("category_b"))
            .agg(F.sum("weight").alias("orders")))


def sku_pairs(silver: DataFrame, min_orders: int = 3):
    """(pairs with orders >= min_orders, per-sku order counts, number of orders)."""
    # The distinct (order, product) pairs feed three branches; stored once, silver is built once.
    s = (silver.where(F.col("orderid").isNotNull() & F.col("sku").isNotNull())
         .select("orderid", F.upper("sku").alias("sku")).distinct().checkpoint())
    per_sku = s.groupBy("sku").agg(F.count(F.lit(1)).alias("sku_orders"))
    frequent = per_sku.where(F.col("sku_orders") >= min_orders).select("sku")
    sets = item_sets(s.join(frequent, "sku", "left_semi"), "orderid", "sku")
    pairs = (set_pairs(sets).groupBy(F.col("a").alias("sku_a"), F.col("b").alias("sku_b"))
             .agg(F.sum("weight").alias("orders")).where(F.col("orders") >= min_orders))
    n_orders = s.select("orderid").distinct()
    return pairs, per_sku, n_orders


def sku_pair_affinity(spark: SparkSession, tables_dir: str, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and lift."""
    pairs, per_sku, orders = sku_pairs(silver_rows(spark, tables_dir), min_orders)
    n = F.lit(orders.count())
    a = per_sku.select(F.col("sku").alias("sku_a"), F.col("sku_orders").alias("_oa"))
    b = per_sku.select(F.col("sku").alias("sku_b"), F.col("sku_orders").alias("_ob"))
    j = pairs.join(a, "sku_a").join(b, "sku_b")
    return j.select("sku_a", "sku_b", "orders", ratio(F.col("orders"), n).alias("support"),
                    ratio(F.col("orders") * n, F.col("_oa") * F.col("_ob")).alias("lift"))


def sku_bundle_components(spark: SparkSession, tables_dir: str, min_orders: int = 3) -> DataFrame:
    """Bundles: connected sets of products linked by being bought together in at
    least ``min_orders`` orders; one row per linked product."""
    pairs, _, _ = sku_pairs(silver_rows(spark, tables_dir), min_orders)
    comps = connected_components(pairs, "sku_a", "sku_b")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("sku"), "component", "component_size")


def promotion_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promotion code: lines, distinct orders and units it appears on."""
    s = silver_rows(spark, tables_dir).where(F.col("promotion_ids").isNotNull())
    codes = F.array_distinct(F.filter(F.transform(F.split("promotion_ids", ","), lambda x: strip(x)),
                                      lambda x: x != ""))
    e = s.select("orderid", "quantity", F.explode(codes).alias("promotion_id"))
    return e.groupBy("promotion_id").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("orderid").alias("orders"),
                                         F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
