"""Sales reports over the silver rows of the landed order exports.

Every report reads ``order_rows`` from ``tables_dir``, builds its silver rows
(typed, date-parsed, deduplicated, stripped) and aggregates them with built-in
Spark expressions; grouped totals are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import parse_amount, ratio, round_half_even
from ..operators.metrics import VALID_STATUSES
from ..operators.ranking import global_rank
from .common import STATUS_WORDS, is_nonempty, month_of, net_units, order_day, status_word, units
from .layers import silver_rows


def status_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stripped status value (null as its own group): lines, units, and whether
    the gold rule counts it as net sales."""
    s = silver_rows(spark, tables_dir)
    return (s.groupBy("orderstatus").agg(F.count(F.lit(1)).alias("lines"), units().alias("units"))
            .withColumn("in_net", F.coalesce(F.col("orderstatus").isin(*VALID_STATUSES), F.lit(False))))


def round_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold ticket before and after rounding half to even on the binary value."""
    s = silver_rows(spark, tables_dir).where(F.col("orderdate").isNotNull() & F.col("category").isNotNull())
    g = s.groupBy("orderdate", "category").agg(units().alias("gross"), F.count("orderid").alias("orders"))
    raw = ratio("gross", "orders")
    return g.select("orderdate", "category", raw.alias("raw_ticket"), round_half_even(raw).alias("rounded_ticket"))


def gold_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money revenue per order day, category and currency, gross and net of the
    status gate, summed exactly as decimal(18,2)."""
    s = silver_rows(spark, tables_dir).withColumn("amount_value", parse_amount("amount"))
    s = s.withColumn("order_day", order_day()).where(
        F.col("order_day").isNotNull() & F.col("category").isNotNull() & F.col("currency").isNotNull())
    net = F.when(F.col("orderstatus").isin(*VALID_STATUSES), F.col("amount_value"))
    return s.groupBy("order_day", "category", "currency").agg(
        F.coalesce(F.sum("amount_value"), F.lit(0)).cast("decimal(18,2)").alias("gross_amount"),
        F.coalesce(F.sum(net), F.lit(0)).cast("decimal(18,2)").alias("net_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.count("amount_value").alias("priced_lines"),
    )


def gold_monthly_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units, net units, order-id lines and distinct orders per category."""
    s = silver_rows(spark, tables_dir).withColumn("month", month_of())
    s = s.where(F.col("month").isNotNull() & F.col("category").isNotNull())
    return s.groupBy("month", "category").agg(
        units().alias("gross_units"), net_units().alias("net_units"),
        F.count("orderid").alias("order_lines"), F.countDistinct("orderid").alias("distinct_orders"))


def daily_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net units per day and category, per day, and in total (grouping sets)."""
    s = silver_rows(spark, tables_dir).withColumn("order_day", order_day())
    s = s.where(F.col("order_day").isNotNull() & F.col("category").isNotNull())
    r = s.rollup("order_day", "category").agg(
        units().alias("gross_units"), net_units().alias("net_units"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "day_category").when(F.col("_gid") == 1, "day").otherwise("total")
    return r.select(level.alias("level"), "order_day", "category", "gross_units", "net_units")


def category_status_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per category with one column per status (case-insensitive), the rest in other."""
    s = silver_rows(spark, tables_dir).where(F.col("category").isNotNull())
    word = status_word()
    bucket = F.when(word.isin(*STATUS_WORDS), word).otherwise(F.lit("other"))
    buckets = list(STATUS_WORDS) + ["other"]
    p = s.withColumn("bucket", bucket).groupBy("category").pivot("bucket", buckets).agg(F.sum("quantity"))
    p = p.select("category", *[F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias(b) for b in buckets])
    total = sum((F.col(b) for b in buckets[1:]), F.col(buckets[0]))
    return p.withColumn("total", total)


def cancellation_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lines cancelled and returned per category and month."""
    s = silver_rows(spark, tables_dir).withColumn("month", month_of())
    s = s.where(F.col("month").isNotNull() & is_nonempty("category"))
    w = status_word()
    g = s.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(w == "cancelled").alias("cancelled"),
        F.count_if(w == "returned").alias("returned"))
    return g.withColumn("cancel_rate", ratio("cancelled", "lines")).withColumn("return_rate", ratio("returned", "lines"))


def return_rate_by_sku(spark: SparkSession, tables_dir: str, min_lines: int = 30) -> DataFrame:
    """Return rate per upper-cased product code with at least ``min_lines`` lines,
    dense-ranked from the highest rate."""
    s = silver_rows(spark, tables_dir).where(F.col("sku").isNotNull())
    g = (s.groupBy(F.upper("sku").alias("sku"))
         .agg(F.count(F.lit(1)).alias("lines"), F.count_if(status_word() == "returned").alias("returned"))
         .where(F.col("lines") >= min_lines)
         .withColumn("return_rate", ratio("returned", "lines")))
    return global_rank(g, "return_rate", "rank", descending=True, dense=True).select(
        "sku", "lines", "returned", "return_rate", "rank")


def top_categories_per_day(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """For every order day, the categories ranked 1..top by gross units, ties kept."""
    s = silver_rows(spark, tables_dir).withColumn("order_day", order_day())
    s = s.where(F.col("order_day").isNotNull() & F.col("category").isNotNull())
    g = s.groupBy("order_day", "category").agg(units().alias("gross_units"))
    r = g.withColumn("rank", F.rank().over(Window.partitionBy("order_day").orderBy(F.col("gross_units").desc())))
    return r.where(F.col("rank") <= top)


def top_skus_by_quantity(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Product codes ranked 1..top by units sold (ties kept), with their share of all units."""
    s = silver_rows(spark, tables_dir).where(F.col("sku").isNotNull() & F.col("quantity").isNotNull())
    # One row per product code, stored once so the scalars below don't recompute silver.
    g = s.groupBy("sku").agg(F.sum("quantity").alias("units")).checkpoint()
    total = g.agg(F.sum("units")).first()[0]
    cut = g.select("units").orderBy(F.col("units").desc()).limit(top).agg(F.min("units")).first()[0]
    if cut is None:
        return g.select("sku", "units", F.lit(None).cast("double").alias("share"), F.lit(None).cast("int").alias("rank")).limit(0)
    best = g.where(F.col("units") >= F.lit(cut))
    ranked = global_rank(best, "units", "rank", descending=True, dense=False)
    return ranked.select("sku", "units", ratio(F.col("units"), F.lit(total)).alias("share"), "rank")


def sales_by_ship_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, lines and distinct orders per destination country and state."""
    s = silver_rows(spark, tables_dir)
    return s.groupBy("ship_country", "ship_state").agg(
        units().alias("units"), F.count(F.lit(1)).alias("lines"), F.countDistinct("orderid").alias("distinct_orders"))


def b2b_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day, the share of units sold to business buyers."""
    s = silver_rows(spark, tables_dir).withColumn("order_day", order_day()).where(F.col("order_day").isNotNull())
    g = s.groupBy("order_day").agg(
        units().alias("units"),
        F.coalesce(F.sum(F.when(F.col("b2b"), F.col("quantity"))), F.lit(0)).alias("b2b_units"),
        F.count_if(F.col("b2b").isNull()).alias("unknown_lines"))
    return g.withColumn("b2b_share", ratio("b2b_units", "units"))


def category_share_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of the day's gross units."""
    s = silver_rows(spark, tables_dir).withColumn("order_day", order_day())
    s = s.where(F.col("order_day").isNotNull() & F.col("category").isNotNull())
    g = s.groupBy("order_day", "category").agg(units().alias("units"))
    day_total = F.sum("units").over(Window.partitionBy("order_day"))
    return g.withColumn("share", ratio(F.col("units"), day_total))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and peak daily gross units per weekday (1 = Monday) and category."""
    s = silver_rows(spark, tables_dir).withColumn("order_day", order_day())
    s = s.where(F.col("order_day").isNotNull() & F.col("category").isNotNull())
    daily = s.groupBy("category", "order_day").agg(units().alias("units"))
    wd = ((F.dayofweek("order_day") + 5) % 7 + 1).alias("weekday")
    return daily.groupBy("category", wd).agg(
        F.count(F.lit(1)).alias("days"), F.avg("units").alias("avg_units"), F.max("units").alias("max_units"))


def fulfilment_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and cancel share per month, fulfilment, sales channel and service level."""
    s = silver_rows(spark, tables_dir).withColumn("month", month_of()).where(F.col("month").isNotNull())
    g = s.groupBy("month", "fulfilment", "saleschannel", "shipservicelevel").agg(
        F.count(F.lit(1)).alias("lines"), units().alias("units"),
        F.count_if(status_word() == "cancelled").alias("cancelled_lines"))
    return g.withColumn("cancel_share", ratio("cancelled_lines", "lines"))


def size_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of units per size within each category."""
    s = silver_rows(spark, tables_dir).where(is_nonempty("category") & F.col("size").isNotNull())
    g = s.groupBy("category", "size").agg(units().alias("units"))
    return g.withColumn("share", ratio(F.col("units"), F.sum("units").over(Window.partitionBy("category"))))


def distinct_orders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct order ids and order lines per order day and category."""
    s = silver_rows(spark, tables_dir).withColumn("order_day", order_day())
    s = s.where(F.col("order_day").isNotNull() & F.col("category").isNotNull() & F.col("orderid").isNotNull())
    return s.groupBy("order_day", "category").agg(
        F.countDistinct("orderid").alias("distinct_orders"), F.count(F.lit(1)).alias("order_lines"))


def negative_quantity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero and negative quantities per category and status (nulls as groups)."""
    s = silver_rows(spark, tables_dir).where(F.col("quantity") <= 0)
    return s.groupBy("category", "orderstatus").agg(
        F.count_if(F.col("quantity") == 0).alias("zero_lines"),
        F.count_if(F.col("quantity") < 0).alias("negative_lines"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, F.col("quantity"))), F.lit(0)).alias("negative_units"))


def gold_reconciliation(spark: SparkSession, tables_dir: str, fail: bool = True) -> DataFrame:
    """Per order day, silver units and order-id counts against the gold table's.

    With ``fail`` the job raises when any day disagrees.
    """
    from .layers import daily_sales
    # The columns both sides need, stored once so silver is built once.
    s = silver_rows(spark, tables_dir).select("orderdate", "category", "quantity", "orderstatus", "orderid").checkpoint()
    kept = s.where(F.col("orderdate").isNotNull() & F.col("category").isNotNull())
    silver = kept.groupBy(order_day().alias("order_day")).agg(
        units().alias("silver_units"), F.count("orderid").alias("silver_orders"))
    gold = daily_sales(s).groupBy(order_day().alias("order_day")).agg(
        F.sum("gross_revenue").alias("gold_units"), F.sum("total_orders").alias("gold_orders"))
    out = silver.join(gold, "order_day", "full").select(
        "order_day", "silver_units", "gold_units", "silver_orders", "gold_orders",
        (F.coalesce(F.col("silver_units") == F.col("gold_units"), F.lit(False))
         & F.coalesce(F.col("silver_orders") == F.col("gold_orders"), F.lit(False))).alias("ok"))
    if fail:
        out = out.withColumn("ok", F.when(F.col("ok"), F.col("ok")).otherwise(
            F.raise_error(F.concat(F.lit("gold disagrees with silver on "), F.col("order_day").cast("string")))))
    return out
