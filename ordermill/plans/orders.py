"""Order-level tables: one row per exported order, and orders that no export contains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import AMOUNT_TYPE, parse_amount
from ..session import scratch_folder
from ..sources import export_csv
from ..sources.tables import TableStore, read_input
from .common import is_nonempty
from .layers import silver_rows
from .statuses import STATE_COLUMNS, latest_per_order, valid_events


def summarize_orders(silver: DataFrame) -> DataFrame:
    """One row per order from the lines of its latest export, so a redelivered order isn't counted twice.

    Money is summed exactly per currency; ``currencies`` and ``amounts`` are lists in the same order.
    Lines are added up per order, export and currency first, so an order with very many lines
    travels as a few rows.
    """
    export = ("orderid", "exported_at", "export_id")
    amount = parse_amount("amount")
    per_currency = silver.where(is_nonempty("orderid")).groupBy(*export, "currency").agg(
        F.min("orderdate").alias("ordered_at"), F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.collect_set(F.upper("sku")).alias("skus"), F.sum(amount).cast(AMOUNT_TYPE).alias("amount"))
    money = F.when(F.col("currency").isNotNull() & F.col("amount").isNotNull(), F.struct("currency", "amount"))
    per_export = per_currency.groupBy(*export).agg(
        F.min("ordered_at").alias("ordered_at"), F.sum("lines").alias("lines"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.size(F.array_distinct(F.flatten(F.collect_list("skus")))).cast("bigint").alias("products"),
        F.array_sort(F.collect_list(money)).alias("money"))
    latest = F.max_by(F.struct(*[c for c in per_export.columns if c != "orderid"]), F.struct("exported_at", "export_id"))
    return per_export.groupBy("orderid").agg(latest.alias("o")).select(
        "orderid", "o.export_id", "o.exported_at", "o.ordered_at", "o.lines", "o.products", "o.units",
        F.col("o.money.currency").alias("currencies"), F.col("o.money.amount").alias("amounts"))


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported order with its size, money per currency and latest status event."""
    orders = summarize_orders(silver_rows(spark, tables_dir))
    events = latest_per_order(valid_events(read_input(spark, tables_dir, "status_updates")).select(*STATE_COLUMNS))
    return orders.join(events.select("orderid", F.col("status").alias("event_status"), F.col("changed_at").alias("event_changed_at")),
                       "orderid", "left")


def order_ids_in_files(spark: SparkSession, export_files: DataFrame) -> DataFrame:
    """Distinct values of the order id fields of raw export files, whichever case and spaces their header is written with."""
    store = TableStore(spark, scratch_folder(spark, "order_ids"))
    cells = export_csv.read_cells(spark, export_csv.land_export_bodies(export_files, store.path("landed")))
    records = export_csv.data_records(cells, export_csv.header_table(cells), n_files=export_files.count())
    is_id = lambda name: F.lower(F.replace(name, F.lit(" "), F.lit(""))) == "orderid"
    ids = F.filter(F.zip_with("header", "cells", lambda name, cell: F.when(is_id(name), cell)), lambda cell: cell.isNotNull())
    return records.select(F.explode(ids).alias("orderid")).distinct()


def orders_never_exported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with status events but no landed line, and whether a pending export file holds them.

    Of the order lines only the distinct ids are shuffled, so an order with very many lines travels as a few rows.
    """
    events = valid_events(read_input(spark, tables_dir, "status_updates"))
    # A repeated event is the same row again.
    known = events.select("orderid", "status", "changed_at", "update_id").distinct().groupBy("orderid").agg(
        F.max_by("status", F.struct("changed_at", "update_id")).alias("status"), F.count(F.lit(1)).alias("events"),
        F.min("changed_at").alias("first_changed_at"), F.max("changed_at").alias("last_changed_at"))
    exported = read_input(spark, tables_dir, "order_rows").select("orderid").distinct()
    pending = order_ids_in_files(spark, read_input(spark, tables_dir, "export_files")).withColumn("in_pending_file", F.lit(True))
    return (known.join(exported, "orderid", "left_anti").join(pending, "orderid", "left")
            .withColumn("in_pending_file", F.coalesce("in_pending_file", F.lit(False))))
