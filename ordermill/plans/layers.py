"""The bronze, silver and gold layers of the order exports, and the jobs that store them.

* bronze: raw export rows with missing-value tokens nulled, header names
  normalised and one inferred type per text column;
* silver: date-named text columns parsed, exact duplicate rows dropped, one audit
  time stamped, text stripped of Unicode whitespace - in that order, so rows
  that differ only in padding both survive;
* gold: per order date and category, gross units, status-gated net units, the
  count of order ids and the average ticket.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cleaning import audit_timestamp, coerce_dates, drop_duplicates, strip_strings
from ..operators.columns import quote, require_columns
from ..operators.metrics import (VALID_STATUSES, aggregate, drop_null_keys, net_amount, round_metrics,
                                 table_shape, with_ratio)
from ..operators.typing import apply_types, infer_types, type_columns
from ..session import scratch_folder
from ..sources import export_csv
from ..sources.tables import CatalogTables, TableStore, read_input
from .batches import ORDER_COLUMNS

log = logging.getLogger(__name__)

BRONZE_TABLE = "bronze_sales_raw"
SILVER_TABLE = "silver_sales_clean"
GOLD_TABLE = "gold_daily_sales"
LAYERS = ("bronze", "silver", "gold")
# The database of the tables that the layer jobs replace.
DATABASE = "sales"

GOLD_COLUMNS = ("orderdate", "category", "gross_revenue", "net_amount", "total_orders", "average_ticket")


# --- layer transformations (DataFrame -> DataFrame) -------------------------------------

def type_bronze(df: DataFrame, schema: dict[str, str] | None = None) -> DataFrame:
    """Null the missing tokens and give each text column its inferred (or given) type."""
    return type_columns(df, schema)


def clean(df: DataFrame, at: datetime | str | None = None, formats=None) -> DataFrame:
    """Silver rules in order: parse date-named text columns, drop exact duplicate
    rows, stamp the audit time, strip text."""
    return (df.transform(lambda d: coerce_dates(d, formats=formats))
            .transform(drop_duplicates)
            .transform(lambda d: audit_timestamp(d, "extraction_at", at))
            .transform(strip_strings))


def daily_sales(df: DataFrame, date: str = "orderdate", category: str = "category",
                amount: str = "quantity", status: str = "orderstatus", order_id: str = "orderid",
                valid=VALID_STATUSES) -> DataFrame:
    """Gold KPIs per (date, category): gross and net amount, order-id count, ticket.

    The date is grouped as it is (not truncated). Rows with a null key are left
    out; '' is a valid category. Net counts the amount only for a status exactly
    in ``valid``; without a status column every row counts. total_orders counts
    non-null ids, not distinct ones. The ticket divides gross by that count,
    rounded half to even to two decimals, null for a zero count. One shuffle:
    the grouped sums are combined map-side.
    """
    require_columns(df, [date, category, amount, order_id], "gold_daily_sales")
    net = "_net_amount"
    gated = net_amount(df, amount, status, valid, name=net)
    totals = aggregate(drop_null_keys(gated, [date, category]), [date, category],
                       sums=[amount, net], counts=[order_id])
    named = totals.select(
        F.col(quote(date)).alias("orderdate"), F.col(quote(category)).alias("category"),
        F.col(quote(amount)).alias("gross_revenue"), F.col(net).alias("net_amount"),
        F.col(quote(order_id)).alias("total_orders"))
    ticketed = with_ratio(named, "gross_revenue", "total_orders", "average_ticket")
    return round_metrics(ticketed, ["gross_revenue", "net_amount", "average_ticket"]).select(*GOLD_COLUMNS)


# --- inputs --------------------------------------------------------------------------

def bronze_rows(spark: SparkSession, tables_dir: str, schema: dict[str, str] | None = None) -> DataFrame:
    """order_rows typed as the bronze layer types them."""
    return type_bronze(read_input(spark, tables_dir, "order_rows"), schema)


# Session setting naming a stored silver table for the reports to read. Unset,
# every report builds silver from order_rows itself.
STORED_SILVER_CONF = "ordermill.silver.path"


def silver_rows(spark: SparkSession, tables_dir: str, at=None, formats=None) -> DataFrame:
    """Silver rows of the landed order rows.

    When the session names a stored silver table (``ordermill.silver.path``, as
    written by ``medallion_refresh``), reports read it instead of typing and
    deduplicating every order line again; otherwise silver is built here.
    """
    stored = spark.conf.get(STORED_SILVER_CONF, None)
    if stored and at is None and formats is None:
        return spark.read.parquet(stored)
    return clean(bronze_rows(spark, tables_dir), at=at, formats=formats)


# --- jobs ----------------------------------------------------------------------------

def report(table: DataFrame, name: str) -> None:
    """Log the row count and columns of a stored table."""
    shape = table_shape(table, name).first()
    log.info("%s: %s rows, %s columns %s", name, shape.row_count, shape.column_count, shape.column_names)


def silver_clean(spark: SparkSession, tables_dir: str, at=None, database: str = DATABASE) -> DataFrame:
    """Silver layer of order_rows, replacing the silver table of ``database`` and read back by name."""
    tables = CatalogTables(spark, database)
    tables.replace(clean(bronze_rows(spark, tables_dir), at=at), SILVER_TABLE)
    return tables.read(SILVER_TABLE)


def gold_daily_sales(spark: SparkSession, tables_dir: str, database: str = DATABASE) -> DataFrame:
    """Gold KPIs per order date and category of order_rows, replacing the gold table of ``database``;
    logs their number."""
    tables = CatalogTables(spark, database)
    tables.replace(daily_sales(silver_rows(spark, tables_dir)), GOLD_TABLE)
    gold = tables.read(GOLD_TABLE)
    report(gold, GOLD_TABLE)
    return gold


def gold_without_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold KPIs for input without a status column: net equals gross everywhere.

    The status column is removed before silver, so lines that differed only in
    status merge in deduplication.
    """
    bronze = bronze_rows(spark, tables_dir).drop("orderstatus")
    return daily_sales(clean(bronze))


def typed_export_files(spark: SparkSession, export_files: DataFrame, columns=None,
                       schema: dict[str, str] | None = None) -> DataFrame:
    """Bronze rows of raw export CSV files: land the bodies, read them as CSV, match every
    file's columns by normalised header name, null the missing tokens and type each column.
    ``columns`` fixes which ones there are; by default, all that any file has."""
    store = TableStore(spark, scratch_folder(spark, "export_files"))
    cells = export_csv.read_cells(spark, export_csv.land_export_bodies(export_files, store.path("landed")))
    heads = export_csv.header_table(cells)
    names = list(columns) if columns else [n for n in export_csv.column_union(heads) if n != "export_id"]
    records = export_csv.data_records(cells, heads, n_files=export_files.count())
    # Typing reads the text twice; the files are parsed for it once.
    store.replace(export_csv.named_columns(records, names).select(*[quote(n) for n in names], "export_id"), "text")
    text = store.read("text")
    return apply_types(text, schema if schema is not None else infer_types(text, names))


def typed_csv_path(spark: SparkSession, path: str, schema: dict[str, str] | None = None) -> DataFrame:
    """Bronze rows of headed CSV files at any path (file, folder or glob), with their ``source_file``."""
    store = TableStore(spark, scratch_folder(spark, "csv_path"))
    store.replace(export_csv.read_headed_csv(spark, path), "text")
    text = store.read("text")
    names = [c for c in text.columns if c != "source_file"]
    return apply_types(text, schema if schema is not None else infer_types(text, names))


def ingest_export_files(spark: SparkSession, export_files: DataFrame, store: TableStore | CatalogTables,
                        schema: dict[str, str] | None = None) -> str:
    """Replace the bronze table of ``store`` with the rows of raw export CSV files."""
    store.replace(typed_export_files(spark, export_files, schema=schema), BRONZE_TABLE)
    return BRONZE_TABLE


def ingest_csv_path(spark: SparkSession, path: str, store: TableStore | CatalogTables, schema: dict[str, str] | None = None) -> str:
    """Replace the bronze table of ``store`` with the rows of headed CSV files at ``path``."""
    store.replace(typed_csv_path(spark, path, schema), BRONZE_TABLE)
    return BRONZE_TABLE


def bronze_ingest(spark: SparkSession, tables_dir: str, database: str = DATABASE) -> DataFrame:
    """Bronze rows of every raw export file, replacing the bronze table of ``database``; logs its shape."""
    tables = CatalogTables(spark, database)
    ingest_export_files(spark, read_input(spark, tables_dir, "export_files"), tables)
    bronze = tables.read(BRONZE_TABLE)
    report(bronze, BRONZE_TABLE)
    return bronze


class MedallionRun:
    """One full refresh of the three layers into a table store.

    Each stage reads the stored table of the stage before and replaces its own
    table (rows and schema), so a run can restart from the layer that failed and
    a second run with the same audit time gives identical tables. Bronze holds the
    typed rows of ``source``, called when its turn comes; by default, order_rows.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None, store: TableStore | CatalogTables, at=None,
                 quarantine: DataFrame | None = None, source: Callable[[], DataFrame] | None = None):
        self.spark = spark
        self.source = source or (lambda: bronze_rows(spark, tables_dir))
        self.store = store
        self.at = at if at is not None else datetime.now().replace(microsecond=0)
        self.quarantine = quarantine

    def bronze(self) -> str:
        rows = self.source()
        if self.quarantine is not None:
            # Batches that failed validation stay out of every layer.
            rows = rows.join(self.quarantine.select("export_id").distinct(), "export_id", "left_anti")
        return self.store.replace(rows, BRONZE_TABLE)

    def silver_path(self) -> str:
        """Where the stored silver table lives, for ``ordermill.silver.path``."""
        return self.store.path(SILVER_TABLE)

    def silver(self) -> str:
        return self.store.replace(clean(self.store.read(BRONZE_TABLE), at=self.at), SILVER_TABLE)

    def gold(self) -> str:
        return self.store.replace(daily_sales(self.store.read(SILVER_TABLE)), GOLD_TABLE)

    def run(self, start_from: str = "bronze") -> list[str]:
        if start_from not in LAYERS:
            raise ValueError(f"start_from must be one of {LAYERS}")
        done = []
        for layer in LAYERS[LAYERS.index(start_from):]:
            done.append(getattr(self, layer)())
        return done

    def table_of(self, layer: str) -> str:
        return {"bronze": BRONZE_TABLE, "silver": SILVER_TABLE, "gold": GOLD_TABLE}[layer]

    def shapes(self) -> DataFrame:
        """One row per layer: layer, table_name, row_count, column_count, column_names."""
        parts = []
        for layer in LAYERS:
            name = self.table_of(layer)
            parts.append(table_shape(self.store.read(name), name).withColumn("layer", F.lit(layer)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def medallion_refresh(spark: SparkSession, tables_dir: str, at=None, start_from: str = "bronze",
                      store_root: str | None = None) -> DataFrame:
    """Refresh bronze, silver and gold; one row per layer with its table and row count."""
    store = TableStore(spark, store_root or scratch_folder(spark, "medallion"))
    run = MedallionRun(spark, tables_dir, store, at)
    run.run(start_from)
    shapes = run.shapes()
    for r in shapes.collect():
        log.info("%s: %s rows in %s", r.layer, r.row_count, r.table_name)
    return shapes.select("layer", "table_name", "row_count")


def refresh_from_csv(spark: SparkSession, source: Callable[[], DataFrame], database: str, at=None,
                     start_from: str = "bronze") -> DataFrame:
    """Full refresh of the bronze, silver and gold tables of ``database`` from CSV files; returns stored gold.

    ``source`` gives the typed rows of the files (``typed_export_files`` or ``typed_csv_path``). Every
    layer is read back by name, so after a failure ``start_from`` goes on with the layer that failed.
    """
    run = MedallionRun(spark, None, CatalogTables(spark, database), at, source=source)
    run.run(start_from)
    for layer in LAYERS[LAYERS.index(start_from):]:
        report(run.store.read(run.table_of(layer)), run.table_of(layer))
    return run.store.read(GOLD_TABLE)


def csv_full_refresh(spark: SparkSession, tables_dir: str, database: str = "sales_files", at=None,
                     start_from: str = "bronze") -> DataFrame:
    """Gold of all raw export files, after replacing all three layer tables of ``database``.

    Names are matched as normalised: an ``Order Date`` header gives order_date, which isn't an order
    column, so the lines of that file have no order date and reach no gold row.
    """
    files = lambda: typed_export_files(spark, read_input(spark, tables_dir, "export_files"), ORDER_COLUMNS)
    return refresh_from_csv(spark, files, database, at, start_from)


def run_metrics_log(spark: SparkSession, tables_dir: str, at=None, store_root: str | None = None) -> DataFrame:
    """Append, per layer of one refresh, its row count, column count and names to
    a run history keyed by the run's audit time; returns the whole history.
    A run repeated with the same audit time replaces its own entry."""
    store = TableStore(spark, store_root or scratch_folder(spark, "medallion"))
    run = MedallionRun(spark, tables_dir, store, at)
    run.run()
    from ..functions.dates import ntz_literal
    entry = run.shapes().select(ntz_literal(run.at).alias("run_at"), "layer", "row_count",
                                "column_count", "column_names")
    run_key = f"{run.at:%Y-%m-%dT%H%M%S.%f}" if isinstance(run.at, datetime) else run.at.replace(":", "")
    store.replace_partitions(entry.withColumn("run", F.lit(f"at {run_key}")), "run_metrics", ["run"])
    return store.read("run_metrics").drop("run")


# --- partitioned and incremental gold ----------------------------------------------------

def with_order_month(gold: DataFrame) -> DataFrame:
    return gold.withColumn("order_month", F.trunc(F.to_date("orderdate"), "month"))


def gold_partitioned_by_month(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Gold stored partitioned by order month. The newest month is then recomputed
    and written with dynamic partition overwrite, which replaces that month alone;
    the whole table is read back."""
    store = TableStore(spark, store_root or scratch_folder(spark, "gold_by_month"))
    gold = with_order_month(daily_sales(silver_rows(spark, tables_dir)))
    store.replace(gold, GOLD_TABLE, partition_by=["order_month"])
    newest = store.read(GOLD_TABLE).agg(F.max("order_month")).first()[0]
    if newest is not None:
        fresh = with_order_month(daily_sales(silver_rows(spark, tables_dir).where(
            F.trunc(F.to_date("orderdate"), "month") == F.lit(newest))))
        store.replace_partitions(fresh, GOLD_TABLE, ["order_month"])
    return store.read(GOLD_TABLE).select(*GOLD_COLUMNS, "order_month")


def refresh_gold_days(silver: DataFrame, new_lines: DataFrame, store: TableStore, table: str = GOLD_TABLE) -> None:
    """Recompute gold for the order days present among ``new_lines`` from all of
    ``silver`` and replace just those days (gold is stored partitioned by day)."""
    touched = new_lines.select(F.to_date("orderdate").alias("order_day")).where(F.col("order_day").isNotNull()).distinct()
    part = silver.withColumn("order_day", F.to_date("orderdate")).join(touched, "order_day", "left_semi")
    fresh = daily_sales(part).withColumn("order_day", F.to_date("orderdate"))
    store.replace_partitions(fresh, table, ["order_day"])


def gold_incremental_refresh(spark: SparkSession, tables_dir: str, cutoff: str = "2025-07-01 00:00:00",
                             store_root: str | None = None) -> DataFrame:
    """Gold built from the lines exported before ``cutoff``, then refreshed for the
    order days the later lines touch, replacing only those days' rows.

    Column types are inferred once over all landed lines, as a fixed bronze
    schema would be, so old and new lines are typed alike.
    """
    store = TableStore(spark, store_root or scratch_folder(spark, "gold_incremental"))
    raw = read_input(spark, tables_dir, "order_rows")
    types = infer_types(raw)
    at = F.lit(cutoff).cast("timestamp_ntz")
    old = clean(apply_types(raw.where(F.col("exported_at") < at), types))
    store.replace(daily_sales(old).withColumn("order_day", F.to_date("orderdate")), GOLD_TABLE, ["order_day"])
    new_raw = raw.where(F.col("exported_at") >= at)
    new_parsed = coerce_dates(apply_types(new_raw, types))
    everything = clean(apply_types(raw, types))
    refresh_gold_days(everything, new_parsed, store)
    return store.read(GOLD_TABLE).select(*GOLD_COLUMNS)
