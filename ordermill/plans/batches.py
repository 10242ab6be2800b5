"""Export batch bookkeeping: raw file reading, validation, redeliveries,
freshness, lateness and incremental bronze loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.columns import quote
from ..operators.joins import broadcast_if_small
from ..session import scratch_folder
from ..sources import export_csv
from ..sources.tables import TableStore, read_input
from .common import month_of
from ..functions.dates import micros_between, parse_timestamp

# The text columns of an order export, in export order, after header normalisation.
ORDER_COLUMNS = (
    "orderid", "orderdate", "orderstatus", "fulfilment", "saleschannel", "shipservicelevel", "sku",
    "category", "size", "quantity", "currency", "amount", "ship_city", "ship_state",
    "ship_postal_code", "ship_country", "promotion_ids", "b2b", "updated_by",
)


def _landed_files(spark: SparkSession, tables_dir: str, label: str):
    files = read_input(spark, tables_dir, "export_files")
    store = TableStore(spark, scratch_folder(spark, label))
    landing = export_csv.land_export_bodies(files, store.path("landing_export_files"))
    cells = export_csv.read_cells(spark, landing)
    heads = export_csv.header_table(cells)
    return files, store, cells, heads


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw export file read as CSV into long text rows: export_id, line_no,
    column_name (the raw header name), value (missing tokens null)."""
    files, _, cells, heads = _landed_files(spark, tables_dir, "csv_scan")
    records = export_csv.data_records(cells, heads, n_files=files.count())
    return export_csv.long_form(records)


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header names beside their normalised form, flagging collisions."""
    _, _, _, heads = _landed_files(spark, tables_dir, "headers")
    names = export_csv.header_names(heads)
    per_name = Window.partitionBy("export_id", "normalized_name")
    return names.select("export_id", F.col("position").cast("int"), "raw_name", "normalized_name",
                        (F.count(F.lit(1)).over(per_name) > 1).alias("collides"))


def header_drift_report(spark: SparkSession, tables_dir: str, expected=ORDER_COLUMNS) -> DataFrame:
    """Per raw file: expected columns missing, unexpected ones, and whether the
    expected ones present are out of order."""
    files, _, _, heads = _landed_files(spark, tables_dir, "drift")
    names = export_csv.named_header(F.col("header"))
    exp = F.array(*[F.lit(n) for n in expected])
    present = F.array_distinct(F.filter(names, lambda n: F.array_contains(exp, n)))
    in_order = F.filter(exp, lambda n: F.array_contains(names, n))
    h = heads.select("export_id",
                     F.filter(exp, lambda n: ~F.array_contains(names, n)).alias("missing"),
                     F.filter(names, lambda n: ~F.array_contains(exp, n)).alias("extra"),
                     (present != in_order).alias("reordered"))
    h = h.withColumn("ok", (F.size("missing") == 0) & (F.size("extra") == 0) & ~F.col("reordered"))
    return files.select("export_id", "file_name").join(h, "export_id", "left").select(
        "export_id", "file_name", "missing", "extra", "reordered", "ok")


def file_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """export_id and number of non-blank data lines of each raw file (header excluded)."""
    store = TableStore(spark, scratch_folder(spark, "file_lines"))
    landing = export_csv.land_export_bodies(files, store.path("landing_export_files"))
    cells = export_csv.read_cells(spark, landing)
    return cells.groupBy("export_id").agg((F.count(F.lit(1)) - 1).alias("file_rows"))


def bronze_batch_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's actual line count against its declaration; failing batches are
    stored as a quarantine table that downstream layers leave out."""
    batches = read_input(spark, tables_dir, "export_batches")
    rows = read_input(spark, tables_dir, "order_rows")
    landed_counts = rows.groupBy("export_id").agg(F.count(F.lit(1)).alias("row_lines"))
    file_counts = file_lines(spark, read_input(spark, tables_dir, "export_files"))
    j = batches.join(landed_counts, "export_id", "left").join(file_counts, "export_id", "left")
    actual = F.when(F.col("landed"), F.coalesce("row_lines", F.lit(0))).otherwise(F.col("file_rows"))
    j = j.withColumn("actual_rows", actual.cast("bigint"))
    status = (F.when(F.col("actual_rows").isNull(), "missing").when(F.col("declared_rows").isNull(), "undeclared")
              .when(F.col("declared_rows") == F.col("actual_rows"), "ok").otherwise("count_mismatch"))
    out = j.select("export_id", "file_name", "declared_rows", "actual_rows",
                   (F.col("actual_rows") - F.col("declared_rows")).alias("difference"), status.alias("status"))
    store = TableStore(spark, scratch_folder(spark, "batch_validation"))
    store.replace(out, "batch_validation")
    report = store.read("batch_validation")
    store.replace(report.where(F.col("status") != "ok"), "quarantined_batches")
    return report


def without_quarantined(rows: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Order rows of batches that passed validation."""
    return rows.join(quarantine.select("export_id"), "export_id", "left_anti")


def redelivered_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches repeating an earlier delivery of the same file name, with the
    original batch and the whole hours between the two."""
    b = read_input(spark, tables_dir, "export_batches")
    w = Window.partitionBy("file_name")
    first = F.min_by(F.struct("exported_at", "export_id"), F.struct("exported_at", "export_id")).over(w)
    b = b.withColumn("_orig", first)
    b = b.where(F.col("export_id") != F.col("_orig.export_id"))
    hours = F.floor(micros_between(F.col("_orig.exported_at"), F.col("exported_at")) / F.lit(3_600_000_000)).cast("bigint")
    return b.select("export_id", "file_name", "exported_at", F.col("_orig.export_id").alias("original_export_id"),
                    hours.alias("hours_after_original"))


def pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered batches not landed (or landed without lines), and whether the raw file is at hand."""
    b = read_input(spark, tables_dir, "export_batches")
    lines = read_input(spark, tables_dir, "order_rows").select("export_id").distinct()
    files = read_input(spark, tables_dir, "export_files").select("export_id").withColumn("_file", F.lit(True))
    j = (b.join(lines.withColumn("_lines", F.lit(True)), "export_id", "left").join(files, "export_id", "left"))
    return (j.where(~F.col("landed") | F.col("_lines").isNull())
            .select("export_id", "file_name", "exported_at", F.coalesce("_file", F.lit(False)).alias("has_file"),
                    F.col("landed").alias("flagged_landed")))


def _parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_rows with the order date parsed as silver parses it (repeats kept)."""
    rows = read_input(spark, tables_dir, "order_rows")
    from ..functions.text import null_tokens
    return rows.withColumn("orderdate", parse_timestamp(null_tokens("orderdate")))


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: newest export, newest landed export, newest readable order date, pending batches."""
    b = read_input(spark, tables_dir, "export_batches")
    per_feed = b.groupBy("feed").agg(
        F.max("exported_at").alias("last_export_at"),
        F.max(F.when(F.col("landed"), F.col("exported_at"))).alias("last_landed_at"),
        F.count_if(~F.col("landed")).alias("pending_batches"))
    newest = (_parsed_lines(spark, tables_dir).groupBy("export_id").agg(F.max("orderdate").alias("_latest"))
              .join(broadcast_if_small(b.select("export_id", "feed")), "export_id")
              .groupBy("feed").agg(F.max("_latest").alias("latest_order_date")))
    return per_feed.join(newest, "feed", "left").select(
        "feed", "last_export_at", "last_landed_at", "latest_order_date", "pending_batches")


def late_row_report(spark: SparkSession, tables_dir: str, late_days: int = 7) -> DataFrame:
    """Per export month and feed: lines, unreadable dates, late and future-dated lines."""
    b = read_input(spark, tables_dir, "export_batches").select("export_id", "feed")
    lines = _parsed_lines(spark, tables_dir)
    # Lines are counted per (batch, order day) before meeting the batch table.
    per = lines.groupBy("export_id", "exported_at", F.to_date("orderdate").alias("_day")).agg(F.count(F.lit(1)).alias("n"))
    per = per.join(broadcast_if_small(b), "export_id", "left")
    lag = F.datediff(F.to_date("exported_at"), F.col("_day"))
    per = per.withColumn("_lag", lag).withColumn("export_month", month_of("exported_at"))
    n = F.col("n")
    return per.groupBy("export_month", "feed").agg(
        F.sum(n).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_day").isNull(), n)), F.lit(0)).alias("unparsed"),
        F.coalesce(F.sum(F.when(F.col("_lag") > late_days, n)), F.lit(0)).alias("late"),
        F.coalesce(F.sum(F.when(F.col("_lag") < 0, n)), F.lit(0)).alias("future"),
        F.max("_lag").alias("max_lag_days"))


def future_dated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose parsed order date is later than the export that delivered them."""
    lines = _parsed_lines(spark, tables_dir).where(F.col("orderdate") > F.col("exported_at"))
    ahead = F.floor(micros_between("exported_at", "orderdate") / F.lit(86_400_000_000)).cast("int")
    return lines.select("export_id", "orderid", "orderdate", "exported_at", ahead.alias("days_ahead"))


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: lines, exact in-batch copies, and lines whose content (all columns
    but the batch ones) already came in an earlier batch."""
    rows = read_input(spark, tables_dir, "order_rows")
    # A digest stands for a line's content, so whole lines are neither moved nor held. Lengths keep neighbouring values apart.
    texts = [F.col(quote(c)).cast("string") for c in rows.columns if c not in ("export_id", "exported_at")]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    lines = rows.select("export_id", "exported_at", F.unhex(F.sha2(F.concat(*parts), 256)).alias("_content"))
    # Lines of equal content, oldest batch first, are told apart one after the other; no table of them is built.
    in_turn = Window.partitionBy("_content").orderBy("exported_at", "export_id")
    before = F.lag(F.struct("exported_at", "export_id")).over(in_turn)
    lines = lines.select("export_id", (before == F.struct("exported_at", "export_id")).alias("_copy"), (F.rank().over(in_turn) > 1).alias("_repeat"))
    return lines.groupBy("export_id").agg(F.count(F.lit(1)).alias("lines"), F.count_if("_copy").alias("exact_copies"),
                                          F.count_if("_repeat").alias("cross_batch_lines"))


def parse_export_files_as_text(spark: SparkSession, files: DataFrame, store: TableStore,
                               columns=ORDER_COLUMNS) -> DataFrame:
    """Lines of raw export files as text in the order-row columns (missing tokens
    kept as written, unknown columns dropped, absent ones null)."""
    landing = export_csv.land_export_bodies(files, store.path("landing_export_files"))
    cells = export_csv.read_cells(spark, landing)
    heads = export_csv.header_table(cells)
    records = export_csv.data_records(cells, heads, n_files=files.count())
    return export_csv.named_columns(records, columns, null_missing=False)


def append_new_batches(source: DataFrame, store: TableStore, table: str = "bronze",
                       ledger: str = "loaded_batches") -> DataFrame:
    """Append to ``table`` every batch of ``source`` whose export_id the ledger does
    not hold, then record those ids in the ledger; returns the ids appended.

    The table is partitioned by export_id and new batches are written with
    dynamic partition overwrite, so a batch left half-written by a crash (data
    written, ledger not) is replaced whole on the next run, never doubled. The
    ledger row is written only after its batch's data.
    """
    new = source
    if store.exists(ledger):
        new = source.join(store.read(ledger).select("export_id"), "export_id", "left_anti")
    ids = new.select("export_id", "exported_at").distinct().checkpoint()
    store.replace_partitions(new.join(ids.select("export_id"), "export_id", "left_semi"), table, ["export_id"])
    store.append(ids, ledger)
    return ids


def bronze_incremental_append(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Text bronze loaded batch by batch from landed rows and raw files, each batch
    exactly once across stops and restarts; returns the bronze table."""
    store = TableStore(spark, store_root or scratch_folder(spark, "incremental"))
    rows = read_input(spark, tables_dir, "order_rows")
    batches = read_input(spark, tables_dir, "export_batches").select("export_id", "exported_at")
    from_files = parse_export_files_as_text(spark, read_input(spark, tables_dir, "export_files"), store)
    from_files = from_files.join(broadcast_if_small(batches), "export_id", "left")
    cols = [*ORDER_COLUMNS, "export_id", "exported_at"]
    source = rows.select(*cols).unionByName(from_files.select(*cols))
    store.replace(source, "staged_lines")
    append_new_batches(store.read("staged_lines"), store)
    return store.read("bronze").select(*cols)
