"""Current order status maintained from the status event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import micros_between, ntz_literal
from ..plans.statuses import STATE_COLUMNS, latest_per_order, valid_events
from .common import FILES_PER_BATCH, epoch_log_writer, run_until_done


def current_events(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """A stream of each order's latest valid event, sent again whenever news of the order arrives.

    It has no watermark: a later change counts however late it arrives.
    """
    events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false").option("recursiveFileLookup", "true").parquet(folder))
    return (valid_events(events).groupBy("orderid")
            .agg(F.max_by(F.struct(*STATE_COLUMNS), F.struct("changed_at", "update_id")).alias("w"))
            .select("w.*"))


def stream_order_state(spark: SparkSession, folder: str, schema: T.StructType, sink_dir: str, checkpoint_dir: str,
                       files_per_batch: int = FILES_PER_BATCH, timeout_s: float | None = None) -> DataFrame:
    """Keep each order's latest status from events that arrive out of order and twice.

    A streaming aggregation keeps, per orderid in the state store, the event with
    the greatest (changed_at, update_id); update mode emits only orders whose
    winner changed, and those rows go to an epoch log. The state table is the
    newest row per order in that log.
    """
    q = (current_events(spark, folder, schema, files_per_batch).writeStream.outputMode("update").foreachBatch(epoch_log_writer(sink_dir))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_done(q, timeout_s)
    return latest_per_order(spark.read.parquet(sink_dir).select(*STATE_COLUMNS))


def stream_overdue_shipments(spark: SparkSession, folder: str, schema: T.StructType, sink_dir: str, checkpoint_dir: str,
                             overdue_days: int = 14, files_per_batch: int = FILES_PER_BATCH, timeout_s: float | None = None) -> DataFrame:
    """Open alerts for orders shipped more than ``overdue_days`` ago without a later change.

    The clock is the greatest time of any change seen, so alerts open as other orders' events move it on.
    Each micro-batch logs the orders it brought news of, under its batch id: when they were shipped, or
    null if that is no longer their status, which withdraws an alert. A replayed batch replaces its own
    rows, and the state store keeps each order's latest event, so arrival order, repeated
    deliveries and restarts leave no trace.
    """
    def log_shipments(batch: DataFrame, epoch_id: int) -> None:
        shipped = F.when(F.lower("status") == "shipped", F.col("changed_at"))
        write(batch.select("orderid", shipped.alias("shipped_at"), "changed_at", "update_id"), epoch_id)

    write = epoch_log_writer(sink_dir)
    q = (current_events(spark, folder, schema, files_per_batch).writeStream.outputMode("update").foreachBatch(log_shipments)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_done(q, timeout_s)
    return open_alerts(spark.read.parquet(sink_dir), overdue_days)


def open_alerts(shipments: DataFrame, overdue_days: int = 14) -> DataFrame:
    """Orders whose newest row among ``shipments`` was shipped more than ``overdue_days`` before the newest change of all."""
    newest = shipments.agg(F.max("changed_at")).first()[0]
    clock = F.lit(None).cast("timestamp_ntz") if newest is None else ntz_literal(newest)
    current = shipments.groupBy("orderid").agg(F.max_by("shipped_at", F.struct("changed_at", "update_id")).alias("shipped_at"))
    waiting = micros_between("shipped_at", clock)
    day = 86_400_000_000
    return (current.where(waiting > overdue_days * day)
            .select("orderid", "shipped_at", F.floor(waiting / day).cast("int").alias("waiting_days")))
