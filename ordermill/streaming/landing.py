"""Landing raw export CSV files as they appear in a folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..plans.batches import ORDER_COLUMNS
from ..sources import export_csv
from .common import epoch_log_writer, run_until_done

log = logging.getLogger(__name__)


# What a stream of whole files tells of each; the text is never read through it.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def landed_lines(cells: DataFrame, columns=ORDER_COLUMNS) -> DataFrame:
    """Text order lines of export files read as cells, matched to each file's
    header by normalised name; values are kept as written."""
    records = export_csv.data_records(cells, export_csv.header_table(cells))
    return export_csv.named_columns(records, columns, null_missing=False).select(*columns, "export_id")


def land_export_stream(spark: SparkSession, watch_dir: str, sink_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 8, timeout_s: float | None = None) -> DataFrame:
    """Append the lines of the CSV files that appear under ``watch_dir/export_id=<id>/`` to the bronze log.

    The stream only tells which files are new; each micro-batch reads its files with as many text columns
    as their records have. The checkpoint records which files were read, so a restart reads only
    new ones; each micro-batch's lines are written under their batch id, so a replay overwrites
    rather than doubles them. Returns the landed lines.
    """
    def land(batch: DataFrame, epoch_id: int) -> None:
        # At most ``files_per_batch`` paths.
        paths = [r.path for r in batch.select("path").collect()]
        write(landed_lines(export_csv.read_cells(spark, paths, watch_dir)), epoch_id)

    write = epoch_log_writer(sink_dir)
    files = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", files_per_batch).load(watch_dir))
    q = (files.writeStream.foreachBatch(land)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_done(q, timeout_s)
    return spark.read.parquet(sink_dir).select(*ORDER_COLUMNS, "export_id")
