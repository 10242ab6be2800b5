"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast to every task.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it holds at most ``max_rows`` rows.

    Counting a Parquet table reads only file footers; a larger side is left to a
    shuffle join (adaptive execution may still broadcast it when it turns out small).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
