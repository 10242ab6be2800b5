"""DuckDB statements stating what the streaming jobs' final tables hold once the
whole input has streamed through (the batch equivalent of each stream)."""

from __future__ import annotations

from pathlib import Path

from ..plans import duckdb_sql as batch_sql

_HERE = Path(__file__).parent


def standalone(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def over_silver(name: str) -> str:
    """``<name>.sql`` preceded by the silver rows of order_rows."""
    return f"WITH {(batch_sql._HERE / 'silver_rows.sql').read_text()}\nSELECT * FROM (\n{standalone(name)}\n) AS report"
