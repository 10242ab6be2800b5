"""Cleaning operators of the silver layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import ntz_literal, parse_timestamp
from ..functions.text import strip
from .columns import names_containing, names_of_type, quote


def coerce_dates(df: DataFrame, columns=None, formats=None, contains: str = "date") -> DataFrame:
    """Parse text columns to timestamp_ntz; unparseable or out-of-range text is null.

    By default every text column whose name holds ``contains`` is parsed;
    numeric columns are left alone so that 20240101 never lands in 1970.
    """
    if columns is None:
        text = set(names_of_type(df, T.StringType))
        columns = [n for n in names_containing(df, contains) if n in text]
    columns = set(columns)
    return df.select(*[
        parse_timestamp(F.col(quote(n)), formats).alias(n) if n in columns else F.col(quote(n))
        for n in df.columns
    ])


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column, nulls equal to nulls."""
    return df.dropDuplicates()


def audit_timestamp(df: DataFrame, name: str = "extraction_at", at: datetime | str | None = None) -> DataFrame:
    """Stamp every row with one processing time, replacing a column of that name.

    Without ``at`` the query's local time is used, constant within one query.
    """
    value = ntz_literal(at) if at is not None else F.localtimestamp()
    return df.withColumn(name, value)


def strip_strings(df: DataFrame, columns=None) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from text columns."""
    columns = set(columns if columns is not None else names_of_type(df, T.StringType))
    return df.select(*[
        strip(F.col(quote(n))).alias(n) if n in columns else F.col(quote(n)) for n in df.columns
    ])
