"""Expressions shared by the reports over silver rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.text import strip
from ..operators.metrics import VALID_STATUSES

# Status words the status mix reports count, in report order.
STATUS_WORDS = ("shipped", "delivered", "completed", "cancelled", "returned", "pending")


def order_day(c: str = "orderdate") -> Column:
    return F.to_date(F.col(c))


def month_of(c: str = "orderdate") -> Column:
    return F.trunc(F.to_date(F.col(c)), "month")


def units(c: str = "quantity") -> Column:
    """Sum of the column, nulls skipped, 0 for a group without values."""
    return F.coalesce(F.sum(F.col(c)), F.lit(0))


def net_units(quantity: str = "quantity", status: str = "orderstatus") -> Column:
    return F.coalesce(F.sum(F.when(F.col(status).isin(*VALID_STATUSES), F.col(quantity))), F.lit(0))


def status_word(c: str = "orderstatus") -> Column:
    """Status stripped and lower-cased, for case-insensitive comparison."""
    return F.lower(strip(F.col(c)))


def title_case(c: Column) -> Column:
    """First letter upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def is_nonempty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))
