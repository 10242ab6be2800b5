"""Numeric expressions: binary half-even rounding, safe ratios, money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

AMOUNT_TYPE = "decimal(18,2)"
_PLAIN_AMOUNT = r"^[+-]?[0-9]+(\.[0-9]{0,2})?$"
_GROUPED_AMOUNT = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]{0,2})?$"


def round_half_even(c: str | Column, scale: int = 2) -> Column:
    """Scale the double by 10**scale, round to the nearest integer with ties to
    even, scale back. Works on the binary value, so 1.225 gives 1.23."""
    factor = float(10 ** scale)
    return F.rint(col_of(c).cast("double") * F.lit(factor)) / F.lit(factor)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def parse_amount(c: str | Column) -> Column:
    """Money text as decimal(18,2): optional sign, digits, up to two decimals;
    ',' thousands separators are accepted and removed; anything else is null."""
    c = col_of(c)
    plain = F.when(c.rlike(_PLAIN_AMOUNT), c)
    grouped = F.when(c.rlike(_GROUPED_AMOUNT), F.regexp_replace(c, ",", ""))
    return F.coalesce(plain, grouped).try_cast(AMOUNT_TYPE)


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)
