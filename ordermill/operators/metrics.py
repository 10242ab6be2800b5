"""Gold-layer operators: status-gated amounts, grouped totals, ratios, rounding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import nan_to_null, ratio as ratio_expr, round_half_even
from .columns import quote

VALID_STATUSES = ("Shipped", "Delivered", "Completed")


def _amount(df: DataFrame, amount: str):
    c = F.col(quote(amount))
    if isinstance(df.schema[amount].dataType, (T.DoubleType, T.FloatType)):
        c = nan_to_null(c)
    return c


def net_amount(df: DataFrame, amount: str = "quantity", status: str = "orderstatus",
               valid=VALID_STATUSES, name: str = "net_amount") -> DataFrame:
    """The amount when the status is exactly one of ``valid``, else 0.

    Without a status column every row is valid and the net amount equals the amount.
    """
    a = _amount(df, amount)
    if status in df.columns:
        return df.withColumn(name, F.when(F.col(quote(status)).isin(*valid), a).otherwise(F.lit(0)))
    return df.withColumn(name, a)


def drop_null_keys(df: DataFrame, keys) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(quote(k)).isNotNull()
    return df.where(cond)


def zero_sum(c):
    """Sum that skips nulls and gives 0 for a group without values."""
    return F.coalesce(F.sum(c), F.lit(0))


def aggregate(df: DataFrame, keys, sums=(), counts=()) -> DataFrame:
    """Per key: zero-default sums (NaN counts as missing) and non-null counts,
    keys returned as columns; partial sums are combined before the shuffle."""
    aggs = [zero_sum(_amount(df, c)).alias(c) for c in sums]
    aggs += [F.count(F.col(quote(c))).alias(c) for c in counts]
    return df.groupBy(*[F.col(quote(k)) for k in keys]).agg(*aggs)


def with_ratio(df: DataFrame, numerator: str, denominator: str, name: str) -> DataFrame:
    """numerator / denominator as double, null for a zero denominator."""
    return df.withColumn(name, ratio_expr(F.col(quote(numerator)), F.col(quote(denominator))))


def round_metrics(df: DataFrame, columns, scale: int = 2) -> DataFrame:
    """Round double columns half to even on the binary value; integers unchanged."""
    out = df
    for c in columns:
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            out = out.withColumn(c, round_half_even(F.col(quote(c)), scale))
    return out


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, row_count, column_count, column_names."""
    names = F.array(*[F.lit(n) for n in df.columns]) if df.columns else F.array().cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        F.col("row_count").cast("bigint"),
        F.lit(len(df.columns)).alias("column_count"),
        names.alias("column_names"),
    )
