"""Type inference for text columns.

One aggregate over all columns decides, per text column, the narrowest of
bigint, double, boolean and string that holds every non-null value; one
projection then casts. The aggregate is map-side combined, so only one small
row per partition crosses the network, and only the decided types reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import null_tokens
from .columns import names_of_type, quote

LONG_TEXT = r"^[+-]?[0-9]+\z"
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TYPE_NAMES = ("bigint", "double", "boolean", "string")


def _not_long(v):
    return v.isNotNull() & (~v.rlike(LONG_TEXT) | v.try_cast("bigint").isNull())


def _not_double(v):
    return v.isNotNull() & (~v.rlike(DOUBLE_TEXT) | v.try_cast("double").isNull())


def _not_boolean(v):
    return v.isNotNull() & ~F.lower(v).isin("true", "false")


def type_report(df: DataFrame, columns=None) -> DataFrame:
    """One row per text column: column_name, inferred_type, non_null.

    Columns are unpivoted to (name, value) pairs so that one small set of tests
    runs per value, and counted per name with map-side partial aggregation.
    """
    columns = list(columns) if columns is not None else names_of_type(df, T.StringType)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, inferred_type string, non_null bigint")
    pairs = df.select(*[F.col(quote(c)) for c in columns]).unpivot(
        [], [quote(c) for c in columns], "column_name", "raw")
    v = null_tokens(F.col("raw"))
    stats = pairs.groupBy("column_name").agg(
        F.count(v).alias("n"), F.count_if(_not_long(v)).alias("l"),
        F.count_if(_not_double(v)).alias("d"), F.count_if(_not_boolean(v)).alias("b"))
    n, l, d, b = (F.col(x) for x in "nldb")
    kind = (F.when(n == 0, "string").when(l == 0, "bigint").when(d == 0, "double")
            .when(b == 0, "boolean").otherwise("string"))
    present = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return (present.join(stats, "column_name", "left")
            .select("column_name", F.coalesce(kind, F.lit("string")).alias("inferred_type"),
                    F.coalesce(n, F.lit(0)).cast("bigint").alias("non_null"), "_pos")
            .orderBy("_pos").drop("_pos"))


def infer_types(df: DataFrame, columns=None) -> dict[str, str]:
    """Column name -> inferred type name for the text columns."""
    return {r.column_name: r.inferred_type for r in type_report(df, columns).collect()}


def cast_text(name: str, kind: str):
    v = null_tokens(F.col(quote(name)))
    if kind == "bigint":
        return v.try_cast("bigint")
    if kind == "double":
        return v.try_cast("double")
    if kind == "boolean":
        return F.when(v.isNotNull(), F.lower(v) == F.lit("true"))
    return v


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Null the missing tokens of the named text columns and cast each to its type."""
    return df.select(*[
        cast_text(f.name, types[f.name]).alias(f.name) if f.name in types else F.col(quote(f.name))
        for f in df.schema.fields
    ])


def type_columns(df: DataFrame, schema: dict[str, str] | None = None) -> DataFrame:
    """Type every text column, inferring the types unless they are given."""
    types = schema if schema is not None else infer_types(df)
    return apply_types(df, types)
