"""Column-level operators: header normalisation and selection by name or type."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def normalize_name(name: str) -> str:
    """Lower-case a header name and turn each ASCII space into '_'."""
    return name.lower().replace(" ", "_")


def normalize_name_expr(c):
    """The same rule as normalize_name, as a column expression."""
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def collisions(names) -> list[str]:
    counts = Counter(normalize_name(n) for n in names)
    return sorted(n for n, k in counts.items() if k > 1)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by normalize_name; names that collide raise."""
    clash = collisions(df.columns)
    if clash:
        raise ValueError(f"column names collide after normalising: {clash}")
    return df.toDF(*[normalize_name(n) for n in df.columns])


def names_containing(df: DataFrame, contains: str = "date") -> list[str]:
    return [n for n in df.columns if contains in n]


def select_by_name(df: DataFrame, contains: str = "date") -> DataFrame:
    """Columns whose name holds the text (case-sensitive), in schema order."""
    return df.select(*[F.col(quote(n)) for n in names_containing(df, contains)])


def names_of_type(df: DataFrame, dtype=T.StringType) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, dtype)]


def select_by_type(df: DataFrame, dtype=T.StringType) -> DataFrame:
    """Columns of the given Spark type, in schema order."""
    return df.select(*[F.col(quote(n)) for n in names_of_type(df, dtype)])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    missing = [k for k in mapping if k not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed(mapping)


def require_columns(df: DataFrame, names, what: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} needs columns {missing}, absent from {df.columns}")
