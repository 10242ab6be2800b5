import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermill.functions.dates import parse_timestamp
from ordermill.functions.numbers import parse_amount, round_half_even
from ordermill.functions.text import MISSING_TOKENS, null_tokens, strip


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strip_removes_unicode_whitespace_only(spark):
    df = one_col(spark, ["\tBooks ", "　Toys ", " ", "​X​", None])
    got = [r[0] for r in df.select(strip("v")).collect()]
    assert got == ["Books", "Toys", "", "​X​", None]


def test_missing_tokens_become_null(spark):
    df = one_col(spark, list(MISSING_TOKENS) + [" NA", "x"])
    got = [r[0] for r in df.select(null_tokens("v")).collect()]
    assert got == [None] * len(MISSING_TOKENS) + [" NA", "x"]


def test_parse_timestamp_iso_and_ordered_formats(spark):
    df = one_col(spark, ["2024-01-05", "2024-01-05 10:11:12", "2024-02-30", "01/05/2024", "3/7/2024",
                         "31/12/2024", "9999-12-31", "12345", " 2024-01-05", None])
    iso = [r[0] for r in df.select(parse_timestamp("v")).collect()]
    assert iso == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 11, 12)] + [None] * 8
    fmts = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy"]
    got = [r[0] for r in df.select(parse_timestamp("v", fmts)).collect()]
    assert got[3] == dt.datetime(2024, 1, 5)
    assert got[4] == dt.datetime(2024, 3, 7)
    assert got[5] is None and got[6] is None and got[7] is None and got[8] is None


def test_round_half_even_on_binary_value(spark):
    df = one_col(spark, [0.125, 1.225, 2.675, 7 / 3, None], "double")
    got = [r[0] for r in df.select(round_half_even("v")).collect()]
    assert got == [0.12, 1.23, 2.68, 2.33, None]


def test_parse_amount(spark):
    df = one_col(spark, ["12.5", "2,753.49", "-3", "1,00", "4.999", "abc", None])
    got = [None if r[0] is None else str(r[0]) for r in df.select(parse_amount("v")).collect()]
    assert got == ["12.50", "2753.49", "-3.00", None, None, None, None]


def test_columns_are_picked_by_type_and_renamed(spark):
    from pyspark.sql import types as T

    from ordermill.operators.columns import rename_columns, select_by_type
    df = spark.createDataFrame([("x", 1, "y", 2.0)], "`a.b` string, n long, `Order Date` string, d double")
    assert select_by_type(df).columns == ["a.b", "Order Date"] and select_by_type(df).first() == ("x", "y")
    assert select_by_type(df, T.LongType).columns == ["n"]
    renamed = rename_columns(df, {"a.b": "c", "d": "net amount"})
    assert renamed.columns == ["c", "n", "Order Date", "net amount"] and renamed.first() == ("x", 1, "y", 2.0)
    with pytest.raises(ValueError, match="missing columns: .*lost"):
        rename_columns(df, {"lost": "x"})
