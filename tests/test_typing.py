from ordermill.operators.columns import normalize_headers
from ordermill.operators.typing import infer_types

import pytest


def test_inference_picks_narrowest_type(spark):
    df = spark.createDataFrame(
        [("1", "1", "True", "1", None, " 2"), ("NA", "2.5", "false", "x", None, "3"), ("-7", "1e3", "TRUE", "2", None, "4")],
        "a string, b string, c string, d string, e string, f string")
    assert infer_types(df) == {"a": "bigint", "b": "double", "c": "boolean", "d": "string", "e": "string", "f": "string"}


def test_integer_outside_64_bits_is_not_bigint(spark):
    df = spark.createDataFrame([("99999999999999999999",)], "a string")
    assert infer_types(df) == {"a": "double"}


def test_header_normalisation_and_collision(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Order Date` int, `Ship-City` int, `A.B` int")
    assert normalize_headers(df).columns == ["order_date", "ship-city", "a.b"]
    with pytest.raises(ValueError, match="collide"):
        normalize_headers(spark.createDataFrame([(1, 2)], "`A B` int, a_b int"))
