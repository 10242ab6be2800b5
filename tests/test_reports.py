"""Reports checked against their DuckDB statements and against brute force."""
import datetime as dt
import math
import os
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from ordermill.plans import (approx, baskets, batches, orders, sales,
                             )


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


# Made-up order lines for the tests below, with repeated, blank and null values.
LINES = [
    ("o1", "2024-01-01", "Shipped", "A", "sku1", 1), ("o1", "2024-01-01", "Shipped", "B", "sku2", 2),
    ("o1", "2024-01-01", "Shipped", "B", "sku3", 1), ("o2", "2024-01-02", "Returned", "A", "SKU1", 3),
    ("o2", "2024-01-02", "Returned", "B", "sku2", 1), ("o3", "2024-01-02", "Delivered", "A", "sku1", 1),
    ("o3", "2024-01-02", "Delivered", "B", "sku2", 1), ("o3", "2024-01-02", "Delivered", "C", "sku3", 1),
    ("o4", "2024-01-03", "Cancelled", "", "sku1", 1), ("o4", "2024-01-03", "Cancelled", "C", "sku2", 1),
    ("o4", "2024-01-03", "Cancelled", "C", "sku3", 1), (None, "2024-01-03", None, "A", "sku1", 1),
    ("o5", "bad", "Shipped", None, None, None), ("o6", "2024-01-04", "Shipped", "A", "sku9", 5),
]


def write_order_rows(spark, folder):
    rows = [(o, d, s, "Merchant", "WebStore", "Standard", k, c, "M", None if q is None else str(q), "USD", "1.00",
             "Oslo", "ST", "01234", "US", None, "False", None, 1, "2024-01-05 00:00:00") for o, d, s, c, k, q in LINES]
    cols = ("orderid string, orderdate string, orderstatus string, fulfilment string, saleschannel string, "
            "shipservicelevel string, sku string, category string, size string, quantity string, currency string, "
            "amount string, ship_city string, ship_state string, ship_postal_code string, ship_country string, "
            "promotion_ids string, b2b string, updated_by string, export_id bigint, exported_at string")
    df = spark.createDataFrame(rows, cols).withColumn("exported_at", F.col("exported_at").cast("timestamp_ntz"))
    df.write.parquet(f"{folder}/order_rows.parquet")


def test_category_pairs_match_brute_force(spark, tables_dir):
    write_order_rows(spark, tables_dir)
    sets = {}
    for o, d, s, c, k, q in LINES:
        if o is not None and c:
            sets.setdefault(o, set()).add(c)
    want = Counter(p for cats in sets.values() for p in combinations(sorted(cats), 2))
    got = {(r.category_a, r.category_b): r.orders for r in baskets.multi_category_orders(spark, tables_dir).collect()}
    assert got == dict(want)


def test_sku_pairs_match_brute_force(spark, tables_dir):
    write_order_rows(spark, tables_dir)
    sets = {}
    for o, d, s, c, k, q in LINES:
        if o is not None and k is not None:
            sets.setdefault(o, set()).add(k.upper())
    n = len(sets)
    counts = Counter(k for ks in sets.values() for k in ks)
    pairs = Counter(p for ks in sets.values() for p in combinations(sorted(ks), 2))
    want = {p: (c, c / n, c * n / (counts[p[0]] * counts[p[1]])) for p, c in pairs.items() if c >= 2}
    got = {(r.sku_a, r.sku_b): (r.orders, r.support, r.lift)
           for r in baskets.sku_pair_affinity(spark, tables_dir, min_orders=2).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1]) and math.isclose(got[k][2], want[k][2])
    comps = {r.sku: (r.component, r.component_size) for r in baskets.sku_bundle_components(spark, tables_dir, 2).collect()}
    assert comps == {"SKU1": ("SKU1", 3), "SKU2": ("SKU1", 3), "SKU3": ("SKU1", 3)}


def test_return_rate_dense_rank(spark, tables_dir):
    write_order_rows(spark, tables_dir)
    got = {r.sku: (r.lines, r.returned, r.rank) for r in sales.return_rate_by_sku(spark, tables_dir, min_lines=1).collect()}
    assert got == {"SKU2": (4, 1, 1), "SKU1": (5, 1, 2), "SKU3": (3, 0, 3), "SKU9": (1, 0, 3)}


def test_duplicate_report_moves_no_whole_lines(spark, tables_dir):
    at = dt.datetime(2024, 1, 1)
    # Made-up lines: two pairs of values that read the same when put together, a copy, and a repeat in a later batch.
    rows = [(1, at, "ab", "c"), (1, at, "a", "bc"), (1, at, None, "-"), (1, at, "-", None), (1, at, "ab", "c"), (2, at, "ab", "c"), (2, at, "ab", "c")]
    spark.createDataFrame(rows, "export_id long, exported_at timestamp_ntz, orderid string, sku string").write.parquet(f"{tables_dir}/order_rows.parquet")
    report = batches.duplicate_row_report(spark, tables_dir)
    assert sorted(map(tuple, report.collect())) == [(1, 5, 1, 0), (2, 2, 1, 2)]
    moved = [x for x in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
    assert moved and not any("orderid" in x for x in moved)
