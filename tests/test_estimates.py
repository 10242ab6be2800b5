"""Approximate, sampled and learned outputs checked against exact answers."""
import math
import os

import pytest
from pyspark.sql import functions as F

from ordermill.functions.numbers import parse_amount
from ordermill.plans import approx, layers, sales, timeseries


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_within_error(spark, tables):
    exact = {(r.order_day, r.category): r.distinct_orders for r in sales.distinct_orders_daily(spark, tables).collect()}
    est = {(r.order_day, r.category): r.approx_orders for r in approx.approx_distinct_orders_daily(spark, tables).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[k] - exact[k]) <= 0.15 * exact[k] + 1 for k in exact)


def test_approx_quantiles_within_rank_error(spark, tables):
    s = layers.silver_rows(spark, tables).withColumn("a", parse_amount("amount").cast("double"))
    s = s.where(F.col("category").isNotNull() & F.col("currency").isNotNull() & F.col("a").isNotNull())
    groups = {}
    for r in s.select("category", "currency", "a").collect():
        groups.setdefault((r.category, r.currency), []).append(r.a)
    out = {(r.category, r.currency): r for r in approx.approx_amount_quantiles(spark, tables).collect()}
    assert out.keys() == groups.keys()
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert out[k].lines == n
        for q, got in ((0.5, out[k].p50), (0.9, out[k].p90), (0.99, out[k].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_stratified_sample_sizes_and_membership(spark, tables):
    silver = layers.silver_rows(spark, tables).where(F.col("category").isNotNull())
    sizes = {r.category: r["count"] for r in silver.groupBy("category").count().collect()}
    cols = ["export_id", "orderid", "sku", "category", "quantity", "orderstatus"]
    sample = approx.stratified_sample(spark, tables).select(*cols)
    got = {r.category: r["count"] for r in sample.groupBy("category").count().collect()}
    for c, n in sizes.items():
        k = max(min(n, 5), round(0.01 * n))
        assert abs(got.get(c, 0) - k) <= 0.1 * k + 2
    assert sample.exceptAll(silver.select(*cols)).count() == 0
    again = approx.stratified_sample(spark, tables).select(*cols)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, tables):
    result = timeseries.forecast_backtest(spark, tables)
    assert result["model_mae"] <= result["baseline_mae"]
