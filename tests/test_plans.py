"""Physical plans: exchanges, pruning, pushdown and no Python in the layer jobs."""
import os
import re

from ordermill.plans import layers
from ordermill.session import scratch_folder
from ordermill.sources.tables import TableStore


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def hash_exchanges(plan):
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_silver_and_gold_plans(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    silver = layers.silver_rows(spark, tables, at="2026-01-01 00:00:00")
    plan = plan_of(silver)
    assert hash_exchanges(plan) == 1
    assert "EvalPython" not in plan
    store = TableStore(spark, scratch_folder(spark, "plans"))
    store.replace(silver, layers.SILVER_TABLE)
    gold = layers.daily_sales(store.read(layers.SILVER_TABLE))
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert hash_exchanges(plan) == 1 and "EvalPython" not in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", gold._jdf.queryExecution().toString()).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["orderid", "orderdate", "orderstatus", "category", "quantity"])
    assert "IsNotNull(orderdate)" in plan and "IsNotNull(category)" in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    silver = layers.silver_rows(spark, tables, at="2026-01-01 00:00:00")
    a = layers.daily_sales(silver)
    b = layers.daily_sales(silver.repartition(13, "sku"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
