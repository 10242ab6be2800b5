"""Order-level tables, product classes and the validated refresh, on rows that the tests make up."""
import datetime as dt
import os
import uuid
from collections import Counter
from decimal import Decimal

import pytest

from ordermill.operators.ranking import sum_before
from ordermill.plans import orders, validated
from ordermill.plans.batches import ORDER_COLUMNS
from ordermill.sources.tables import read_input

DAY = dt.datetime(2024, 1, 1)
EVENT = "update_id long, orderid string, new_status string, changed_at timestamp_ntz, received_at timestamp_ntz, source string, note string"


def order_rows(spark, lines):
    """Order rows from dicts of text values; columns that a line doesn't name are null."""
    columns = ", ".join(f"{c} string" for c in ORDER_COLUMNS) + ", export_id long, exported_at timestamp_ntz"
    return spark.createDataFrame([tuple(line.get(c) for c in (*ORDER_COLUMNS, "export_id", "exported_at")) for line in lines], columns)


def test_summary_takes_the_latest_export_only(spark):
    base = {"orderid": "o1", "quantity": 2, "sku": "a", "currency": "USD", "amount": "1,000.10", "export_id": 1, "exported_at": DAY, "orderdate": DAY}
    lines = [base, base | {"sku": "b"}, base | {"export_id": 2}, base | {"export_id": 2, "sku": "A", "amount": "0.05", "orderdate": None},
             base | {"export_id": 2, "sku": None, "currency": "EUR", "amount": "7", "quantity": None}, base | {"export_id": 2, "currency": None},
             base | {"export_id": 2, "currency": "GBP", "amount": "x"}, base | {"orderid": ""}, base | {"orderid": None},
             {"orderid": "o2", "export_id": 3, "exported_at": DAY}]
    columns = "orderid string, quantity long, sku string, currency string, amount string, export_id long, exported_at timestamp_ntz, orderdate timestamp_ntz"
    silver = spark.createDataFrame([tuple(x.get(c.split()[0]) for c in columns.split(", ")) for x in lines], columns)
    found = {r.orderid: tuple(r)[1:] for r in orders.summarize_orders(silver).collect()}
    assert found == {
        "o1": (2, DAY, DAY, 5, 1, 8, ["EUR", "USD"], [Decimal("7.00"), Decimal("1000.15")]),
        "o2": (3, DAY, None, 1, 0, 0, [], [])}


def test_orders_never_exported(spark, tables_dir):
    order_rows(spark, [{"orderid": "landed", "export_id": 1}, {"orderid": "spaced ", "export_id": 1}]).write.parquet(f"{tables_dir}/order_rows.parquet")
    events = [(1, "landed", "Shipped", DAY, DAY, "", None), (2, "waiting", "Shipped", DAY, DAY, "", None), (3, "waiting", " Returned ", DAY, DAY, "", None),
              (3, "waiting", " Returned ", DAY, DAY, "", None), (4, "lost", "Shipped", DAY, DAY, "", None), (5, "lost", "Pending", DAY - dt.timedelta(1), DAY, "", None),
              (6, "spaced", "Shipped", DAY, DAY, "", None), (7, "ignored", " ", DAY, DAY, "", None), (8, None, "Shipped", DAY, DAY, "", None)]
    spark.createDataFrame(events, EVENT).write.parquet(f"{tables_dir}/status_updates.parquet")
    # "lost" is in another field, or a header, only.
    bodies = [(1, "a", 'SKU,Order ID\r\nlost,"waiting"\r\n'), (2, "b", "OrderID,lost\nother,lost\n")]
    spark.createDataFrame(bodies, "export_id long, file_name string, body string").write.parquet(f"{tables_dir}/export_files.parquet")
    found = {r.orderid: (r.status, r.events, r.first_changed_at, r.last_changed_at, r.in_pending_file) for r in orders.orders_never_exported(spark, tables_dir).collect()}
    assert found == {"waiting": ("Returned", 2, DAY, DAY, True), "lost": ("Shipped", 2, DAY - dt.timedelta(1), DAY, False),
                     "spaced": ("Shipped", 1, DAY, DAY, False)}


def test_orders_never_exported_reads_each_table_once(spark, tables_dir):
    lines = [{"orderid": x, "export_id": 1} for x in ("landed", "landed", None, None, "", "unknown")]
    order_rows(spark, lines).write.parquet(f"{tables_dir}/order_rows.parquet")
    events = [(i, x, "Shipped", DAY, DAY, "", None) for i, x in enumerate(("landed", "", "lost", "lost", None))]
    spark.createDataFrame(events, EVENT).write.parquet(f"{tables_dir}/status_updates.parquet")
    spark.createDataFrame([], "export_id long, file_name string, body string").write.parquet(f"{tables_dir}/export_files.parquet")
    found = orders.orders_never_exported(spark, tables_dir)
    assert [(r.orderid, r.events, r.in_pending_file) for r in found.collect()] == [("lost", 2, False)]
    # Status events and order lines; the files come as CSV.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("] parquet") == 2


def test_sum_before(spark):
    values = [(i * 7 % 101, i) for i in range(100)]
    for descending in (True, False):
        got = sum_before(spark.createDataFrame(values, "v int, w long"), "v", "w", "before", descending, ranges=5).collect()
        assert all(r.before == sum(w for v, w in values if (v > r.v if descending else v < r.v)) for r in got) and len(got) == 100
    assert sum_before(spark.createDataFrame([], "v int, w long"), "v", "w", "before").count() == 0


@pytest.fixture()
def database(spark):
    name = f"made_up_{uuid.uuid4().hex[:8]}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_validated_refresh_keeps_or_quarantines_every_line(spark, tables_dir, database):
    good = {"orderid": "o", "orderdate": "2024-01-01", "category": "Toys", "quantity": "2", "orderstatus": "Shipped", "exported_at": DAY}
    lines = [good | {"export_id": 1}, good | {"export_id": 1}, good | {"export_id": 1, "category": " ", "quantity": "-1"}, good | {"export_id": 2},
             good | {"export_id": 3}, good | {"export_id": 4, "orderdate": "NA"}, good | {"export_id": 5}, good | {"export_id": 6}, good | {"export_id": 7}]
    order_rows(spark, lines).write.parquet(f"{tables_dir}/order_rows.parquet")
    batches = [(1, "a.csv", 3, True), (2, "a.csv", 1, True), (3, "b.csv", 2, True), (4, "b.csv", 1, True), (5, "c.csv", None, True), (6, "c.csv", 1, False),
               (8, "d.csv", 1, True)]  # 7 isn't listed, 8 has no lines
    spark.createDataFrame([(i, f, DAY, n, landed) for i, f, n, landed in batches], "export_id long, file_name string, exported_at timestamp_ntz, "
                          "declared_rows long, landed boolean").write.parquet(f"{tables_dir}/export_batches.parquet")
    gold = validated.validated_gold_refresh(spark, tables_dir, database).collect()
    assert [tuple(r)[1:] for r in gold] == [("Toys", 2, 2, 1, 2.0)]
    failed = {r.export_id: r.failed_check for r in spark.table(f"{database}.quarantined_batches").collect()}
    assert failed == {2: "redelivery", 3: "batch", 5: "batch", 6: "batch", 7: "batch", 8: "batch"}
    held = [(r.export_id, r.failed_check, r.reasons) for r in spark.table(f"{database}.quarantined_lines").collect()]
    assert sorted(held) == [(1, "line", ["no_category", "negative_quantity"]), (2, "redelivery", []), (3, "batch", []), (4, "line", ["bad_date"]),
                            (5, "batch", []), (6, "batch", []), (7, "batch", [])]


def test_validated_refresh_of_stored_tables_adds_up(spark, data_dir, database):
    tables = os.path.join(data_dir, "sf0.001")
    gold = validated.validated_gold_refresh(spark, tables, database)
    assert gold.where("category = '' OR gross_revenue < 0 OR average_ticket IS NULL").count() == 0
    held = Counter({r.export_id: r["count"] for r in spark.table(f"{database}.quarantined_lines").groupBy("export_id").count().collect()})
    silver = spark.table(f"{database}.silver_sales_clean")
    lines = read_input(spark, tables, "order_rows")
    assert held and silver.count() <= lines.count() - held.total()
    # Silver lost only exact copies.
    kept = lines.join(spark.table(f"{database}.quarantined_lines").select("export_id").distinct(), "export_id", "left_anti")
    assert silver.join(kept.select("export_id").distinct(), "export_id", "left_semi").count() == kept.distinct().count()
