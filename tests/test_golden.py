"""A 16-line dirty export pushed through bronze, silver and gold."""
import datetime as dt

from pyspark.sql import functions as F

from ordermill.plans.layers import BRONZE_TABLE, clean, daily_sales, ingest_export_files
from ordermill.session import scratch_folder
from ordermill.sources.tables import TableStore

GOLDEN_CSV = (
    "OrderID,OrderDate,Category,Quantity,OrderStatus,Ship City\n"
    "A1,2024-01-01,Books,2,Delivered,Lima\n"
    "A1,2024-01-01,Books,2,Delivered,Lima\n"
    'A1,2024-01-01," Books ",2,Delivered,Lima\n'
    'A2,2024-01-01,Books,3,Cancelled,"Porto, PT"\n'
    'A3,2024-01-01,Toys,4," Shipped ","The ""Old"" Town"\n'
    "A4,2024-01-01,Toys,5,shipped,Oslo\n"
    "A5,2024-01-01,Toys,1,Pending,Oslo\n"
    "A6,2024-01-02,Books,6,Completed,NA\n"
    "A7,2024-01-02,Books,1,Returned,Oslo\n"
    ",2024-01-02,Books,2,,Oslo\n"
    "A8,2024-01-02,Toys,N/A,Delivered,Oslo\n"
    "A9,garbage,Toys,7,Delivered,Oslo\n"
    "A9,2024-02-30,Toys,7,Delivered,Oslo\n"
    "A10,2024-01-03,,8,Delivered,Oslo\n"
    'A11,2024-01-03," ",9,Delivered,Oslo\n'
    ",2024-01-04,Toys,3,Shipped,Oslo\n"
)


def bronze_of(spark, body):
    store = TableStore(spark, scratch_folder(spark, "golden"))
    files = spark.createDataFrame([(1, "orders.csv", body)], "export_id bigint, file_name string, body string")
    ingest_export_files(spark, files, store)
    return store.read(BRONZE_TABLE)


def layers_of(spark, body):
    bronze = bronze_of(spark, body)
    silver = clean(bronze, at="2024-06-01 12:00:00")
    return bronze, silver, daily_sales(silver)


def test_golden_layers(spark):
    bronze, silver, gold = layers_of(spark, GOLDEN_CSV)
    assert bronze.count() == 16
    assert bronze.columns[-2:] == ["ship_city", "export_id"]
    assert dict(bronze.dtypes)["quantity"] == "bigint"
    assert silver.count() == 14
    assert silver.select("extraction_at").distinct().count() == 1
    got = {(r.orderdate.date().isoformat(), r.category): (r.gross_revenue, r.net_amount, r.total_orders, r.average_ticket)
           for r in gold.collect()}
    assert got == {
        ("2024-01-01", "Books"): (7, 4, 3, 2.33),
        ("2024-01-01", "Toys"): (10, 4, 3, 3.33),
        ("2024-01-02", "Books"): (9, 6, 2, 4.5),
        ("2024-01-02", "Toys"): (0, 0, 1, 0.0),
        ("2024-01-03", ""): (9, 9, 1, 9.0),
        ("2024-01-04", "Toys"): (3, 3, 0, None),
    }


def test_gold_without_status_nets_everything(spark):
    _, silver, _ = layers_of(spark, GOLDEN_CSV)
    gold = daily_sales(silver.drop("orderstatus"))
    assert gold.where(F.col("net_amount") != F.col("gross_revenue")).count() == 0


def test_bom_crlf_quotes_and_short_rows(spark):
    body = '﻿Order ID,Qty,City\r\nA1,1,"Porto, PT"\r\n\r\nA2,,"multi\r\nline"\r\nA3\r\n'
    bronze = bronze_of(spark, body)
    rows = sorted(bronze.collect(), key=lambda r: r.order_id)
    assert [r.order_id for r in rows] == ["A1", "A2", "A3"]
    assert rows[0].city == "Porto, PT" and rows[2].qty is None and rows[2].city is None


def test_gold_names_missing_columns(spark):
    import pytest
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), "x")], "orderdate timestamp_ntz, category string")
    with pytest.raises(ValueError, match="quantity"):
        daily_sales(df)


def test_csv_files_at_a_path(spark):
    import tempfile
    from ordermill.plans.layers import ingest_csv_path
    folder = tempfile.mkdtemp(prefix="csv-path-")
    with open(f"{folder}/a.csv", "w", newline="") as f:
        f.write(GOLDEN_CSV)
    with open(f"{folder}/b.csv", "w", newline="") as f:
        f.write('Category,OrderID,Extra\r\nBooks,Z1,"x, y"\r\n')
    store = TableStore(spark, scratch_folder(spark, "csv-path"))
    ingest_csv_path(spark, folder, store)
    bronze = store.read(BRONZE_TABLE)
    assert bronze.count() == 17
    z = bronze.where(F.col("orderid") == "Z1").first()
    assert z.category == "Books" and z.extra == "x, y" and z.quantity is None
    assert dict(bronze.dtypes)["quantity"] == "bigint"
