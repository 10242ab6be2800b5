"""Streaming jobs over small folders of files written by the tests."""
import datetime as dt
import os
import tempfile
from ordermill.streaming.statuses import stream_order_state

COLS = ("orderid string, orderdate string, orderstatus string, fulfilment string, saleschannel string, "
        "shipservicelevel string, sku string, category string, size string, quantity string, currency string, "
        "amount string, ship_city string, ship_state string, ship_postal_code string, ship_country string, "
        "promotion_ids string, b2b string, updated_by string, export_id bigint, exported_at timestamp_ntz")


def line(export_id, exported_at, orderid, day, category, qty, status="Shipped"):
    return (orderid, day, status, "Merchant", "WebStore", "Standard", "KX1", category, "M", qty, "USD", "1.00",
            "Oslo", "ST", "01234", "US", None, "False", None, export_id, exported_at)


def test_landing_restart_reads_only_new_files(spark):
    from ordermill.sources.export_csv import land_export_bodies
    from ordermill.streaming.landing import land_export_stream
    root = tempfile.mkdtemp(prefix="stream-landing-")
    watch, sink, ck = (os.path.join(root, d) for d in ("watch", "sink", "ck"))
    first = spark.createDataFrame(
        [(1, "a.csv", "OrderID,OrderDate,SKU\nA1,2024-01-01,K1\nA2,NA,K2\n")], "export_id bigint, file_name string, body string")
    # A later file with another header spelling and an extra column.
    second = spark.createDataFrame(
        [(2, "b.csv", "Order ID,SKU,Style,OrderDate\r\nB1,K3,x,2024-01-02\r\n")], "export_id bigint, file_name string, body string")
    land_export_bodies(first, watch)
    out = land_export_stream(spark, watch, sink, ck)
    assert out.count() == 2
    land_export_bodies(second, watch)
    out = land_export_stream(spark, watch, sink, ck)
    got = sorted((r.export_id, r.orderid, r.orderdate, r.sku) for r in out.collect())
    assert got == [(1, "A1", "2024-01-01", "K1"), (1, "A2", "NA", "K2"), (2, None, "2024-01-02", "K3")]


def test_landing_takes_files_of_any_width(spark):
    from ordermill.sources.export_csv import land_export_bodies
    from ordermill.streaming.landing import land_export_stream
    root = tempfile.mkdtemp(prefix="stream-wide-")
    header = ",".join(f"extra{i}" for i in range(70)) + ",OrderID,SKU"
    body = f"{header}\n{',' * 70}A1,\n"
    land_export_bodies(spark.createDataFrame([(5, body)], "export_id long, body string"), f"{root}/in")
    row = land_export_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ck").first()
    assert (row.orderid, row.sku, row.category, row.export_id) == ("A1", "", None, 5)
