"""Lasting tables found by name, and the refresh of all layers from CSV files through them."""
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ordermill.plans import layers
from ordermill.sources.tables import CatalogTables

# Made-up export files: columns in another order, a header that isn't an order column once normalised, no status.
FILES = [
    (1, "a.csv", 'OrderID,OrderDate,OrderStatus,Category,Quantity\r\nA,2024-01-01,Shipped,Toys,2\r\nA,2024-01-01,Shipped,Toys,2\r\n'
                 'B,2024-01-01,Pending,Toys,3\r\nNA,2024-01-01,Shipped, Toys ,5\r\nC,,Shipped,Toys,7\r\n'),
    (2, "b.csv", "Quantity,Category,OrderID,OrderDate,Style\n4,Toys,D,2024-01-01,x\n"),
    (3, "c.csv", "Order Date,OrderID,Category,Quantity\n2024-01-01,E,Toys,100\n"),
]


@pytest.fixture()
def database(spark):
    name = f"made_up_{uuid.uuid4().hex[:8]}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def write_files(spark, folder, files):
    spark.createDataFrame(files, "export_id long, file_name string, body string").write.mode("overwrite").parquet(f"{folder}/export_files.parquet")
    return folder


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_a_table_is_replaced_with_its_schema_and_outlives_the_catalog(spark, database):
    tables = CatalogTables(spark, database)
    tables.replace(spark.createDataFrame([(1, "x")], "a long, b string"), "kept")
    tables.replace(spark.createDataFrame([(2.5,)], "c double"), "kept")
    assert rows(spark.table(f"{database}.kept")) == [(2.5,)]
    # What a new session with a catalog in memory finds: the files, but no entry.
    spark.sql(f"DROP TABLE {database}.kept")
    again = CatalogTables(spark, database)
    assert again.exists("kept") and not again.exists("never_stored")
    assert rows(again.read("kept")) == [(2.5,)]
    again.replace(spark.createDataFrame([(3,)], "d long"), "kept")
    assert rows(again.read("kept")) == [(3,)] and again.read("kept").columns == ["d"]
    assert [t.name for t in spark.catalog.listTables(database)] == ["kept"]


def test_csv_refresh_replaces_each_layer_and_restarts(spark, database, tables_dir, monkeypatch):
    write_files(spark, tables_dir, FILES)
    gold = rows(layers.csv_full_refresh(spark, tables_dir, database))
    day = rows(spark.sql("SELECT timestamp_ntz'2024-01-01 00:00:00'"))[0][0]
    assert gold == sorted([(day, "Toys", 14, 7, 3, 4.67)], key=repr)
    assert spark.table(f"{database}.bronze_sales_raw").columns == [*layers.ORDER_COLUMNS, "export_id"]
    # Again, with files in another order.
    write_files(spark, tables_dir, FILES[::-1])
    assert rows(layers.csv_full_refresh(spark, tables_dir, database)) == gold
    assert sorted(t.name for t in spark.catalog.listTables(database)) == ["bronze_sales_raw", "gold_daily_sales", "silver_sales_clean"]
    # Silver fails: bronze is new, gold still the old one, and a restart goes on from silver.
    write_files(spark, tables_dir, FILES[1:])
    good = layers.clean
    monkeypatch.setattr(layers, "clean", lambda *a, **k: good(*a, **k).withColumn("x", F.raise_error(F.lit("made-up failure")).cast("int")))
    with pytest.raises(Exception, match="made-up failure"):
        layers.csv_full_refresh(spark, tables_dir, database)
    monkeypatch.setattr(layers, "clean", good)
    assert spark.table(f"{database}.bronze_sales_raw").count() == 2 and rows(spark.table(f"{database}.gold_daily_sales")) == gold
    assert rows(layers.csv_full_refresh(spark, tables_dir, database, start_from="silver")) == [(day, "Toys", 4, 0, 1, 4.0)]


def test_refresh_with_one_wider_file_counts_fields_once_a_record(spark, database, tables_dir, monkeypatch):
    # Made-up files: the second has a column more, and lines without an id, a category or anything at all.
    wide = "OrderID,OrderDate,OrderStatus,Category,Quantity,Note\nD,2024-01-01,Shipped,Toys,4,\n,2024-01-01,Shipped,Toys,1,x\n\nE,2024-01-01,Shipped\n"
    plans, replace = [], layers.TableStore.replace

    def watched(self, df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return replace(self, df, *args, **options)

    monkeypatch.setattr(layers.TableStore, "replace", watched)
    write_files(spark, tables_dir, [FILES[0], (2, "b.csv", wide)])
    gold = rows(layers.csv_full_refresh(spark, tables_dir, database))
    day = rows(spark.sql("SELECT timestamp_ntz'2024-01-01 00:00:00'"))[0][0]
    assert gold == [(day, "Toys", 15, 12, 3, 5.0)]
    steps = [step for plan in plans for step in plan.splitlines()]
    assert any("regexp_replace" in step for step in steps)
    assert not any("regexp_replace" in step and "lambdafunction" in step for step in steps)


def test_refresh_from_a_csv_path(spark, database, tables_dir):
    for export_id, name, body in FILES[:2]:
        with open(os.path.join(tables_dir, name), "w", newline="") as f:
            f.write(body)
    gold = layers.refresh_from_csv(spark, lambda: layers.typed_csv_path(spark, f"{tables_dir}/*.csv"), database)
    assert [(r.gross_revenue, r.net_amount, r.total_orders) for r in gold.collect()] == [(14, 7, 3)]


def test_layer_jobs_replace_one_table_each(spark, database, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        counts = [job(spark, tables, database=database).count() for job in (layers.bronze_ingest, layers.silver_clean, layers.gold_daily_sales)]
        assert counts == [spark.table(f"{database}.{t}").count() for t in (layers.BRONZE_TABLE, layers.SILVER_TABLE, layers.GOLD_TABLE)]
    assert len(spark.catalog.listTables(database)) == 3
