"""Stored layers: re-runs, restarts and exactly-once appends."""
import os

import pytest
from pyspark.sql import functions as F

from ordermill.plans import batches, layers
from ordermill.session import scratch_folder
from ordermill.sources.tables import TableStore, read_input


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_medallion_rerun_and_restart_give_identical_tables(spark, tables):
    at = "2026-01-01 00:00:00"
    root = scratch_folder(spark, "medallion-test")
    first = {r.layer: r.row_count for r in layers.medallion_refresh(spark, tables, at=at, store_root=root).collect()}
    store = TableStore(spark, root)
    snap = {t: store.read(t).checkpoint() for t in (layers.BRONZE_TABLE, layers.SILVER_TABLE, layers.GOLD_TABLE)}
    again = {r.layer: r.row_count for r in layers.medallion_refresh(spark, tables, at=at, store_root=root).collect()}
    assert first == again
    assert first["bronze"] == read_input(spark, tables, "order_rows").count()
    layers.medallion_refresh(spark, tables, at=at, start_from="silver", store_root=root)
    for t, df in snap.items():
        assert same(store.read(t), df)


def test_run_metrics_log_appends_history(spark, tables):
    root = scratch_folder(spark, "metrics-test")
    layers.run_metrics_log(spark, tables, at="2026-01-01 00:00:00", store_root=root)
    # The second run is repeated.
    for _ in range(2):
        log = layers.run_metrics_log(spark, tables, at="2026-01-02 00:00:00", store_root=root)
    rows = log.collect()
    assert len(rows) == 6
    by_layer = {(r.run_at.day, r.layer): r for r in rows}
    assert by_layer[(1, "bronze")].column_count == 21
    assert by_layer[(1, "silver")].column_names[-1] == "extraction_at"
    assert by_layer[(2, "gold")].column_names == list(layers.GOLD_COLUMNS)


def test_incremental_append_is_exactly_once(spark, tables):
    root = scratch_folder(spark, "append-test")
    store = TableStore(spark, root)
    rows = read_input(spark, tables, "order_rows")
    ids = [r.export_id for r in rows.select("export_id").distinct().orderBy("export_id").collect()]
    # First run sees only some batches.
    batches.append_new_batches(rows.where(F.col("export_id").isin(ids[:2])), store)
    # A crash after writing a batch's lines but before recording it: its lines are
    # in the table, the ledger does not know it.
    store.replace_partitions(rows.where(F.col("export_id") == ids[2]), "bronze", ["export_id"])
    # Restart with everything, then once more.
    batches.append_new_batches(rows, store)
    batches.append_new_batches(rows, store)
    cols = rows.columns
    assert same(store.read("bronze").select(*cols), rows.select(*cols))
    assert store.read("loaded_batches").select("export_id").distinct().count() == len(ids)


def test_reports_read_stored_silver_when_named(spark, tables):
    from ordermill.plans import sales
    root = scratch_folder(spark, "stored-silver")
    layers.medallion_refresh(spark, tables, at="2026-01-01 00:00:00", store_root=root)
    built = sales.status_profile(spark, tables).checkpoint()
    spark.conf.set(layers.STORED_SILVER_CONF, TableStore(spark, root).path(layers.SILVER_TABLE))
    try:
        stored = sales.status_profile(spark, tables)
        assert "silver_sales_clean" in stored.inputFiles()[0]
        assert same(stored, built)
    finally:
        spark.conf.unset(layers.STORED_SILVER_CONF)


def test_quarantined_batches_stay_out_of_the_layers(spark, tables):
    rows = read_input(spark, tables, "order_rows")
    bad = rows.select("export_id").distinct().orderBy("export_id").limit(1)
    bad_id = bad.first().export_id
    store = TableStore(spark, scratch_folder(spark, "quarantine-run"))
    run = layers.MedallionRun(spark, tables, store, at="2026-01-01 00:00:00", quarantine=bad)
    run.run()
    bronze = store.read(layers.BRONZE_TABLE)
    assert bronze.where(F.col("export_id") == bad_id).count() == 0
    assert bronze.count() == rows.where(F.col("export_id") != bad_id).count()


def test_files_landed_before_a_stop_load_once(spark, tables, monkeypatch):
    root = scratch_folder(spark, "landing-test")
    good = batches.append_new_batches
    monkeypatch.setattr(batches, "append_new_batches", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("made-up stop")))
    with pytest.raises(RuntimeError, match="made-up stop"):
        batches.bronze_incremental_append(spark, tables, root)
    monkeypatch.setattr(batches, "append_new_batches", good)
    whole = batches.bronze_incremental_append(spark, tables, scratch_folder(spark, "landing-test"))
    for _ in range(2):
        assert same(batches.bronze_incremental_append(spark, tables, root), whole)
    assert whole.count() > read_input(spark, tables, "order_rows").count()
