"""Raw export files and batch bookkeeping against plain-Python readings of the same bodies."""
import csv
import io
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.functions.text import MISSING_TOKENS, WHITESPACE
from ordermill.plans import batches, layers, quality
from ordermill.sources import export_csv
from ordermill.sources.tables import TableStore
from ordermill.session import scratch_folder


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.1")


def records(body):
    """CSV records of a body: BOM dropped, blank lines skipped."""
    rows = [r for r in csv.reader(io.StringIO(body.lstrip("﻿"), newline="")) if r]
    return rows[0], rows[1:]


def files_of(tables):
    return pq.read_table(os.path.join(tables, "export_files.parquet")).to_pylist()


def test_csv_scan_matches_python_csv(spark, tables):
    want = set()
    for f in files_of(tables):
        header, data = records(f["body"])
        for i, row in enumerate(data, start=1):
            for name, value in zip(header, row + [None] * (len(header) - len(row))):
                v = None if value is None or value in MISSING_TOKENS else value
                want.add((f["export_id"], i, name, v))
    got = {tuple(r) for r in batches.csv_scan(spark, tables).collect()}
    assert got == want


def test_wide_files_keep_all_fields_and_overlong_records_fail(spark, tables_dir):
    # Made-up files: 70 columns with an empty 65th field and commas in quotes, and a record longer than its header.
    wide = ",".join(f"h{i}" for i in range(70)) + "\n" + ",".join("" if i == 64 else f'"v,""{i}"' for i in range(70)) + "\n"
    for name, body in (("wide", wide), ("long", "a,b\n1,2\n1,2,\n")):
        folder = export_csv.land_export_bodies(spark.createDataFrame([(1, body), (2, "a,b\n1\n")], "export_id long, body string"),
                                               os.path.join(tables_dir, name))
        cells = export_csv.read_cells(spark, folder)
        records = export_csv.data_records(cells, export_csv.header_table(cells))
        if name == "wide":
            got = {(r.export_id, r.column_name): r.value for r in export_csv.long_form(records).collect()}
            assert got == {(1, f"h{i}"): None if i == 64 else f'v,"{i}' for i in range(70)} | {(2, "a"): "1", (2, "b"): None}
        else:
            with pytest.raises(Exception, match="more fields than its header: line 2 of 1"):
                export_csv.long_form(records).collect()


def test_records_narrower_than_the_widest_file_are_counted_once(spark, tables_dir):
    # Made-up files: one wider than the others, line ends of both kinds, blank, empty and short lines, a null text and id, a repeated id.
    bodies = [(1, "a,b,c\n1,2,3\n"), (2, 'a,b\r\n"x,\r\ny",\r\n\r\n3\r\n,4\r\n'), (3, "a\n"), (4, ""), (5, None), (None, "a\n1\n"), (6, "a,b\n5,6\n"), (6, "a,b\n5,6\n")]
    folder = export_csv.land_export_bodies(spark.createDataFrame(bodies, "export_id long, body string").coalesce(1), os.path.join(tables_dir, "landed"))
    cells = export_csv.read_cells(spark, folder)
    rows = export_csv.long_form(export_csv.data_records(cells, export_csv.header_table(cells)))
    assert sorted(((r.export_id, r.line_no, r.column_name, r.value) for r in rows.collect()), key=lambda r: r[:3]) == [
        (1, 1, "a", "1"), (1, 1, "b", "2"), (1, 1, "c", "3"),
        (2, 1, "a", "x,\r\ny"), (2, 1, "b", None), (2, 2, "a", "3"), (2, 2, "b", None), (2, 3, "a", None), (2, 3, "b", "4"),
        (6, 1, "a", "5"), (6, 1, "b", "6"), (6, 2, "a", "a"), (6, 2, "b", "b"), (6, 3, "a", "5"), (6, 3, "b", "6")]
    # The text of a record is searched beside its cells, not for each of them.
    plan = cells._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert any("regexp_replace" in step for step in plan)
    assert not any("regexp_replace" in step and "lambdafunction" in step for step in plan)


def test_header_reports_match_python(spark, tables):
    expected = list(batches.ORDER_COLUMNS)
    drift, heads = {}, set()
    for f in files_of(tables):
        header, _ = records(f["body"])
        norm = [h.lower().replace(" ", "_") for h in header]
        for i, (raw, n) in enumerate(zip(header, norm), start=1):
            heads.add((f["export_id"], i, raw, n, norm.count(n) > 1))
        present = [n for n in norm if n in expected]
        drift[f["export_id"]] = ([n for n in expected if n not in norm], [n for n in norm if n not in expected],
                                 present != [n for n in expected if n in norm])
    assert {tuple(r) for r in batches.normalize_headers(spark, tables).collect()} == heads
    got = {r.export_id: (r.missing, r.extra, r.reordered) for r in batches.header_drift_report(spark, tables).collect()}
    assert got == drift


def test_batch_validation_counts_lines(spark, tables):
    file_lines = {f["export_id"]: len(records(f["body"])[1]) for f in files_of(tables)}
    rows = pq.read_table(os.path.join(tables, "order_rows.parquet"), columns=["export_id"]).column(0).to_pylist()
    landed = {}
    for e in rows:
        landed[e] = landed.get(e, 0) + 1
    out = {r.export_id: r for r in batches.bronze_batch_validation(spark, tables).collect()}
    for b in pq.read_table(os.path.join(tables, "export_batches.parquet")).to_pylist():
        actual = landed.get(b["export_id"], 0) if b["landed"] else file_lines.get(b["export_id"])
        r = out[b["export_id"]]
        assert r.actual_rows == actual
        status = ("missing" if actual is None else "undeclared" if b["declared_rows"] is None
                  else "ok" if b["declared_rows"] == actual else "count_mismatch")
        assert r.status == status


def test_city_variants_match_python(spark, tables):
    cities = pq.read_table(os.path.join(tables, "order_rows.parquet"), columns=["ship_city"]).column(0).to_pylist()
    counts = {}
    for c in cities:
        if c is not None:
            counts[c] = counts.get(c, 0) + 1
    groups = {}
    for raw, n in counts.items():
        key = unicodedata.normalize("NFC", raw.strip(WHITESPACE)).casefold()
        if key:
            groups.setdefault(key, []).append((raw, n))
    want = {k: (min(v, key=lambda x: (-x[1], x[0].encode("utf-8")))[0], len(v), sum(n for _, n in v))
            for k, v in groups.items()}
    got = {r.city_key: (r.display_name, r.variants, r.lines) for r in quality.city_name_variants(spark, tables).collect()}
    assert got == want


def test_infer_types_matches_python(spark, tables):
    t = pq.read_table(os.path.join(tables, "order_rows.parquet"))
    want = {}
    for name in t.column_names:
        if str(t.schema.field(name).type) != "string":
            continue
        vals = [v for v in t.column(name).to_pylist() if v is not None and v not in MISSING_TOKENS]
        if not vals:
            kind = "string"
        elif all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in vals):
            kind = "bigint"
        elif all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
            kind = "double"
        elif all(v.lower() in ("true", "false") for v in vals):
            kind = "boolean"
        else:
            kind = "string"
        want[name] = (kind, len(vals))
    got = {r.column_name: (r.inferred_type, r.non_null) for r in quality.infer_types(spark, tables).collect()}
    assert got == want


def test_table_shape(spark, tables):
    got = {r.table_name: (r.row_count, r.column_count, r.column_names) for r in quality.table_shape(spark, tables).collect()}
    for name, (rows, ncols, names) in got.items():
        meta = pq.read_table(os.path.join(tables, f"{name}.parquet"))
        assert (rows, ncols, names) == (meta.num_rows, meta.num_columns, meta.column_names)


def test_bronze_ingest_from_files(spark, tables):
    bronze = layers.bronze_ingest(spark, tables)
    want_rows = sum(len(records(f["body"])[1]) for f in files_of(tables))
    assert bronze.count() == want_rows
    names = set()
    for f in files_of(tables):
        names |= {h.lower().replace(" ", "_") for h in records(f["body"])[0]}
    assert set(bronze.columns) == names | {"export_id"}


def test_incremental_append_holds_rows_and_file_lines_once(spark, tables):
    out = batches.bronze_incremental_append(spark, tables)
    rows = pq.read_table(os.path.join(tables, "order_rows.parquet")).num_rows
    file_lines = sum(len(records(f["body"])[1]) for f in files_of(tables))
    assert out.count() == rows + file_lines
    exported = {b["export_id"]: b["exported_at"] for b in pq.read_table(os.path.join(tables, "export_batches.parquet")).to_pylist()}
    for f in files_of(tables):
        got = out.where(F.col("export_id") == f["export_id"]).select("exported_at").distinct().collect()
        assert [r.exported_at for r in got] == [exported[f["export_id"]]]
    # Text is kept as written: missing tokens are not nulled.
    assert out.where(F.col("quantity").isin("NA", "N/A", "NaN")).count() > 0
