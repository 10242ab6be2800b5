"""State kept between runs, whole-text patterns and components over long chains."""
import datetime as dt
from datetime import datetime

from ordermill.functions.dates import parse_timestamp
from ordermill.operators.graph import connected_components
from ordermill.operators.typing import type_report
from ordermill.sources.tables import TableStore


def _events(spark, folder, rows):
    columns = "update_id long, orderid string, new_status string, changed_at timestamp, received_at timestamp, source string, note string"
    spark.createDataFrame(rows, columns).write.mode("overwrite").parquet(f"{folder}/status_updates.parquet")


def test_a_final_newline_is_part_of_the_text(spark):
    df = spark.createDataFrame([("5\n", "2024-01-02\n"), ("6", "2024-01-03")], "n string, d string")
    assert {r.column_name: r.inferred_type for r in type_report(df).collect()}["n"] == "string"
    assert [r[0] for r in df.select(parse_timestamp("d", ["yyyy-MM-dd"])).collect()] == [None, datetime(2024, 1, 3)]


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id + 1 AS src", "id AS dst").unionAll(spark.createDataFrame([(900, 901), (5, 5)], "src long, dst long"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}
