"""Ingest by file format with remembered column types, and which JSON payloads count as whole (files and
payloads are made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retail_marts.contracts import DEFAULT_CONTRACTS
from retail_marts.functions import json_fields
from retail_marts.sources import messages
from retail_marts.streaming import bronze, inferred

BROKEN = ['{"order_id":"A"}{"order_id":"B"}', '{"order_id":"A"} ]}', '{"order_id":"A"}}', '{"order_id":"A"},"x":1', '{"order_id":"A"} x',
          '{"order_id":"A"', '[{"order_id":"A"}]', "{'order_id':\"A\"}", "7", "null", '"A"']
WHOLE = ['{"order_id":"A"}', ' \n{"order_id" : "A"}\t', '{"order_id":"B","order_id":"A"}', '{"order_id":"A","x":[{"y":"]}"}]}']


def test_decoding_and_reporting_agree_on_every_payload(spark):
    rows = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(BROKEN + WHOLE)], "partition int, offset long, value binary")
    contract = DEFAULT_CONTRACTS["orders"]
    decoded = {r.offset: r.order_id for r in messages.decode_messages(rows, contract, keep=("offset",)).collect()}
    assert [decoded[i] for i in range(len(decoded))] == [None] * len(BROKEN) + ["A"] * len(WHOLE)
    reported = messages.corrupt_message_reasons(rows, "orders", contract).collect()
    assert {r.offset: r.reason for r in reported} == {i: "not_object" for i in range(len(BROKEN))}


def test_arrays_give_their_objects(spark):
    texts = ['{"a":1}', '[{"a":1}, {"a":2}]', "[]", "[5]", '[{"a":1}, 5]', '[{"a":1}] {', '[{"a":1}],[{"a":2}]', None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(json_fields.parse_objects(F.col("v"), ["a"]).alias("o"))
    got = [r[0] for r in rows.select(F.transform("o", lambda o: o["a"].cast("int"))).collect()]
    assert got == [[1], [1, 2], [], None, None, None, None, None]


@pytest.fixture()
def landed(tmp_path):
    for table in ("sales", "people"):
        (tmp_path / table).mkdir()
    (tmp_path / "sales" / "a.json").write_text('{"id":1,"price":2,"note":5}\n[{"id":2,"price":2.5,"note":"x"},{"id":null}]\n{"id":3\n')
    (tmp_path / "people" / "a.csv").write_text("name,age\nAnn,30\nBo,\n")
    sales = inferred.LandingTable("sales", "json", str(tmp_path / "sales"), ("id", "price", "note", "unseen"))
    people = inferred.LandingTable("people", "csv", str(tmp_path / "people"), ("age", "name"))
    missing = inferred.LandingTable("missing", "csv", str(tmp_path / "missing"), ("x",))
    return tmp_path, [missing, sales, people]


def test_types_are_inferred_once_and_misfits_are_rescued(spark, landed):
    folder, configured = landed
    roots = str(folder / "bronze"), str(folder / "checkpoints")

    def run():
        return [(o.table_name, o.status, o.rows_added) for o in inferred.ingest_configured(spark, configured, *roots)]

    assert run() == [("missing", "failed", 0), ("sales", "success", 4), ("people", "success", 2)]
    (folder / "sales" / "b.json").write_text('{"id":4.5,"price":"7","note":{"k":1}}\n{"id":5,"unseen":true}\n')
    (folder / "people" / "b.csv").write_text('age,name\n"old, very",Cy\n41,Di\n')
    assert run() == [("missing", "failed", 0), ("sales", "success", 2), ("people", "success", 2)]
    assert run() == [("missing", "failed", 0), ("sales", "success", 0), ("people", "success", 0)]
    report = [r for t in configured[1:] for r in inferred.column_report(spark, t, f"{roots[0]}/{t.name}", f"{roots[1]}/{t.name}").collect()]
    assert sorted(tuple(r)[2:] for r in report if r.table_name == "sales") == [
        ("id", "bigint", 3, 1), ("note", "string", 3, 0), ("price", "double", 2, 1), ("unseen", "string", 1, 0)]
    assert sorted(tuple(r)[2:] for r in report if r.table_name == "people") == [("age", "int", 2, 1), ("name", "string", 4, 0)]
    rows = {r.id: r for r in bronze.read_bronze(spark, f"{roots[0]}/sales").where("note IS NOT NULL").collect()}
    assert rows[1].note == "5" and rows[None].note == '{"k":1}' and '"price"' in rows[None]._rescued_data
