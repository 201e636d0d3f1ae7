"""Schema validation, quality profiling, quarantine, payload decoding and CSV parsing rules
on small frames built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from retail_marts.contracts import DEFAULT_CONTRACTS
from retail_marts.operators import quality
from retail_marts.sources import landing, messages

ORDERS = DEFAULT_CONTRACTS["orders"]
TRANSACTIONS = DEFAULT_CONTRACTS["transactions"]
CUSTOMERS = DEFAULT_CONTRACTS["customers"]
PRODUCTS = DEFAULT_CONTRACTS["products"]


def test_schema_validation_rules():
    base = TRANSACTIONS.schema
    extra = T.StructType(list(reversed(base.fields)) + [T.StructField("store_id", T.StringType())])
    assert quality.validate_schema(extra, TRANSACTIONS)
    relaxed = T.StructType([T.StructField(f.name, f.dataType, not f.nullable) for f in base.fields])
    assert quality.validate_schema(relaxed, TRANSACTIONS)
    renamed = T.StructType([T.StructField("Price" if f.name == "price" else f.name, f.dataType) for f in base.fields])
    assert quality.schema_problems(renamed, TRANSACTIONS) == [("price", "missing", "double", None)]
    widened = T.StructType([T.StructField(f.name, T.LongType() if f.name == "quantity" else f.dataType)
                            for f in base.fields])
    assert quality.schema_problems(widened, TRANSACTIONS) == [("quantity", "type", "int", "bigint")]


def test_quality_report_counts(spark):
    rows = [("O1", "C1", "P1", None, "PLACED"), ("O1", "C1", "P1", None, "SHIPPED"),
            ("O2", "C2", None, None, ""), ("O3", None, "P3", None, "X"),
            ("O3", None, "P3", None, "X"), ("O3", None, "P3", None, "X"), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, ORDERS.schema.simpleString().replace("not null", ""))
    report = {(r.metric, r.column_name): r.value for r in quality.quality_report(df, ORDERS).collect()}
    assert report[("row_count", None)] == 7
    assert report[("duplicate_primary_keys", None)] == 2  # O1 and O3; a key seen three times counts once
    assert report[("null_count", "customer_id")] == 4
    assert report[("null_count", "status")] == 1  # the empty string is not NULL
    accepted, quarantined = quality.split_quarantine(df, ORDERS.keys)
    assert accepted.count() + quarantined.count() == 7 and quarantined.count() == 1


def _decode(spark, payloads, contract):
    df = spark.createDataFrame([(None if p is None else p.encode(),) for p in payloads], "value binary")
    return messages.decode_messages(df, contract).collect()


def test_decoding_rules(spark):
    payloads = [
        '{"event_id":"e","transaction_id":"T1","order_id":"O1","product_id":"P1","quantity":2,"price":19.8449,'
        '"transaction_date":"2025-03-01T10:00:00","store_id":"S"}',
        '{"transaction_id": "T2" , "quantity": "2", "price": "1.5", "transaction_date": "31-03-2025"}',
        '{"transaction_id":"T3","quantity":2.5,"price":3,"transaction_date":"1970-01-01","Order_id":"O9"}',
        '{"transaction_id":5,"quantity":-1,"price":null,"transaction_date":"2025-02-30"}',
        '[{"transaction_id":"T4"}]', '{"transaction_id":"T5"', "", None,
    ]
    rows = _decode(spark, payloads, TRANSACTIONS)
    assert tuple(rows[0]) == ("T1", "O1", "P1", 2, 19.8449, dt.date(2025, 3, 1))
    assert tuple(rows[1]) == ("T2", None, None, None, None, None)
    assert tuple(rows[2]) == ("T3", None, None, None, 3.0, dt.date(1970, 1, 1))
    assert tuple(rows[3]) == (None, None, None, -1, None, None)
    for r in rows[4:]:
        assert all(v is None for v in r)


def test_a_misfit_leaves_the_other_fields(spark):
    good = {"transaction_id": '"T1"', "order_id": '"O1"', "product_id": '"P1"', "quantity": "2", "price": "1.5", "transaction_date": '"2025-03-01"'}
    misfits = [("quantity", '"2"'), ("quantity", "12345678901"), ("quantity", "2.0"), ("price", '"1.5"'), ("price", "true"),
               ("transaction_date", "20250301"), ("order_id", "7"), ("order_id", '{"a":1}')]
    payloads = ["{" + ",".join(f'"{k}":{v}' for k, v in {**good, name: value}.items()) + "}" for name, value in misfits]
    whole = {"transaction_id": "T1", "order_id": "O1", "product_id": "P1", "quantity": 2, "price": 1.5, "transaction_date": dt.date(2025, 3, 1)}
    for (name, value), row in zip(misfits, _decode(spark, payloads, TRANSACTIONS), strict=True):
        assert row.asDict() == {**whole, name: None}, (name, value)


def test_corrupt_reasons(spark):
    payloads = ['{"order_id":"O1","status":"PLACED"}', '{"order_id":"O2","Status":"x","extra":1}',
                '{"order_id":7}', '{"order_id":"O3","order_date":"2025/01/01"}', "[1]", '{"order_id"', "", None]
    df = spark.createDataFrame([(i, 0, None if p is None else p.encode()) for i, p in enumerate(payloads)],
                               "offset bigint, partition int, value binary")
    got = {r.offset: r.reason for r in messages.corrupt_message_reasons(df, "orders", ORDERS).collect()}
    assert got == {2: "bad_field", 3: "bad_field", 4: "not_object", 5: "not_object", 6: "empty", 7: "empty"}


def _lines(spark, files):
    rows = [(name, i + 1, line, dt.datetime(2025, 1, 1)) for name, lines in files.items()
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string, landed_at timestamp")


def test_csv_binds_by_header_and_rescues(spark):
    files = {
        "a.csv": ["customer_id,name,email,join_date", 'C1,"Doe, Jane",jane@x.test,2024-02-03',
                  'C2,"Ann ""Al"" Lee",,07/12/2021', "", "C3,Bo,bo@x.test,2024-01-01,extra", "C4,Cy"],
        "b.csv": ["customer_id,email,name,join_date", "C5,e@x.test,Eve,2024-02-30", ",no key,,"],
    }
    records = {(r._source_file, r._line_no): r for r in
               landing.records_from_lines(_lines(spark, files), CUSTOMERS).collect()}
    assert len(records) == 6  # the empty line is skipped
    r = records[("a.csv", 2)]
    assert (r.name, r.join_date, r._rescued_data) == ("Doe, Jane", dt.date(2024, 2, 3), None)
    r = records[("a.csv", 3)]
    assert (r.name, r.email, r.join_date) == ('Ann "Al" Lee', None, None) and "bad_value" in r._rescued_data
    assert "field_count" in records[("a.csv", 5)]._rescued_data
    r = records[("a.csv", 6)]
    assert (r.name, r.email) == ("Cy", None) and "field_count" in r._rescued_data
    r = records[("b.csv", 2)]
    assert (r.name, r.email, r.join_date) == ("Eve", "e@x.test", None)
    r = records[("b.csv", 3)]
    assert r.customer_id is None and r._rescued_data is None


def test_csv_prices_and_header_check(spark):
    files = {"p.csv": ["product_id,product_name,category,price", "P1,Mug,Home ,24.995",
                       'P2,Lamp,,"1,299.00"', "P3,Cup,Home,N/A", "P4,Pen,Office,-3"],
             "q.csv": ["product_id,category,title"]}
    recs = {r.product_id: r for r in landing.records_from_lines(_lines(spark, files), PRODUCTS).collect()}
    assert recs["P1"].price == 24.995 and recs["P1"].category == "Home "
    assert recs["P2"].price is None and recs["P2"].category is None and recs["P3"].price is None
    assert recs["P4"].price == -3.0
    checks = {r.file_name: r for r in landing.header_check(_lines(spark, files), PRODUCTS).collect()}
    assert checks["p.csv"].passes and checks["p.csv"].same_order and checks["p.csv"].missing == ""
    q = checks["q.csv"]
    assert (q.missing, q.unexpected, q.same_order, q.passes) == ("product_name,price", "title", False, False)


def test_schema_inference_prefers_narrowest_type(spark):
    files = {"t.csv": ["a,b,c,d,e", "1,2.5,2024-01-01,x,99999999999", "2,3,2024-02-01,y,", "-4,1e3,,z,5"]}
    lines = landing.attach_headers(_lines(spark, files))
    got = {r.column_name: r.data_type for r in landing.infer_column_types(lines, "t").collect()}
    assert got == {"a": "int", "b": "string", "c": "date", "d": "string", "e": "bigint"}


def test_audit_messages_mask_secrets():
    from retail_marts.operators.audit import redact
    # The credentials below are made up for the test.
    msg = 'Failed: sasl.jaas.config="Plain user=a password=b" api_key=XYZ123, password: hunter2'
    out = redact(msg)
    assert "XYZ123" not in out and "hunter2" not in out and "user=a" not in out
    assert out.startswith("Failed:")


def test_csv_field_splitting_edge_cases(spark):
    from retail_marts.functions.text import split_csv_line
    lines = [",a", "a,", "a,,b", '"x, y",z', '"a ""b"" c",d', 'ab"c,d', '""', "", "plain"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.f for r in df.select(split_csv_line(df.line).alias("f")).collect()]
    assert got == [[None, "a"], ["a", None], ["a", None, "b"], ["x, y", "z"], ['a "b" c', "d"],
                   ['ab"c', "d"], [None], [None], ["plain"]]
