"""Input that arrives late, in parts, or again."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from retail_marts.functions import json_fields, text
from retail_marts.operators import audit
from retail_marts.plans import jobs, reports, silver
from retail_marts.plans.silver import Layout
from retail_marts.sources import landing, tables
from retail_marts.streaming import bronze, dimensions


def test_message_table_stored_as_a_folder_streams_every_message(spark, small, tmp_path):
    for name in ("order_messages", "schema_contracts"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    want = jobs.orders_stream_load(spark, small).count()
    assert want > 0
    assert jobs.orders_stream_load(spark, str(tmp_path)).count() == want


def test_landing_file_dated_a_month_back_is_read(spark, small, tmp_path):
    contract = reports.contracts(spark, small)["customers"]
    folder = tmp_path / "landing"
    folder.mkdir()
    where = (str(folder), contract, f"{tmp_path}/bronze", f"{tmp_path}/checkpoint")
    (folder / "new.csv").write_text("customer_id,name,email,join_date\nC1,A,,2024-01-01\n")
    assert bronze.ingest_csv(spark, *where).rows_added == 1
    late = folder / "late.csv"
    late.write_text("customer_id,name,email,join_date\nC2,B,,2024-01-01\n")
    os.utime(late, (time.time() - 30 * 86400,) * 2)
    assert bronze.ingest_csv(spark, *where).rows_added == 1


def test_large_landing_file_is_read_in_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,v\r\n" + b"".join(b"%d,x\r\n" % i if i % 10 else b"\r\n" for i in range(2, 5000)))
    (tmp_path / "b.csv").write_bytes(b"v,id\nx,2")
    (tmp_path / "c.csv").write_bytes(b"")
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = landing.read_landing_files(spark, str(tmp_path))
        assert lines.select("source_file", "block").distinct().count() > 5
        rows = landing.number_lines(lines).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    got = sorted((r.source_file[-5:], r.line_no, r.line, r.header_line) for r in rows)
    assert got == [("a.csv", i, f"{i},x", "id,v") for i in range(2, 5000) if i % 10] + [("b.csv", 2, "x,2", "v,id")]


def test_long_quoted_field_is_split(spark):
    name = 'a,"b" ' * 20_000
    line = 'C1,"' + name.replace('"', '""') + '",x'
    row = spark.createDataFrame([(line,)], "line string").select(text.split_csv_line(F.col("line")).alias("f")).first()
    assert row.f == ["C1", name, "x"]


def test_text_after_an_object_makes_a_payload_invalid(spark):
    rows = spark.createDataFrame([('{"a": 1} x',), ('{"a": 1} \n',)], "v string")
    got = rows.select(json_fields.parse_fields(F.col("v"), ["a"])["a"].isNotNull().alias("ok")).collect()
    assert [r.ok for r in got] == [False, True]


def test_loading_an_older_customer_batch_again_changes_nothing(spark, small, tmp_path):
    contract = reports.contracts(spark, small)["customers"]
    records = reports.customer_records(spark, small).withColumn("_ingest_time", F.current_timestamp())
    middle = records.selectExpr("percentile_approx(unix_timestamp(_landed_at), 0.5) m").first().m
    first, second = (records.where(F.expr(f"unix_timestamp(_landed_at) {op} {middle}")) for op in ("<=", ">"))
    layout = Layout(str(tmp_path))
    for batch in (first, second):
        assert silver.load_customers(spark, batch, contract, layout).status == "success"
    want = sorted(map(str, silver.read_silver(spark, layout, "customers").collect()))
    silver.load_customers(spark, first, contract, layout)
    assert sorted(map(str, silver.read_silver(spark, layout, "customers").collect())) == want


def test_failed_merge_is_loaded_by_the_next_run(spark, small, tmp_path):
    contract = reports.contracts(spark, small)["customers"]
    layout = Layout(str(tmp_path / "store"))
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text("customer_id,name,email,join_date\nC1,A,,2024-01-01\n")
    bronze.ingest_csv(spark, str(folder), contract, layout.bronze("customers"), f"{tmp_path}/c1")
    fails = lambda *_: silver.LoadOutcome("customers", "failed", "disk full", 0)
    where = (spark, layout.bronze("customers"), contract, layout, f"{tmp_path}/c2")
    assert dimensions.load_dimension_stream(*where, fails)[-1].status == "failed"
    assert dimensions.load_dimension_stream(*where, silver.load_customers)[-1].status == "success"
    assert silver.read_silver(spark, layout, "customers").count() == 1


def test_named_table_shows_partitions_and_files_written_later(spark, tmp_path):
    path = f"{tmp_path}/mart"
    for year in (2024, 2025):
        spark.range(3).withColumn("year", F.lit(year)).write.mode("append").partitionBy("year").parquet(path)
        tables.register_table(spark, "late_test", "mart", path)
        assert spark.table("late_test.mart").count() == spark.read.parquet(path).count()


def test_credentials_are_removed_from_messages():
    # Made-up credentials.
    for said in ('{"password": "x1y2"}', "'sasl.password': 'x1y2'", "jdbc://user:x1y2@host", "AccountKey=x1y2", "Bearer x1y2"):
        assert "x1y2" not in audit.redact(said), said
