"""Replaying a micro-batch or re-running a load with the same input adds nothing."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from retail_marts.contracts import DEFAULT_CONTRACTS
from retail_marts.plans import silver
from retail_marts.plans.silver import Layout
from retail_marts.sources import tables
from retail_marts.streaming import facts

ORDERS = DEFAULT_CONTRACTS["orders"]
CUSTOMERS = DEFAULT_CONTRACTS["customers"]


def _layout(spark):
    return Layout(f"{tables.work_root(spark)}/replay-{uuid.uuid4().hex[:8]}")


def test_replayed_fact_batch_adds_no_rows(spark):
    layout = _layout(spark)
    batch = spark.createDataFrame([("O1", "C1", "P1", dt.date(2025, 1, 1), "PLACED"),
                                   ("O1", "C1", "P1", dt.date(2025, 1, 1), "SHIPPED"),
                                   (None, None, None, None, None)], ORDERS.schema.simpleString().replace("not null", ""))
    log = facts.BatchLog()
    writer = facts.batch_writer(ORDERS, layout, log)
    writer(batch, 7)
    writer(batch, 7)  # the same micro-batch replayed after a failure
    silver_rows = facts.read_fact_table(spark, layout.silver("orders"), ORDERS)
    assert silver_rows.count() == 2
    assert spark.read.parquet(layout.quarantine("orders")).count() == 1
    metrics = {r.metric: r.value for r in spark.read.parquet(layout.metrics("orders")).where(
        F.col("column_name").isNull()).collect()}
    assert metrics == {"row_count": 3, "duplicate_primary_keys": 1}


def test_rerunning_a_dimension_load_changes_nothing(spark):
    layout = _layout(spark)
    landed = dt.datetime(2025, 1, 1)
    records = spark.createDataFrame([
        ("C1", "Ada", "ada@example.com", dt.date(2025, 1, 5), None, "f1.csv", 2, landed, landed),
        ("C1", "Ada", None, dt.date(2025, 1, 5), None, "f1.csv", 3, landed, landed),
        (None, "Nobody", None, None, None, "f1.csv", 4, landed, landed),
    ], "customer_id string, name string, email string, join_date date, _rescued_data string, "
       "_source_file string, _line_no int, _landed_at timestamp, _ingest_time timestamp")
    first = silver.load_customers(spark, records, CUSTOMERS, layout)
    snapshot = sorted(str(tuple(r)) for r in silver.read_silver(spark, layout, "customers").collect())
    second = silver.load_customers(spark, records, CUSTOMERS, layout)
    assert (first.status, first.record_count, second.status) == ("success", 3, "success")
    assert sorted(str(tuple(r)) for r in silver.read_silver(spark, layout, "customers").collect()) == snapshot
    assert snapshot == [str(("C1", "Ada", None, dt.date(2025, 1, 5)))]  # the later line blanked the email
