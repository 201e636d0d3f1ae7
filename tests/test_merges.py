"""SCD1, SCD2 and expire-or-insert merges on a small hand-written product fixture."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from retail_marts.contracts import DEFAULT_CONTRACTS
from retail_marts.operators import scd

T0, T1 = datetime(2025, 1, 1), datetime(2025, 2, 1)
COLS = "product_id string, product_name string, category string, price double"
START = [("P0001", "Kettle", "Home", 20.0), ("P0002", "Laptop", "Tech", 750.0),
         ("P0003", "Cable", "Tech", 10.0), ("P0004", "Sample", None, None)]
BATCH = [("P0001", "Kettle", "Home", 25.0), ("P0002", "Laptop", "Tech", 750.0),
         ("P0004", "Sample", "Promo", None), ("P0005", "Mug", "Home", 6.0)]
KEYS, VALUES = ["product_id"], ["product_name", "category", "price"]


def _batch(spark, rows, clock):
    return spark.createDataFrame(rows, COLS).withColumn("_clock", F.lit(clock))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_scd1_overwrites_inserts_and_keeps(spark):
    target = spark.createDataFrame(START, COLS)
    merged = scd.scd1_upsert(target, spark.createDataFrame(BATCH, COLS), KEYS)
    got = {r.product_id: r for r in merged.collect()}
    assert len(got) == 5
    assert got["P0001"].price == 25.0 and got["P0004"].category == "Promo" and got["P0003"].price == 10.0
    again = scd.scd1_upsert(merged, spark.createDataFrame(BATCH, COLS), KEYS)
    assert _rows(again) == _rows(merged)


def test_scd2_closes_changed_versions_only(spark):
    first = scd.scd2_history(_batch(spark, START, T0), KEYS, VALUES, "_clock")
    merged = scd.scd2_history(_batch(spark, BATCH, T1), KEYS, VALUES, "_clock", existing=first)
    rows = merged.collect()
    assert len(rows) == 7 and sum(r.is_current for r in rows) == 5
    by_key = {}
    for r in rows:
        by_key.setdefault(r.product_id, []).append(r)
    p1 = sorted(by_key["P0001"], key=lambda r: r.is_current)
    assert (p1[0].price, p1[0].is_current, p1[0].updated_at) == (20.0, False, T1)
    assert (p1[1].price, p1[1].is_current, p1[1].updated_at) == (25.0, True, T1)
    assert [(r.is_current, r.updated_at) for r in by_key["P0002"]] == [(True, T0)]
    assert [(r.is_current, r.updated_at) for r in by_key["P0003"]] == [(True, T0)]
    assert sorted((r.category is None, r.is_current) for r in by_key["P0004"]) == [(False, True), (True, False)]
    assert [(r.is_current, r.updated_at) for r in by_key["P0005"]] == [(True, T1)]
    # Merging the same batch again changes nothing.
    again = scd.scd2_history(_batch(spark, BATCH, T1), KEYS, VALUES, "_clock", existing=merged)
    assert _rows(again) == _rows(merged)


def test_scd2_one_pass_equals_batch_by_batch(spark):
    both = _batch(spark, START, T0).unionByName(_batch(spark, BATCH, T1))
    one_pass = scd.scd2_history(both, KEYS, VALUES, "_clock")
    stepwise = scd.scd2_history(_batch(spark, BATCH, T1), KEYS, VALUES, "_clock",
                                existing=scd.scd2_history(_batch(spark, START, T0), KEYS, VALUES, "_clock"))
    assert _rows(one_pass) == _rows(stepwise)


def test_expire_or_insert_literal_behaviour(spark):
    first = scd.scd2_expire_or_insert(_batch(spark, START, T0), KEYS, VALUES, "_clock")
    merged = scd.scd2_expire_or_insert(_batch(spark, BATCH, T1), KEYS, VALUES, "_clock", existing=first)
    rows = merged.collect()
    assert len(rows) == 5 and sum(r.is_current for r in rows) == 2
    current = {r.product_id for r in rows if r.is_current}
    assert current == {"P0003", "P0005"}
    again = scd.scd2_expire_or_insert(_batch(spark, BATCH, T1), KEYS, VALUES, "_clock", existing=merged)
    rows = again.collect()
    assert len(rows) == 8 and sum(r.is_current for r in rows) == 4
    one_pass = scd.scd2_expire_or_insert(
        _batch(spark, START, T0).unionByName(_batch(spark, BATCH, T1)), KEYS, VALUES, "_clock")
    assert _rows(one_pass) == _rows(merged)


def test_latest_per_key_with_a_hot_key(spark):
    # One key holds a third of all rows; the latest row must still win exactly.
    rows = [("HOT", i, f"v{i}") for i in range(3000)] + [(f"K{i}", 1, f"w{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, seq int, v string").repartition(8)
    latest = {r.k: r.v for r in scd.latest_per_key(df, ["k"], ["seq"], ["v"]).collect()}
    assert latest["HOT"] == "v2999" and len(latest) == 6001


def test_null_key_never_matches_in_scd1(spark):
    target = spark.createDataFrame([(None, "a", None, None)], COLS)
    source = spark.createDataFrame([(None, "b", None, None)], COLS)
    assert len(scd.scd1_upsert(target, source, KEYS).collect()) == 2


@pytest.mark.parametrize("table", ["customers", "products"])
def test_contract_value_columns(table):
    c = DEFAULT_CONTRACTS[table]
    assert c.keys[0] not in c.value_columns and len(c.value_columns) == 3
