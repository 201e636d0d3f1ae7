"""The sales fact on hand-written rows (all made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from retail_marts.operators import scd, star_schema

LINES = "transaction_id string, order_id string, product_id string, quantity int, price double, transaction_date date"
DAY = date(2024, 3, 10)


def _fact(spark, lines):
    orders = spark.createDataFrame([("O1", "C1"), ("O2", "C9"), ("O3", None)], "order_id string, customer_id string")
    customers = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    batches = spark.createDataFrame([
        ("P1", "toys", 1.0, datetime(2024, 3, 1, 23)), ("P1", "toys", 1.0, datetime(2024, 3, 5)), ("P1", "games", 2.0, datetime(2024, 3, 10, 8)),
        ("P1", None, 3.0, datetime(2024, 3, 10, 20)), ("P2", "late", 9.0, datetime(2024, 4, 1)),
    ], "product_id string, category string, price double, clock timestamp")
    versions = scd.version_periods(batches, ["product_id"], ["category", "price"], "clock")
    rows = star_schema.sales_fact(spark.createDataFrame(lines, LINES), orders, customers, versions).collect()
    return {r.transaction_id: tuple(r)[1:] for r in rows}, versions, len(rows)


def test_each_line_takes_the_version_in_force_and_known_keys_only(spark):
    fact, versions, n = _fact(spark, [
        ("T1", "O1", "P1", 1, 5.0, date(2024, 2, 28)), ("T2", "O1", "P1", 1, 5.0, date(2024, 3, 1)), ("T3", "O2", "P1", 2, 5.0, date(2024, 3, 9)),
        ("T4", "O3", "P1", 1, 5.0, DAY), ("T5", "O9", "P1", 1, 5.0, date(2025, 1, 1)), ("T6", None, "P1", 1, None, None),
        ("T7", "O1", "P2", 1, 5.0, DAY), ("T8", "O1", "P9", None, 5.0, DAY), ("T9", "O1", None, 1, 5.0, DAY)])
    first, last = datetime(2024, 3, 1, 23), datetime(2024, 3, 10, 20)
    none = (None, None)
    assert n == 9 and fact == {
        "T1": ("O1", "C1", "P1", None, date(2024, 2, 28), 1, 5.0, *none), "T2": ("O1", "C1", "P1", first, date(2024, 3, 1), 1, 5.0, "toys", 1.0),
        "T3": ("O2", None, "P1", first, date(2024, 3, 9), 2, 5.0, "toys", 1.0), "T4": ("O3", None, "P1", last, DAY, 1, 5.0, None, 3.0),
        "T5": ("O9", None, "P1", last, date(2025, 1, 1), 1, 5.0, None, 3.0), "T6": (None, None, "P1", None, None, 1, None, *none),
        "T7": ("O1", "C1", "P2", None, DAY, 1, 5.0, *none), "T8": ("O1", "C1", None, None, DAY, None, 5.0, *none),
        "T9": ("O1", "C1", None, None, DAY, 1, 5.0, *none)}
    periods = [tuple(r) for r in versions.where("product_id = 'P1'").orderBy("starts_at").select("starts_at", "ends_at").collect()]
    assert periods == [(first, datetime(2024, 3, 10, 8)), (datetime(2024, 3, 10, 8), last), (last, None)]


def test_no_lines_no_facts(spark):
    assert _fact(spark, [])[2] == 0


def test_a_date_is_described_once(spark):
    fact = spark.createDataFrame([(DAY,), (DAY,), (None,)], "transaction_date date")
    assert [tuple(r) for r in star_schema.date_dimension(fact).collect()] == [(DAY, 2024, 1, 3, 10, True)]
    assert star_schema.date_dimension(fact).where(F.col("date").isNull()).isEmpty()
