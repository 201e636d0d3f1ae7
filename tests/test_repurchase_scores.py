"""Repurchase scores rank customers and never see the quarter they predict."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from retail_marts.operators import insights
from retail_marts.plans import reports

QUARTER = date(2025, 10, 1)


def _chance(rows, value) -> float:
    """How often a customer who ordered again has the higher value; ties count half."""
    again, not_again = ([value(r) for r in rows if r.ordered_again is x] for x in (True, False))
    return sum((a > b) + (a == b) / 2 for a in again for b in not_again) / (len(again) * len(not_again))


def test_scores_rank_customers_and_ignore_later_orders(spark, medium):
    orders = reports.silver_orders(spark, medium).persist()
    rows = insights.repurchase_scores(orders, QUARTER).collect()
    assert len(rows) == orders.where((F.col("order_date") < QUARTER) & F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert all(0 <= r.score <= 1 for r in rows)
    assert _chance(rows, lambda r: r.score) >= _chance(rows, lambda r: r.orders_before) - 0.05
    without = {r.customer_id: r.score for r in insights.repurchase_scores(orders.where(F.col("order_date") < QUARTER), QUARTER).collect()}
    assert all(abs(r.score - without[r.customer_id]) < 1e-6 for r in rows)
    orders.unpersist()


def test_without_both_outcomes_every_score_is_even(spark):
    orders = spark.createDataFrame([("C1", "O1", date(2025, 1, 5)), (None, "O2", date(2025, 1, 5))], "customer_id string, order_id string, order_date date")
    assert [tuple(r) for r in insights.repurchase_scores(orders, QUARTER).collect()] == [("C1", 1, False, 0.5)]
