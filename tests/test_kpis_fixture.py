"""KPIs on a small hand-written star fixture with known answers: a customer without orders,
a re-sent order, an unknown order and product, a NULL category, a NULL quantity and the same
month in two years. Also checks the summing laws and the shared-rollup marts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_marts.operators import kpis, star
from tests.compare import assert_same_rows

D = dt.date


@pytest.fixture(scope="module")
def silver(spark):
    c = spark.createDataFrame([
        ("C0001", "Ada", "ada@example.com", D(2025, 1, 5)), ("C0002", "Bo", None, D(2025, 1, 20)),
        ("C0003", "Cy", "cy@example.com", D(2025, 3, 2)), ("C0004", "Di", "di@example.com", D(2026, 1, 11)),
    ], "customer_id string, name string, email string, join_date date")
    p = spark.createDataFrame([
        ("P0001", "Kettle", "Home", 20.0), ("P0002", "Laptop", "Tech", 750.0),
        ("P0003", "Cable", "Tech", 10.0), ("P0004", "Sample", None, None),
    ], "product_id string, product_name string, category string, price double")
    o = spark.createDataFrame([
        ("O000001", "C0001", "P0001", D(2025, 3, 10), "DELIVERED"),
        ("O000002", "C0001", "P0002", D(2025, 3, 10), "DELIVERED"),
        ("O000003", "C0002", "P0003", D(2025, 7, 17), "PLACED"),
        ("O000003", "C0002", "P0003", D(2025, 7, 17), "SHIPPED"),
        ("O000004", "C0001", "P0001", D(2025, 7, 17), "DELIVERED"),
        ("O000005", "C0003", "P0004", D(2026, 3, 1), "SHIPPED"),
    ], "order_id string, customer_id string, product_id string, order_date date, status string")
    t = spark.createDataFrame([
        ("T000001", "O000001", "P0001", 2, 20.0, D(2025, 3, 10)),
        ("T000002", "O000001", "P0003", 1, 10.0, D(2025, 3, 10)),
        ("T000003", "O000003", "P0003", 3, 9.5, D(2025, 7, 17)),
        ("T000004", "O000004", "P0009", 1, 5.0, D(2025, 7, 17)),
        ("T000005", "O000005", "P0004", 2, 4.0, D(2026, 3, 1)),
        ("T000006", "O000002", "P0002", None, 750.0, D(2025, 7, 18)),
        ("T000016", "O000016", "P0002", 5, 740.78, D(2025, 3, 10)),
    ], "transaction_id string, order_id string, product_id string, quantity int, price double, transaction_date date")
    return {"t": kpis.line_totals(t), "o": o, "c": c, "p": p}


EXPECTED = {
    "total_revenue": [(3795.4,)],
    "revenue_by_product": [("P0001", 40.0), ("P0002", 3703.9), ("P0003", 38.5), ("P0004", 8.0), ("P0009", 5.0)],
    "revenue_by_category": [("Home", 40.0), ("Tech", 3742.4), (None, 8.0)],
    "revenue_by_day": [(D(2025, 3, 10), 3753.9), (D(2025, 7, 17), 33.5), (D(2025, 7, 18), None), (D(2026, 3, 1), 8.0)],
    "revenue_by_customer": [("C0001", 55.0), ("C0002", 57.0), ("C0003", 8.0)],
    "revenue_per_order": [("O000001", 50.0), ("O000002", None), ("O000003", 28.5), ("O000004", 5.0),
                          ("O000005", 8.0), ("O000016", 3703.9)],
    "average_order_value": [(759.08,)],
    "total_customers": [(4,)],
    "repeat_customers": [(2,)],
    "first_order_per_customer": [("C0001", D(2025, 3, 10)), ("C0002", D(2025, 7, 17)), ("C0003", D(2026, 3, 1))],
    "total_orders": [(5,)],
    "orders_by_status": [("DELIVERED", 3), ("PLACED", 1), ("SHIPPED", 2)],
    "orders_per_customer": [("C0001", 3), ("C0002", 2), ("C0003", 1)],
    "average_items_per_order": [(2.8,)],
    "total_quantity_sold": [(14,)],
    "best_selling_products": [("P0002", 5), ("P0003", 4), ("P0001", 2), ("P0004", 2), ("P0009", 1)],
    "total_transactions": [(7,)],
    "avg_transaction_price": [(219.897142857,)],
    "daily_transaction_volume": [(D(2025, 3, 10), 3), (D(2025, 7, 17), 2), (D(2025, 7, 18), 1), (D(2026, 3, 1), 1)],
    "total_products": [(4,)],
    "avg_product_price": [(260.0,)],
    "top_categories_by_sales": [("Tech", 3742.4), ("Home", 40.0), (None, 8.0)],
    "product_price_distribution": [("count", 3.0), ("min", 10.0), ("max", 750.0), ("mean", 260.0),
                                   ("stddev", 424.381903)],
    "monthly_revenue_trend": [(2025, 3, 3753.9), (2025, 7, 33.5), (2026, 3, 8.0)],
    "monthly_active_customers": [(2025, 3, 1), (2025, 7, 2), (2026, 3, 1)],
    "new_customers_per_month": [(2025, 1, 2), (2025, 3, 1), (2026, 1, 1)],
    "monthly_orders": [(2025, 3, 2), (2025, 7, 3), (2026, 3, 1)],
    "daily_revenue_growth": [(D(2025, 3, 10), 3753.9, None, None), (D(2025, 7, 17), 33.5, 3753.9, -0.991076),
                             (D(2025, 7, 18), None, 33.5, None), (D(2026, 3, 1), 8.0, None, None)],
    "daily_orders_and_customers": [(D(2025, 3, 10), 2, 1), (D(2025, 7, 17), 3, 2), (D(2026, 3, 1), 1, 1)],
}


def _close_rows(actual, expected, name):
    a = [tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in actual]
    e = [tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in expected]
    assert_same_rows(a, e, name)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_kpi_on_fixture(silver, name):
    _close_rows(kpis.compute_kpi(name, silver).collect(), EXPECTED[name], name)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_rollup_mart_equals_kpi(silver, name):
    rollups = kpis.Rollups(silver)
    try:
        _close_rows(rollups.marts()[name]().collect(), EXPECTED[name], name)
    finally:
        rollups.release()


def test_sorted_kpis_are_ordered(silver):
    rows = kpis.best_selling_products(silver["t"]).collect()
    assert [r.total_quantity for r in rows] == sorted([r.total_quantity for r in rows], reverse=True)


def test_revenue_breakdowns_sum_to_total(silver):
    t = silver["t"]
    total = kpis.total_revenue(t).first()[0]
    for name, col in [("revenue_by_product", "revenue"), ("revenue_by_day", "daily_revenue"),
                      ("revenue_per_order", "order_revenue"), ("monthly_revenue_trend", "monthly_revenue")]:
        assert kpis.compute_kpi(name, silver).agg(F.sum(col)).first()[0] == pytest.approx(total)


def test_reconciliation_and_orphans(silver):
    r = star.revenue_reconciliation(silver["t"], silver["p"], silver["o"]).first()
    assert r.total_revenue == pytest.approx(r.category_revenue + r.unknown_product_revenue)
    assert r.unknown_product_revenue == pytest.approx(5.0) and r.unknown_order_revenue == pytest.approx(3703.9)
    orphans = {x.transaction_id: (x.missing_order, x.missing_product)
               for x in star.orphan_transaction_lines(silver["t"], silver["p"], silver["o"]).collect()}
    assert orphans == {"T000004": (False, True), "T000016": (True, False)}
    no_lines = {x.order_id: x.order_rows for x in star.orders_without_transactions(silver["o"], silver["t"]).collect()}
    assert no_lines == {}
    enriched = star.transaction_lines_enriched(silver["t"], silver["p"], silver["o"]).collect()
    assert sum(1 for x in enriched if x.transaction_id == "T000003") == 2  # its order was sent twice


def test_rounded_line_totals(spark):
    t = spark.createDataFrame([("T1", 19.8449, 3), ("T2", 0.125, 1), ("T3", -0.125, 1), ("T4", None, 2)],
                              "transaction_id string, price double, quantity int")
    got = {r.transaction_id: r.total_price for r in kpis.line_totals_rounded(t).collect()}
    assert got == {"T1": 59.53, "T2": 0.13, "T3": -0.13, "T4": None}
