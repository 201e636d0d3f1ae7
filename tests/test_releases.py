"""Marts published as releases (rows are made up for the tests)."""

from __future__ import annotations

import pytest

from retail_marts.operators import kpis
from retail_marts.plans import releases


def _inputs(spark, lines):
    t = spark.createDataFrame([(f"t{i}", "o", "p", 1, 2.0, None) for i in range(lines)],
                              "transaction_id string, order_id string, product_id string, quantity int, price double, transaction_date date")
    return {"t": kpis.line_totals(t), "o": spark.createDataFrame([], "order_id string, customer_id string, product_id string, order_date date, status string"),
            "c": spark.createDataFrame([], "customer_id string, name string, email string, join_date date"),
            "p": spark.createDataFrame([], "product_id string, product_name string, category string, price double")}


def test_readers_see_whole_releases_only(spark, tmp_path):
    root = str(tmp_path / "gold")

    def read():
        release = releases.current_release(spark, root)
        return release.number, release.mart("total_transactions").first()[0], release.mart("total_revenue").first()[0]

    assert releases.current_release(spark, root) is None
    releases.publish_release(spark, _inputs(spark, 3), root)
    assert read() == (1, 3, 6.0)
    held = releases.current_release(spark, root)
    assert set(held.paths) == set(kpis.KPIS) and held.mart("monthly_orders").count() == 0
    broken = {**_inputs(spark, 5), "c": spark.range(1)}
    report = {r.mart: r.status for r in releases.publish_release(spark, broken, root).collect()}
    assert report["total_customers"] == "failed" and report["total_revenue"] == "written"
    assert read() == (1, 3, 6.0)
    releases.publish_release(spark, _inputs(spark, 5), root)
    assert read() == (2, 5, 10.0) and held.mart("total_revenue").first()[0] == 6.0
    releases.go_back(spark, root)
    assert read() == (1, 3, 6.0)
    with pytest.raises(ValueError):
        releases.go_back(spark, root)
    releases.current_release(spark, root).name_views()
    assert spark.sql("SELECT total_revenue FROM total_revenue").first()[0] == 6.0
    releases.publish_release(spark, _inputs(spark, 1), root)
    assert read() == (3, 1, 2.0)
