"""The end-to-end refresh keeps going when a stage fails, and audits the failure."""

from __future__ import annotations

import os
import uuid

from retail_marts.operators import audit
from retail_marts.plans import jobs
from retail_marts.plans.silver import Layout
from retail_marts.sources import tables


def test_failed_stage_is_audited_and_later_stages_run(spark, small):
    layout = Layout(f"{tables.work_root(spark)}/refresh-{uuid.uuid4().hex[:8]}")
    landing = os.path.join(layout.root.removeprefix("file:"), "landing", "customers")
    os.makedirs(landing)
    # A made-up landing file for the test.
    with open(os.path.join(landing, "customers_20250101_s000.csv"), "w", encoding="utf-8") as f:
        f.write("customer_id,name,email,join_date\nC1,Ada,ada@example.com,2025-01-05\nC2,Bo,,2025-03-02\n")
    report = {r.mart: r for r in jobs.scheduled_refresh(
        spark, small, layout, {"customers": landing, "products": f"{layout.root}/landing/missing"}).collect()}
    assert {r.status for r in report.values()} == {"written"}
    assert report["total_customers"].rows == 1
    assert spark.read.parquet(f"{layout.root}/gold/total_customers").first()[0] == 2
    assert spark.read.parquet(f"{layout.root}/gold/total_products").first()[0] == 0
    log = {(r.table_name, r.status) for r in audit.read_audit(spark, layout.audit).collect()}
    assert ("bronze_products", "failed") in log and ("customers", "success") in log
    assert ("orders", "success") in log and ("transactions", "success") in log
    assert spark.table("silver.customers").count() == 2
    assert spark.table("silver.orders").count() == spark.read.parquet(layout.silver("orders")).count()
    assert spark.table("gold.total_revenue").count() == 1
