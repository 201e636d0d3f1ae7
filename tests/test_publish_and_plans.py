"""Mart publishing (partitioned years, reruns, missing KPIs) and plan shape checks."""

from __future__ import annotations

import datetime as dt
import uuid


from retail_marts.operators import kpis
from retail_marts.plans import marts, reports
from retail_marts.sources import landing, tables


def test_publish_replaces_only_written_years(spark):
    path = f"{tables.work_root(spark)}/mart-{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([(dt.date(2024, 5, 1), 1.0), (dt.date(2025, 5, 1), 2.0), (None, 3.0)],
                                  "transaction_date date, daily_revenue double")
    marts.publish_mart(first, path, "transaction_date")
    second = spark.createDataFrame([(dt.date(2025, 6, 1), 9.0)], "transaction_date date, daily_revenue double")
    marts.publish_mart(second, path, "transaction_date")
    got = sorted((r.transaction_date or dt.date.min, r.daily_revenue)
                 for r in marts.read_mart(spark, path, ["transaction_date", "daily_revenue"]).collect())
    assert got == [(dt.date.min, 3.0), (dt.date(2024, 5, 1), 1.0), (dt.date(2025, 6, 1), 9.0)]


def test_publish_reports_missing_and_is_repeatable(spark, small):
    root = f"{tables.work_root(spark)}/gold-{uuid.uuid4().hex[:8]}"
    inputs = reports.silver_inputs(spark, small)
    plan = {"total_revenue": None, "revenue_by_day": "transaction_date", "no_such_kpi": None}
    first = {r.mart: (r.status, r.rows) for r in marts.publish_all(spark, inputs, root, plan=plan).collect()}
    assert first["no_such_kpi"] == ("missing", 0) and first["total_revenue"] == ("written", 1)
    def rows():
        return sorted(str(tuple(r)) for r in spark.read.parquet(f"{root}/revenue_by_day").collect())

    before = rows()
    marts.publish_all(spark, inputs, root, plan=plan)
    assert rows() == before


def test_kpi_plans_have_no_python_udf_or_cartesian_product(spark, small):
    inputs = reports.silver_inputs(spark, small)
    for name in kpis.KPIS:
        plan = kpis.compute_kpi(name, inputs)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{name}: {bad}"


def test_scans_prune_columns(spark, small):
    plan = reports.total_revenue(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan or "struct<value:binary>" in plan


def test_session_sizing():
    from retail_marts import session
    assert session.shuffle_partitions(8, 0.1) == 24
    assert session.shuffle_partitions(4000, 100_000) == 512_001
    assert session.recommended_conf(8, 1)["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_registered_mart_reads_by_name(spark):
    root = f"{tables.work_root(spark)}/named-{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(dt.date(2024, 5, 1), 1.0), (None, 3.0)], "transaction_date date, daily_revenue double")
    marts.publish_mart(df, f"{root}/revenue_by_day", "transaction_date")
    for _ in range(2):  # registering twice changes nothing
        marts.register_marts(spark, root, "gold_test", {"revenue_by_day": "transaction_date"})
    assert spark.table("gold_test.revenue_by_day").count() == 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_facts_parse_each_payload_once(spark, small):
    plan = _plan(reports.silver_transactions(spark, small))
    assert plan.count("from_json(") == 1, plan


def test_numbers_and_dates_are_parsed_without_variants(spark, small):
    plan = _plan(reports.silver_transactions(spark, small))
    assert "StructField(order_id,VariantType" in plan
    for name in ("quantity", "price", "transaction_date"):
        assert f"StructField({name},VariantType" not in plan, name


def test_landing_lines_are_parsed_where_they_are_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,v\n1,x\n")
    default = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        plan = _plan(landing.number_lines(landing.read_landing_files(spark, str(tmp_path))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", default)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_landing_headers_join_by_broadcast(spark, small):
    plan = _plan(reports.customer_records(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_marts_of_customers_and_orders_do_not_shuffle_their_rollup_again(spark):
    day = dt.date(2024, 1, 31)
    orders = [("o1", "c1", day), ("o1", "c1", day), ("o1", "c2", day), ("o2", None, dt.date(2024, 2, 1)), (None, "c1", None), ("o3", "c1", day)]
    silver = {
        "o": spark.createDataFrame(orders, "order_id string, customer_id string, order_date date"),
        "t": spark.createDataFrame([("t1", "o1", "p1", 2, 1.5, day, 3.0), ("t2", "o2", None, 1, 1.0, None, 1.0), ("t3", None, "p1", 1, 2.0, day, 2.0)],
                                   "transaction_id string, order_id string, product_id string, quantity int, price double, transaction_date date, total_price double"),
        "c": spark.createDataFrame([], "customer_id string, join_date date"),
        "p": spark.createDataFrame([], "product_id string, category string, price double"),
    }
    rollups = kpis.Rollups(silver)
    try:
        built = rollups.marts()
        for name in ("revenue_by_customer", "monthly_active_customers"):
            built[name]().count()  # fills the rollups that the other marts read
        for name in ("orders_per_customer", "first_order_per_customer", "repeat_customers", "total_orders"):
            assert "hashpartitioning" not in _plan(built[name]()).split("InMemoryTableScan")[0], name
        for name in ("orders_per_customer", "first_order_per_customer", "repeat_customers", "total_orders", "monthly_active_customers",
                     "monthly_orders", "daily_orders_and_customers", "revenue_by_customer", "revenue_by_day"):
            expected = kpis.compute_kpi(name, silver)
            assert sorted(map(str, built[name]().select(*expected.columns).collect())) == sorted(map(str, expected.collect())), name
    finally:
        rollups.release()
