"""Streams that run on while fields are added, records are sent again or come late (messages are made up for the tests)."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from retail_marts.contracts import DEFAULT_CONTRACTS
from retail_marts.plans import jobs, report_sql
from retail_marts.plans.silver import Layout
from retail_marts.streaming import active_customers, new_fields, resent, topics
from tests.compare import FEEDS, assert_same_rows, duckdb_rows

ORDERS, TRANSACTIONS = DEFAULT_CONTRACTS["orders"], DEFAULT_CONTRACTS["transactions"]
START = datetime(2024, 1, 1)


def _send(spark, folder, *payloads, hour=0):
    rows = [(None, (p if isinstance(p, str) else json.dumps(p)).encode(), "topic", 0, i, START + timedelta(hours=hour + i), 0) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, topics.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["orders_live_new_fields", "resent_transactions_live", "active_customers_rolling"])
def test_live_jobs_match_sql(spark, data_root, name, folder):
    expected = duckdb_rows(f"{data_root}/{folder}", getattr(report_sql, f"{name.upper()}_SQL"), FEEDS)
    assert_same_rows(getattr(jobs, name)(spark, f"{data_root}/{folder}").collect(), expected, name)


def test_a_new_field_is_stored_from_the_first_message_that_has_it(spark, tmp_path):
    layout, topic = Layout(str(tmp_path / "root")), str(tmp_path / "topic")

    def start():
        return new_fields.start_open_load(spark, topics.topic_stream(spark, path=topic), ORDERS, layout, layout.checkpoint("open"))

    _send(spark, topic, {"order_id": "A", "gift": None}, {"gift": "lost", "order_id": None})
    load = start()
    load.query.processAllAvailable()
    _send(spark, topic, {"order_id": "B", "status": "NEW", "Status": "sent", "a b": 1.50}, hour=5)  # while it runs
    assert load.drain().status == "success"
    _send(spark, topic, '{"order_id": "C", "a_b": {"x": [1, 2.0]}, "Status": "", "message_time": true}', hour=9)
    assert start().drain().status == "success"  # after a restart
    fields = new_fields.known_fields(spark, layout, "orders")
    assert set(fields) == {"Status", "a b", "a_b", "message_time"}
    rows = {r.order_id: r.asDict() for r in new_fields.read_open_table(spark, layout, ORDERS).collect()}
    assert {k: [r[fields[f]] for f in ("Status", "a b", "a_b", "message_time")] for k, r in rows.items()} == {
        "A": [None] * 4, "B": ["sent", "1.5", None, None], "C": ["", None, '{"x":[1,2.0]}', "true"]}
    assert rows["B"]["status"] == "NEW"
    report = {r.field_name: tuple(r)[1:] for r in new_fields.field_report(spark, layout, ORDERS).collect()}
    assert report["Status"] == (False, 2, START + timedelta(hours=5)) and report["order_id"] == (True, 3, START)
    assert report["customer_id"] == (True, 0, None) and "gift" not in report


def test_columns_that_differ_in_case_or_signs_only_get_names_of_their_own():
    assert new_fields.column_names(["Status", "a b", "a-b", "", "é"], {"status"}) == {"": "_", "Status": "Status_2", "a b": "a_b", "a-b": "a_b_2", "é": "é"}


def _line(key, price=1.0, **more):
    return {"transaction_id": key, "quantity": 1, "price": price, "transaction_date": "2024-01-05", **more}


def test_resent_lines_are_reported_once_across_batches_and_restarts(spark, tmp_path):
    topic, alerts, checkpoint = (str(tmp_path / n) for n in ("topic", "alerts", "checkpoint"))

    def run():
        query = resent.start_resent_alerts(topics.topic_stream(spark, path=topic), TRANSACTIONS, alerts, checkpoint)
        query.processAllAvailable()
        query.stop()
        return sorted(tuple(r) for r in resent.read_alerts(spark, alerts, TRANSACTIONS).collect())

    _send(spark, topic, _line("once"), _line("later"), _line("twice"), _line("twice", extra=1), _line(None), _line(None), _line("zero", 0.0))
    assert run() == [("twice", "copy")]
    _send(spark, topic, _line("later", 2.0), _line("twice"), _line("zero", -0.0), hour=900)
    assert run() == [("later", "conflict"), ("twice", "copy"), ("zero", "copy")]
    _send(spark, topic, _line("later"), _line("later", 3.0), _line("twice", None), hour=2000)
    assert run() == [("later", "conflict"), ("later", "copy"), ("twice", "conflict"), ("twice", "copy"), ("zero", "copy")]
    assert run() == run()


def test_active_customers_of_any_split_equal_a_plain_count(spark, tmp_path):
    orders = [("c%d" % (i * i % 7), date(2024, 1, 1) + timedelta(days=i * 5 % 83)) for i in range(60)]
    expected = {(d, *[len({c for c, o in orders if d - timedelta(days=n) < o <= d}) for n in (1, 7, 28)]) for _, d in orders}
    topic, store, mart, checkpoint = (str(tmp_path / n) for n in ("topic", "store", "mart", "checkpoint"))

    def run():
        active_customers.catch_up(spark, topics.topic_stream(spark, path=topic), ORDERS, store, mart, checkpoint)
        return {tuple(r) for r in active_customers.read_active_customers(spark, mart).collect()}

    for part in (orders[::3], orders[1::3], orders[2::3]):
        _send(spark, topic, *[{"order_id": f"o{i}", "customer_id": c, "order_date": str(d)} for i, (c, d) in enumerate(part)],
              {"order_id": "x", "customer_id": None, "order_date": "2024-01-02"}, {"order_id": None, "customer_id": "c", "order_date": "2024-01-02"})
        found = run()
    assert found == expected == run()
