"""Daily marts that catch up run by run (messages are made up for the tests)."""

from __future__ import annotations

import json
from datetime import date, datetime

from retail_marts.contracts import DEFAULT_CONTRACTS
from retail_marts.plans.silver import Layout
from retail_marts.streaming import daily_marts, topics

CONTRACT = DEFAULT_CONTRACTS["transactions"]


def _send(spark, folder, *lines):
    rows = [(None, json.dumps({"transaction_id": t, "quantity": 1, "price": p, "transaction_date": d}).encode(), "transactions", 0, i, datetime(2024, 1, 1), 0)
            for i, (t, p, d) in enumerate(lines)]
    spark.createDataFrame(rows, topics.TOPIC_SCHEMA).write.mode("append").parquet(folder)


def test_each_run_recalculates_only_the_dates_of_new_rows(spark, tmp_path):
    layout, topic = Layout(str(tmp_path / "root")), str(tmp_path / "topic")

    def run():
        rows = daily_marts.catch_up(spark, topics.topic_stream(spark, path=topic), CONTRACT, layout, layout.checkpoint("daily")).collect()
        return {r.mart: tuple(r)[1:] for r in rows}

    def stored(mart):
        return {r[0]: r[1] for r in daily_marts.read_daily_mart(spark, layout, mart).collect()}

    _send(spark, topic, ("T1", 1.0, "2024-01-05"), ("T2", 2.0, "2024-02-01"), ("T3", 4.0, None), (None, 9.0, "2024-03-01"))
    assert run() == dict.fromkeys(("revenue_by_day", "daily_transaction_volume"), (3, 3, date(2024, 1, 5)))
    # A stored value that no run touches stays as it is, even a wrong one.
    wrong = daily_marts.read_daily_mart(spark, layout, "revenue_by_day").replace(2.0, 99.0, "daily_revenue")
    daily_marts.tables.write_versioned(wrong, layout.gold("revenue_by_day"))
    _send(spark, topic, ("T4", 8.0, "2024-01-05"), ("T5", 16.0, None), ("T5", 16.0, None))
    assert run() == dict.fromkeys(("revenue_by_day", "daily_transaction_volume"), (3, 2, date(2024, 1, 5)))
    assert stored("revenue_by_day") == {date(2024, 1, 5): 9.0, date(2024, 2, 1): 99.0, None: 36.0}
    assert stored("daily_transaction_volume") == {date(2024, 1, 5): 2, date(2024, 2, 1): 1, None: 3}
    before = daily_marts.tables.committed_versions(spark, layout.gold("revenue_by_day"))
    assert run() == {} and daily_marts.tables.committed_versions(spark, layout.gold("revenue_by_day")) == before


def test_a_run_with_only_rejected_rows_changes_nothing(spark, tmp_path):
    layout, topic = Layout(str(tmp_path / "root")), str(tmp_path / "topic")
    _send(spark, topic, (None, 9.0, "2024-03-01"))
    source = topics.topic_stream(spark, path=topic)
    assert daily_marts.catch_up(spark, source, CONTRACT, layout, layout.checkpoint("daily")).collect() == []
    assert daily_marts.read_daily_mart(spark, layout, "revenue_by_day") is None
