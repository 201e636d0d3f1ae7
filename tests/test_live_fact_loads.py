"""Always-on fact loads: stopped and restarted without loss or repeats, and audited when they fail; stored quarantine."""

from __future__ import annotations

from retail_marts.operators import audit
from retail_marts.plans import jobs, reports
from retail_marts.plans.silver import Layout
from retail_marts.sources import tables
from retail_marts.streaming import facts, topics


def test_every_message_is_appended_or_quarantined(spark, small):
    for row in jobs.facts_live_load(spark, small).collect():
        assert row.messages == row.appended + row.quarantined > 0
        assert row.appended == getattr(reports, f"silver_{row.table_name}")(spark, small).count()


def test_restarted_load_takes_up_only_new_messages(spark, small, tmp_path):
    contract, layout, topic = reports.contracts(spark, small)["orders"], Layout(f"{tmp_path}/lake"), f"{tmp_path}/topic"
    first, second = spark.read.parquet(f"{small}/order_messages.parquet").randomSplit([0.5, 0.5], seed=1)

    def load():
        return facts.start_fact_load(spark, topics.topic_stream(spark, path=topic), contract, layout, f"{tmp_path}/checkpoint")

    tables.append_table(first, topic)
    running = load()
    assert running.query.isActive
    assert running.drain().record_count == first.count()
    tables.append_table(second, topic)
    assert load().drain().record_count == second.count()
    assert load().drain().record_count == 0
    assert facts.read_fact_table(spark, layout.silver("orders"), contract).count() == reports.silver_orders(spark, small).count()


def test_failed_load_is_audited(spark, small, tmp_path):
    contract, layout = reports.contracts(spark, small)["orders"], Layout(f"{tmp_path}/lake")
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "broken.parquet").write_text("not a Parquet file")  # made up for the test
    source = topics.topic_stream(spark, path=f"{tmp_path}/topic")
    assert facts.start_fact_load(spark, source, contract, layout, f"{tmp_path}/checkpoint").drain().status == "failed"
    assert [r.status for r in audit.read_audit(spark, layout.audit).collect()] == ["failed"]


def test_quarantined_rows_are_stored_and_listed(spark, small):
    stored, derived = (sorted(map(str, plans.quarantine_split(spark, small).collect())) for plans in (jobs, reports))
    assert stored == derived and stored
