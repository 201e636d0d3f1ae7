"""Properties of the merges on random batch sequences: the one-pass SCD2 history and the
one-pass expire-or-insert equal applying the batches one at a time; SCD2 keeps exactly
one current row per key."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retail_marts.operators import scd

KEYS, VALUES = ["k"], ["a", "b"]
SCHEMA = "k string, a string, b double, _clock timestamp"
T0 = datetime(2025, 1, 1)

batch_rows = st.dictionaries(
    st.sampled_from(["K1", "K2", "K3"]),
    st.tuples(st.sampled_from(["x", "y", None]), st.sampled_from([1.0, 2.0, None])),
    min_size=1, max_size=3)
sequences = st.lists(batch_rows, min_size=1, max_size=4)


def _frames(spark, seq):
    out = []
    for i, batch in enumerate(seq):
        clock = T0 + timedelta(days=i)
        out.append(spark.createDataFrame([(k, a, b, clock) for k, (a, b) in batch.items()], SCHEMA))
    return out


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seq=sequences)
def test_history_one_pass_equals_stepwise(spark, seq):
    frames = _frames(spark, seq)
    everything = frames[0]
    for f in frames[1:]:
        everything = everything.unionByName(f)
    one_pass = scd.scd2_history(everything, KEYS, VALUES, "_clock")
    stepwise = None
    for f in frames:
        stepwise = scd.scd2_history(f, KEYS, VALUES, "_clock", existing=stepwise)
        stepwise = spark.createDataFrame(stepwise.collect(), stepwise.schema)
    assert _rows(one_pass) == _rows(stepwise)
    current = one_pass.where(F.col("is_current")).groupBy("k").count().collect()
    assert all(r["count"] == 1 for r in current)
    assert {r.k for r in current} == {k for batch in seq for k in batch}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seq=sequences)
def test_expire_or_insert_one_pass_equals_stepwise(spark, seq):
    frames = _frames(spark, seq)
    everything = frames[0]
    for f in frames[1:]:
        everything = everything.unionByName(f)
    one_pass = scd.scd2_expire_or_insert(everything, KEYS, VALUES, "_clock")
    stepwise = None
    for f in frames:
        stepwise = scd.scd2_expire_or_insert(f, KEYS, VALUES, "_clock", existing=stepwise)
        stepwise = spark.createDataFrame(stepwise.collect(), stepwise.schema)
    assert _rows(one_pass) == _rows(stepwise)
