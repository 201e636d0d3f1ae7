"""Merges into keyed tables rewrite only the buckets that hold their keys."""

from __future__ import annotations

from retail_marts.operators import scd
from retail_marts.sources import tables


def _merge(spark, root, rows):
    batch = spark.createDataFrame(rows, "k string, at int, v string")
    return tables.merge_keyed(batch, root, ["k"], lambda current: scd.upsert_latest(current, batch, ["k"], ["at"], ["v"]))


def test_one_key_rewrites_one_bucket(spark, tmp_path):
    root = str(tmp_path / "t")
    assert len(_merge(spark, root, [(f"K{i}", 1, "old") for i in range(200)])) == 8
    before = tables.bucket_folders(spark, root)
    touched = _merge(spark, root, [("K7", 2, "new"), ("K7", 0, "late")])
    after = tables.bucket_folders(spark, root)
    assert len(touched) == 1 and {b for b in after if after[b] != before[b]} == set(touched)
    rows = {r.k: (r.at, r.v) for r in tables.read_keyed(spark, root).collect()}
    assert len(rows) == 200 and rows.pop("K7") == (2, "new") and set(rows.values()) == {(1, "old")}
    tables.register_keyed(spark, "keyed_test", "t", root)
    assert spark.table("keyed_test.t").count() == 200 and spark.table("keyed_test.t").where("k = 'K7'").first().v == "new"


def test_a_failed_merge_leaves_the_table_as_it_was(spark, tmp_path):
    root = str(tmp_path / "t")
    _merge(spark, root, [("A", 1, "a"), ("B", 1, "b")])
    folder = tmp_path / "t" / "v=000002" / "_bucket=0"  # what a write that never committed leaves behind
    folder.mkdir(parents=True)
    assert {r.k for r in tables.read_keyed(spark, root).collect()} == {"A", "B"}
    _merge(spark, root, [("C", 1, "c")])
    assert {r.k for r in tables.read_keyed(spark, root).collect()} == {"A", "B", "C"}


def test_the_number_of_buckets_stays_when_the_setting_changes(spark, tmp_path):
    root = str(tmp_path / "t")
    _merge(spark, root, [(f"K{i}", 1, "old") for i in range(50)])
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        _merge(spark, root, [(f"K{i}", 2, "new") for i in range(50)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert [r.v for r in tables.read_keyed(spark, root).collect()] == ["new"] * 50


def test_empty_merges(spark, tmp_path):
    root = str(tmp_path / "t")
    assert tables.read_keyed(spark, root) is None
    assert _merge(spark, root, []) == [] and tables.read_keyed(spark, root).count() == 0
    _merge(spark, root, [("A", 1, "a")])
    assert _merge(spark, root, []) == [] and tables.read_keyed(spark, root).count() == 1
