"""Sharding by balanced label propagation: equal texts gather in one shard, shards stay even.

Documents start in hashed shards. In each round every group of equal texts prefers the shard that
holds most of it, and its parts elsewhere ask to move there. Moves between two shards are
granted up to a quota: as many as go the other way, plus the free room of the target. In the end
documents without copies, and what a full shard cannot hold, fill the shards so that their
counts differ by one at most.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.storage import stored

HASH_STEPS = 1024
ROWS_PER_BUCKET = 10_000


def _granted(asked: pd.DataFrame, room: list[float], shards: int) -> list[int]:
    """For each (from, to) how many hash steps of its requests fit the quota. ``asked`` has a bounded
    number of rows: one a shard pair and hash step."""
    limits = [0] * shards**2
    total = asked.groupby(["shard", "target"])["n"].sum()
    incoming = asked.groupby("target")["n"].sum()
    for (a, b), n in total.items():
        quota = min(n, total.get((b, a), 0)) + max(room[b], 0) * n / incoming[b]
        steps = asked[(asked["shard"] == a) & (asked["target"] == b)].sort_values("step")
        over = steps.loc[steps["n"].cumsum() > quota, "step"]
        limits[a * shards + b] = int(over.iloc[0]) if len(over) else HASH_STEPS
    return limits


def propagate(parts: DataFrame, capacity: float, shards: int, rounds: int) -> DataFrame:
    """Move ``parts`` (text, origin, shard, n) of groups towards the shard that holds most of each."""
    for turn in range(rounds):
        held = parts.groupBy("text", "shard").agg(F.sum("n").alias("held"))
        target = held.groupBy("text").agg(F.max_by("shard", F.struct("held", F.xxhash64("text", "shard"))).alias("target"))
        wishes = stored(parts.join(target, "text").withColumn("step", F.pmod(F.xxhash64("text", F.lit(turn)), F.lit(HASH_STEPS)).cast("int")), "wishes")
        asked = wishes.where("shard != target").groupBy("shard", "target", "step").agg(F.sum("n").alias("n")).toPandas()
        if asked.empty:
            break
        load = {r.shard: r.n for r in wishes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        limits = _granted(asked, [capacity - load.get(s, 0) for s in range(shards)], shards)
        limit = F.element_at(F.array(*map(F.lit, limits)), F.col("shard") * shards + F.col("target") + 1)
        parts = wishes.select("text", "origin", F.when(F.col("step") < limit, F.col("target")).otherwise(F.col("shard")).alias("shard"), "n")
    return parts


def _numbered(rows: DataFrame, within: str, name: str) -> DataFrame:
    """Number the rows of each value of ``within`` from 0 without a gap, by (bucket, text, doc_id). Rows are
    ordered bucket by bucket, so no task sorts more than one of them."""
    sizes = rows.groupBy(within, "bucket").agg(F.count("*").alias("_n"))
    before = sizes.withColumn("_before", F.sum("_n").over(Window.partitionBy(within).orderBy("bucket")) - F.col("_n")).drop("_n")
    place = F.row_number().over(Window.partitionBy(within, "bucket").orderBy("text", "doc_id", "size"))
    return rows.withColumn("_place", place).join(before, [within, "bucket"]).withColumn(name, F.col("_before") + F.col("_place") - 1).drop("_before", "_place")


def balanced_shards(docs: DataFrame, shards: int = 8, rounds: int = 5) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``,
    its gapless number in the shard. NULL counts as the empty text; other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    slim = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("origin")), "slim")
    total = slim.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    parts = slim.groupBy("text", "origin").agg(F.count("*").alias("n"))
    groups = parts.groupBy("text").agg(F.sum("n").alias("copies")).where("copies > 1")
    settled = propagate(parts.join(groups, "text", "left_semi").withColumn("shard", F.col("origin")), total / shards, shards, rounds)
    buckets = max(1, total // ROWS_PER_BUCKET)
    homes = settled.select("text", "origin", F.col("shard").alias("home"), F.ceil(F.col("n") / ROWS_PER_BUCKET).alias("spread"))
    placed = slim.join(homes, ["text", "origin"], "left").select(
        "doc_id", "size", "text_crc32", "text", F.coalesce("home", F.lit(-1)).alias("home"),
        (F.pmod("text", F.lit(buckets)) * 1000 + F.pmod(F.xxhash64("doc_id"), F.coalesce("spread", F.lit(1)))).alias("bucket"))
    ranked = stored(_numbered(placed, "home", "rank"), "ranked")
    held = {r.home: r.n for r in ranked.groupBy("home").agg(F.count("*").alias("n")).collect()}
    full = F.element_at(F.array(*map(F.lit, capacity)), F.greatest(F.col("home"), F.lit(0)) + 1)
    stays = (F.col("home") >= 0) & (F.col("rank") < full)
    filling = _numbered(ranked.where(~stays).withColumn("pool", F.lit(0)), "pool", "number")
    free, spans = 0, []
    for s in range(shards):
        kept = min(held.get(s, 0), capacity[s])
        spans.append(F.struct(F.lit(s).alias("shard"), F.lit(free).cast("long").alias("first"), F.lit(free + capacity[s] - kept).cast("long").alias("end"), F.lit(kept).cast("long").alias("kept")))
        free += capacity[s] - kept
    span = F.filter(F.array(*spans), lambda x: (x["first"] <= F.col("number")) & (F.col("number") < x["end"]))[0]
    filled = filling.withColumn("span", span).select("doc_id", "size", "text_crc32", F.col("span.shard").alias("shard"), (F.col("number") - F.col("span.first") + F.col("span.kept")).alias("slot"))
    return ranked.where(stays).select("doc_id", "size", "text_crc32", F.col("home").alias("shard"), F.col("rank").alias("slot")).union(filled)
