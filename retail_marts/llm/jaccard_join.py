"""Near-duplicate texts: a chosen-path join on sets of five-word shingles.

Two texts are linked when their shingle sets have a Jaccard similarity of at least 0.8. Texts
with equal sets count as one member with copies. In each of several runs a set follows a path
of sampled tokens: its smallest shingle under one random order after another. Sets that share a
path share a bucket; large buckets split along a further token, and what is left is compared
exactly, in blocks. A pair is missed only if its paths part in every run: with the default ten
runs, below one pair in a thousand at the threshold (five in a thousand in the largest buckets).

Words are lower-cased runs of letters and digits. A text of fewer than five words is one shingle;
a text without words, or NULL, is linked to nothing. Shingles are compared by 32-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.id_filter import join_listed, with_key
from retail_marts.llm.links import blocks_of, connected_components, smallest_linked
from retail_marts.llm.storage import stored
from retail_marts.llm.text_arrays import chunks, mixed, tokens

WORDS = 5
RUNS = 10
FIRST_DEPTH, MAX_DEPTH = 2, 4
SMALL_BUCKET = 50
BLOCK_ROWS = 1000
PLACES = 32


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every shingle, in order."""
    t = tokens([text.lower() for text in texts], symbols=False)
    n = np.bincount(t.text, minlength=len(texts))
    first = np.cumsum(n) - n
    count = np.where(n >= WORDS, n - WORDS + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(texts)), count)
    start = first[owner] + np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
    h = np.full(len(owner), np.uint64(17))
    for k in range(WORDS):
        inside = k < n[owner]
        h[inside] = mixed(h[inside] * np.uint64(31) + t.hash[start[inside] + k])
    return owner, h


def _sketch(texts: pd.Series) -> pd.DataFrame:
    """A hash of the whole shingle set, and its smallest shingle in each random order."""
    members, paths = [], []
    seeds = mixed(np.arange(1, RUNS * MAX_DEPTH + 1, dtype=np.uint64))
    for _, part in chunks(texts.tolist()):
        owner, h = shingles(part)
        order = np.lexsort((h, owner))
        owner, h = owner[order], h[order]
        once = np.append(True, (owner[1:] != owner[:-1]) | (h[1:] != h[:-1]))[:len(h)]
        owner, h = owner[once], h[once]
        full, starts = np.unique(owner, return_index=True)
        whole = np.full(len(part), None, object)
        path = np.full(len(part), None, object)
        if len(full):
            least = np.stack([np.minimum.reduceat(mixed(h ^ seed), starts) for seed in seeds], axis=1).view(np.int64)
            whole[full] = np.add.reduceat(mixed(h + np.uint64(1)), starts).view(np.int64).tolist()
            for i, row in zip(full.tolist(), least):
                path[i] = row
        members += whole.tolist()
        paths += path.tolist()
    return pd.DataFrame({"members": pd.array(members, dtype="Int64"), "path": pd.Series(paths, dtype=object)})


def _packed_shingles(texts: pd.Series) -> pd.Series:
    out = []
    for _, part in chunks(texts.tolist()):
        owner, h = shingles(part)
        cut = np.searchsorted(owner, np.arange(len(part) + 1))
        out += [np.unique((h[a:b] >> np.uint64(32)).astype("<u4")).tobytes() for a, b in zip(cut, cut[1:])]
    return pd.Series(out, dtype=object)


def _buckets(sets: DataFrame) -> DataFrame:
    """(member, run, bucket, n): the buckets of two or more sets that each set takes part in. A bucket
    with the same members as one of an earlier run is left out."""
    level = sets.select(
        "member", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda r: F.slice("path", r * MAX_DEPTH + 1, MAX_DEPTH))).alias("run", "path")
    ).select("member", "run", "path", F.xxhash64("run", F.slice("path", 1, FIRST_DEPTH)).alias("bucket"))
    leaves = None
    for depth in range(FIRST_DEPTH, MAX_DEPTH + 1):
        sizes = level.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("member").cast("decimal(38,0)")).alias("content")).where("n > 1")
        sized = stored(level.join(sizes, "bucket"), "paths")
        done = sized if depth == MAX_DEPTH else sized.where(F.col("n") <= SMALL_BUCKET)
        done = done.select("member", "run", "bucket", "n", "content")
        leaves = done if leaves is None else leaves.union(done)
        level = sized.where(F.col("n") > SMALL_BUCKET).select(
            "member", "run", "path", F.xxhash64("bucket", F.element_at("path", min(depth + 1, MAX_DEPTH))).alias("bucket"))
    first = leaves.groupBy("n", "content").agg(F.min(F.struct("run", "bucket")).alias("first")).select("first.*")
    return leaves.join(first, ["run", "bucket"], "left_semi").drop("content")


def _overlaps(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The number of shared shingles of every two sets, and the set sizes."""
    sizes = np.array([len(p) // 4 for p in packed])
    token, count = np.unique(np.frombuffer(b"".join(packed), "<u4"), return_inverse=True, return_counts=True)[1:]
    owner = np.repeat(np.arange(len(packed)), sizes)
    shared = count[token] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[token[shared]]
    total = np.zeros((len(packed), len(packed)), np.float32)
    width = max(1, 8_000_000 // len(packed))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(packed), min(width, int(column[b - 1]) - start + 1)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held @ held.T
    return total, sizes


def _compare(threshold: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, groups, links = [], [], []
        for pdf in blocks_of(batches, "block"):
            run = int(pdf["run"].iat[0])
            buckets = np.stack(pdf["buckets"].to_numpy())
            if len(pdf) < 2 or any(buckets[0, r] and (buckets[:, r] == buckets[0, r]).all() for r in range(run)):
                continue  # an earlier run compares all of these
            shared, sizes = _overlaps(pdf["shingles"].tolist())
            linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
            part = pdf["part"].to_numpy()
            if pdf["crosses"].iat[0]:
                linked &= part[:, None] != part[None, :]
            np.fill_diagonal(linked, False)
            for r in range(run):
                linked &= ~((buckets[:, r][:, None] == buckets[None, :, r]) & (buckets[:, r] != 0)[:, None])
            if linked.any():
                member = pdf["member"].to_numpy()
                at = linked.any(axis=1)
                ids.append(member[at])
                groups.append(smallest_linked(linked, member, member)[0][at])
                links.append((linked @ pdf["copies"].to_numpy())[at])
        if ids:
            yield pd.DataFrame({"member": np.concatenate(ids), "group": np.concatenate(groups), "links": np.concatenate(links)})

    return compare


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``class_id``, the smallest doc_id that a chain of links
    reaches, and ``n_links``, the number of other texts linked directly, equal ones included.
    Rows that share a doc_id, or have none, are each judged by their own text. Other columns are ignored."""
    keyed = with_key(docs.select("doc_id", "text"))
    sketched = stored(keyed.select("_key", "doc_id", F.pandas_udf(_sketch, "members long, path array<long>")("text").alias("s")).select("_key", "doc_id", "s.*"), "sketches")
    sets = stored(sketched.where("members IS NOT NULL").groupBy("members").agg(
        F.min("_key").alias("member"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("path").alias("path")), "sets")
    buckets = stored(_buckets(sets), "buckets")
    blocks = F.ceil(F.col("b.n") / BLOCK_ROWS).cast("int")
    candidates = (
        buckets.groupBy("member").agg(F.collect_list(F.struct("run", "bucket", "n")).alias("found"))
        .join(sets.select("member", "copies"), "member")
        .withColumn("buckets", F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda r: F.coalesce(
            F.element_at(F.map_from_entries(F.transform("found", lambda b: F.struct(b["run"], b["bucket"]))), r), F.lit(0))))
    )
    texts = join_listed(keyed.select(F.col("_key").alias("member"), "text"), stored(candidates, "candidates"), "member").dropDuplicates(["member"])
    rows = (
        texts.select("member", "copies", "buckets", F.pandas_udf(_packed_shingles, "binary")("text").alias("shingles"), "found")
        .withColumn("b", F.explode("found")).withColumn("part", (F.pmod(F.xxhash64("member"), blocks)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("member", "copies", "buckets", "shingles", "part", "b.run", (F.col("part") != F.col("other")).alias("other_part"),
                F.xxhash64("b.bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                (F.least("part", "other") != F.greatest("part", "other")).alias("crosses"))
        .drop("other_part")
    )
    found = stored(rows.repartition("block").sortWithinPartitions("block").mapInPandas(_compare(threshold), "member long, group long, links long"), "found")
    groups = connected_components(found.select(F.col("member").alias("a"), F.col("group").alias("b")))
    links = found.groupBy("member").agg(F.sum("links").alias("links"))
    named = stored(sets.select("members", "member", "doc_id", "copies").join(links, "member", "left").join(groups.withColumnRenamed("node", "member"), "member", "left")
                   .withColumn("component", F.when(F.col("links").isNotNull(), F.coalesce("component", "member"))), "named")
    first = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    # One class may hold a large share of all texts, so each is named in several places.
    spread = first.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))
    classes = named.withColumn("place", F.pmod(F.xxhash64("member"), F.lit(PLACES)).cast("int")).join(spread, ["component", "place"], "left").select(
        "members", F.coalesce("class_id", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketched.select("doc_id", "members").join(classes, "members", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
