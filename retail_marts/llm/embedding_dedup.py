"""Near-duplicate embeddings: an inverted multi-index.

Vectors are scaled to length 1 and cut in two halves, each with its own codebook; the product of
the codebooks is a grid of cells. A query visits cells in the order of their distance, the sum of
its halves' distances to the codewords, and computes exact cosines there. How many cells to visit
is measured: a sample of vectors is moved to the threshold cosine in random directions, and the
visits must reach the target share of those neighbours. Only the codebooks and that number come
from a sample; every vector is indexed and every vector is a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.links import blocks_of, connected_components, smallest_linked
from retail_marts.llm.storage import stored

SAMPLE_ROWS = 10_000
ROWS_PER_CELL = 4_000
BLOCK_ROWS = 1_000


def _unit_vectors(embeddings: pd.Series) -> pd.Series:
    """Each vector at length 1; None where it has no direction. Equal vectors give equal results on every
    machine, as the sum is exact."""
    out = []
    for embedding in embeddings:
        row = np.asarray([] if embedding is None else embedding, dtype=np.float64)
        largest = np.abs(row).max(initial=0.0)
        if 0 < largest < np.inf:
            row = row / largest  # squares of very large or small components would overflow or vanish
            out.append(row / math.sqrt(math.fsum((row * row).tolist())))
        else:
            out.append(None)
    return pd.Series(out, dtype=object)


def _codebook(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means codewords."""
    words = rows[np.random.default_rng(0).choice(len(rows), k, replace=False)]
    for _ in range(rounds):
        nearest = _distances(rows, words).argmin(axis=1)
        for i in range(k):
            if (nearest == i).any():
                words[i] = rows[nearest == i].mean(axis=0)
    return words


def _distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ words.T + (words**2).sum(1)[None, :]


@dataclass
class MultiIndex:
    """Two codebooks and the number of cells a query visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int = 1

    def _distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return _distances(rows[:, :half], self.left), _distances(rows[:, half:], self.right)

    def cells(self, rows: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each vector, nearest first. The first is its own.

        Multi-sequence traversal, all vectors in step: with the codewords of each half sorted by distance, every left one
        points at the next right one it has not been paired with, and the nearest of these pairs is the next cell."""
        a, b = self._distances(rows)
        left, right = np.argsort(a, axis=1, kind="stable")[:, :visits], np.argsort(b, axis=1, kind="stable")
        a, b = np.take_along_axis(a, left, 1), np.take_along_axis(b, right, 1)
        b = np.append(b, np.full((len(rows), 1), np.inf), axis=1)  # a left codeword without cells left
        at, following, ahead = np.arange(len(rows)), np.zeros(a.shape, np.int64), a + b[:, :1]
        out = np.empty((len(rows), min(visits, len(self.left) * len(self.right))), np.int32)
        for step in range(out.shape[1]):
            i = ahead.argmin(axis=1)
            j = following[at, i]
            out[:, step] = left[at, i] * len(self.right) + right[at, j]
            following[at, i] = j + 1
            ahead[at, i] = a[at, i] + b[at, j + 1]
        return out

    def rank(self, rows: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """How many cells each vector visits before the own cell of its ``moved`` neighbour."""
        (a, b), own = self._distances(rows), self.cells(moved, 1)[:, 0]
        to = a[np.arange(len(rows)), own // len(self.right)] + b[np.arange(len(rows)), own % len(self.right)]
        b.sort(axis=1)
        return np.array([np.searchsorted(near, reach - far).sum() for near, far, reach in zip(b, a, to)])

    @classmethod
    def fit(cls, sample: np.ndarray, n_vectors: int, cosine: float, recall: float) -> MultiIndex:
        """Fit on a bounded sample of unit vectors for a table of ``n_vectors``. The grid grows with the table."""
        k = min(codewords(n_vectors), len(sample))
        half = sample.shape[1] // 2
        index = cls(_codebook(sample[:, :half], k), _codebook(sample[:, half:], k))
        aside = np.random.default_rng(1).normal(size=sample.shape)
        aside -= (aside * sample).sum(1)[:, None] * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
        moved = cosine * sample + (1 - cosine**2) ** 0.5 * aside
        index.visits = min(int(np.quantile(index.rank(sample, moved), recall)) + 1, k * k)
        return index


def codewords(n_vectors: int) -> int:
    """Codewords a half for cells of about ``ROWS_PER_CELL`` vectors."""
    return max(1, round((n_vectors / ROWS_PER_CELL) ** 0.5))


def _assign(indexes: dict[int, MultiIndex]):
    def assign(vectors: pd.Series) -> pd.Series:
        out = np.full(len(vectors), None, object)
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            at, index = np.flatnonzero(lengths == length), indexes.get(int(length))
            cells = index.cells(np.stack(vectors.to_numpy()[at]), index.visits) if index else np.zeros((len(at), 1), np.int32)
            for i, row in zip(at, cells):
                out[i] = row
        return pd.Series(out)

    return assign


def _verify(cosine: float):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in blocks_of(batches, "block"):
            queries, stored_here = pdf[pdf["is_query"]], pdf[~pdf["is_query"]]
            if not len(queries) or not len(stored_here):
                continue
            q, s = queries["member"].to_numpy(), stored_here["member"].to_numpy()
            linked = np.stack(queries["vector"].to_numpy()) @ np.stack(stored_here["vector"].to_numpy()).T >= cosine
            linked &= q[:, None] != s[None, :]
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            # The pair also meets where the roles are swapped if the stored vector visits the query's own
            # cell; the smaller id then counts it.
            visits, own = np.stack(stored_here["cells"].to_numpy()), np.stack(queries["cells"].to_numpy())[:, 0]
            counts = (q[a] < s[b]) | ~(visits[b] == own[a][:, None]).any(axis=1)
            groups = np.concatenate(smallest_linked(linked, q, s))
            links = np.concatenate((
                np.bincount(a[counts], weights=stored_here["copies"].to_numpy()[b[counts]], minlength=len(q)),
                np.bincount(b[counts], weights=queries["copies"].to_numpy()[a[counts]], minlength=len(s))))
            touched = np.concatenate((linked.any(axis=1), linked.any(axis=0)))
            yield pd.DataFrame({"member": np.concatenate((q, s))[touched], "group": groups[touched], "links": links[touched].astype(np.int64)})

    return verify


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.98) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding, label): ``n_links``, how many other vectors of the
    same label have at least that cosine; ``component_id``, the smallest vec_id that a chain of
    links reaches; ``kept``, whether that is its own.

    Vectors that are NULL, zero or hold NULL or non-finite components, and rows without a label,
    link with nothing. Vectors of different lengths never link; each length has an index of its own, and one with few
    vectors needs none: they share a cell.
    """
    spark = vectors.sparkSession
    unit = (
        vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
        .select("vec_id", "label", F.pandas_udf(_unit_vectors, "array<double>")(F.col("embedding").cast("array<double>")).alias("vector"))
        .where("vector IS NOT NULL")
    )
    members = stored(unit.groupBy("label", "vector").agg(F.min("vec_id").alias("member"), F.count("*").alias("copies")), "vectors")
    lengths = {r.length: r["count"] for r in members.groupBy(F.size("vector").alias("length")).count().collect()}
    indexes = {}
    for length, n in lengths.items():
        if codewords(n) > 1:
            sample = members.where(F.size("vector") == length).select("member", "vector").orderBy(F.xxhash64("member")).limit(SAMPLE_ROWS).toPandas()
            indexes[length] = MultiIndex.fit(np.stack(sample["vector"].to_numpy()), n, cosine, recall)
    if lengths:
        indexed = stored(members.withColumn("cells", F.pandas_udf(_assign(indexes), "array<int>")("vector")).withColumn("length", F.size("vector")), "indexed")
        here = indexed.select("label", "length", F.element_at("cells", 1).alias("cell"), F.lit(False).alias("is_query"), "member", "copies", "vector", "cells")
        visiting = indexed.select("label", "length", F.explode("cells").alias("cell"), F.lit(True).alias("is_query"), "member", "copies", "vector", "cells")
        sizes = (
            indexed.select("label", "length", F.posexplode("cells").alias("rank", "cell")).groupBy("label", "length", "cell")
            .agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks"), F.ceil(F.greatest(F.count_if(F.col("rank") == 0), F.lit(1)) / BLOCK_ROWS).cast("int").alias("own_blocks"))
        )
        own, other = F.when(F.col("is_query"), F.col("query_blocks")).otherwise(F.col("own_blocks")), F.when(F.col("is_query"), F.col("own_blocks")).otherwise(F.col("query_blocks"))
        rows = (
            here.union(visiting).join(sizes, ["label", "length", "cell"])
            .withColumn("mine", F.pmod(F.xxhash64("member"), own).cast("int")).withColumn("across", F.explode(F.sequence(F.lit(0), other - 1)))
            .select("is_query", "member", "copies", "vector", "cells", F.xxhash64(
                "label", "length", "cell", F.when(F.col("is_query"), F.col("mine")).otherwise(F.col("across")), F.when(F.col("is_query"), F.col("across")).otherwise(F.col("mine"))).alias("block"))
        )
        found = stored(rows.repartition("block").sortWithinPartitions("block").mapInPandas(_verify(cosine), "member long, group long, links long"), "found")
    else:
        found = spark.createDataFrame([], "member long, group long, links long")
    groups = connected_components(found.select(F.col("member").alias("a"), F.col("group").alias("b")))
    per_member = (
        members.select("label", "vector", "member", "copies").join(found.groupBy("member").agg(F.sum("links").alias("links")), "member", "left")
        .join(groups.withColumnRenamed("node", "member"), "member", "left")
        .select("label", "vector", F.coalesce("component", "member").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = unit.join(per_member, ["label", "vector"]).select("vec_id", "component_id", "n_links")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
