"""From pairs of similar rows to groups: local labels in a task, connected components over a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.storage import stored

_TOP = np.iinfo(np.int64).max


def blocks_of(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key, from a partition sorted by it."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        while len(pdf):
            keys = pdf[key].to_numpy()
            if held and held[0][key].iat[0] != keys[0]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            end = int(np.argmax(keys != keys[0])) if (keys != keys[0]).any() else len(keys)
            held.append(pdf.iloc[:end])
            pdf = pdf.iloc[end:]
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def smallest_linked(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches over the True cells of ``linked``. One edge
    from every id to that one says the same about groups as all the cells do."""
    rows, columns = rows.copy(), columns.copy()
    while True:
        new_columns = np.minimum(columns, np.where(linked, rows[:, None], _TOP).min(axis=0, initial=_TOP))
        new_rows = np.minimum(rows, np.where(linked, new_columns[None, :], _TOP).min(axis=1, initial=_TOP))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it is connected to.

    Alternates two steps until nothing changes: every node's larger neighbours are tied to its
    smallest one, then its smaller ones are. Both are a grouped minimum and a join, so a node with
    very many neighbours is no burden to one task. Each round's edges are stored.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a != b").distinct(), "links")
