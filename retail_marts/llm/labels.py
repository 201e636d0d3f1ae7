"""Bounded training samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled texts as (doc_id, text, label), drawn evenly by a hash of the
    id among the rows of ``labels`` where ``training`` holds and the label is not NULL.

    The bound on the rows makes their ids safe to broadcast, so texts are never shuffled.
    """
    drawn = (
        labels.where(training & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
