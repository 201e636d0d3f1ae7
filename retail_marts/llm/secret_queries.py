"""Secrets in every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.secret_scan import KINDS, labelled_strings, secrets, train
from retail_marts.llm.storage import read_table


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of credentials of each known format, a digest of where they stand, and
    the places of all secrets, random strings included."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secrets(train(labelled_strings(docs)), F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(_written(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"))
