"""Benchmark passages in the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.decontamination import phrase_matches
from retail_marts.llm.storage import read_table


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many of its words lie in passages of benchmark items, and of which items."""
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return phrase_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "items")
