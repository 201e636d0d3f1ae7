"""Near-duplicate documents and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.llm.embedding_dedup import near_duplicate_vectors
from retail_marts.llm.jaccard_join import near_duplicates
from retail_marts.llm.storage import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the class of near duplicates it belongs to and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding its links to vectors of the same label at a cosine of 0.93 or more, and whether it
    is the one kept of its group."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
