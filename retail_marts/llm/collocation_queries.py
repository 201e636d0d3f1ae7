"""The collocations of each language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.llm.collocations import collocations
from retail_marts.llm.storage import read_table


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
