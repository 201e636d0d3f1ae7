"""Text of web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.html_text import html_text
from retail_marts.llm.storage import read_table


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's visible text and its length."""
    return read_table(spark, folder, "pages").select("page_id", "url", html_text(F.col("html")).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
