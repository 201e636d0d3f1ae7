"""Documents in training shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.sharding import balanced_shards
from retail_marts.llm.storage import read_table


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard (0 to 7) and slot; the shards' row counts differ by one at most."""
    return balanced_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
