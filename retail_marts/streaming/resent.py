"""Alerts on records that a producer sends again, while the stream runs.

The state is one small row per key and per distinct content, kept by Spark's state store for as long as the stream lives, so
two messages may lie months or restarts apart. Messages are pre-aggregated before the shuffle: a key that is sent
very often is one row per task. Use the RocksDB state store where the keys do not fit the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_marts.contracts import TableContract
from retail_marts.operators import quality
from retail_marts.operators.sizing import keep_where
from retail_marts.sources import messages, tables
from retail_marts.streaming.facts import BATCH_COLUMN

COPY, CONFLICT = "copy", "conflict"


def _content(contract: TableContract) -> Column:
    """A digest of a row's contract columns; equal only where all of them are (NULL equals NULL, 0.0 equals -0.0)."""
    numbers = {"double", "float"}
    return F.sha2(F.to_json(F.struct(*[(F.col(c) + F.lit(0.0) if t in numbers else F.col(c)).alias(c) for c, t in contract.types.items()])), 256)


def start_resent_alerts(source: DataFrame, contract: TableContract, alerts: str, checkpoint: str) -> StreamingQuery:
    """Append to ``alerts`` one row per key and kind, once: 'copy' when a message equals an earlier one of its key in every
    contract column, 'conflict' when it differs from one. Runs until stopped."""
    keys = list(contract.keys)

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        proven = changed.where(F.when(F.col("kind") == COPY, F.col("sent") > 1).otherwise(F.col("least") != F.col("greatest"))).select(*keys, "kind")
        told = read_alerts(changed.sparkSession, alerts, contract, before=batch_id)
        proven.join(told, [*keys, "kind"], "left_anti").write.mode("overwrite").parquet(f"{alerts}/{BATCH_COLUMN}={batch_id}")

    rows = keep_where(messages.decode_messages(source, contract), ~quality.null_key(contract.keys)).select(*keys, _content(contract).alias("content"))
    # Each message counts for its own content (a second one is a copy) and for its key (a second content is a conflict).
    sides = F.array(F.struct(F.lit(COPY).alias("kind"), F.col("content").alias("same")), F.struct(F.lit(CONFLICT).alias("kind"), F.lit(None).cast("string").alias("same")))
    states = rows.select(*keys, "content", F.inline(sides)).groupBy(*keys, "kind", "same").agg(
        F.count("*").alias("sent"), F.min("content").alias("least"), F.max("content").alias("greatest"))
    return states.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint).start()


def read_alerts(spark: SparkSession, alerts: str, contract: TableContract, before: int | None = None) -> DataFrame:
    """(key columns, kind) of every alert; with ``before``, only those of earlier batches."""
    schema = ", ".join([*[f"`{k}` {contract.types[k]}" for k in contract.keys], "kind string"])
    if not any(n.startswith(f"{BATCH_COLUMN}=") for n in tables.list_names(spark, alerts)):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(alerts)
    return (rows if before is None else rows.where(F.col(BATCH_COLUMN) < before)).drop(BATCH_COLUMN)
