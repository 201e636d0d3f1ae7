"""Incremental ingest of landing files into bronze tables.

A file stream over the landing folder, drained with ``availableNow`` and checkpointed per
table, appends only files not seen by an earlier run; a rerun with no new files adds
nothing. CSV lines bind to contract columns by each file's header and keep lineage and a
rescued-data column (see ``sources.landing``). JSON-lines files are decoded with the same
kind-checked rules as topic messages; a line that is not JSON is kept in ``_rescued_data``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.contracts import TableContract
from retail_marts.functions import json_fields
from retail_marts.sources import landing, tables
from retail_marts.streaming.topics import NO_AGE_LIMIT

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class IngestOutcome:
    table_name: str
    status: str
    rows_added: int
    message: str = ""


def has_rows(spark: SparkSession, bronze_path: str) -> bool:
    """Whether any batch has been ingested into the bronze table."""
    return any(name.startswith(f"{BATCH_COLUMN}=") for name in tables.list_names(spark, bronze_path))


def _bronze_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count() if has_rows(spark, path) else 0


def _drain(stream: DataFrame, parse: Callable[[DataFrame], DataFrame], bronze_path: str, checkpoint: str,
           name: str) -> None:
    """Append the parsed rows of everything not yet read. Each micro-batch has its own folder, which a
    replay after a failure replaces."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = parse(batch).withColumn("_ingest_time", F.current_timestamp())
        rows.write.mode("overwrite").parquet(f"{bronze_path}/{BATCH_COLUMN}={batch_id}")

    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .queryName(f"{name}_to_bronze").trigger(availableNow=True).start())
    query.awaitTermination()


def append_new(spark: SparkSession, stream: DataFrame, parse: Callable[[DataFrame], DataFrame], bronze_path: str,
               checkpoint: str, name: str) -> IngestOutcome:
    before = _bronze_rows(spark, bronze_path)
    _drain(stream, parse, bronze_path, checkpoint, name)
    return IngestOutcome(name, "success", _bronze_rows(spark, bronze_path) - before)


def ingest_csv(spark: SparkSession, landing_path: str, contract: TableContract, bronze_path: str,
               checkpoint: str, max_files_per_trigger: int | None = None) -> IngestOutcome:
    """Append the landing folder's new CSV files to bronze; report rows added. Never raises."""
    try:
        if not tables.path_exists(spark, landing_path):
            raise FileNotFoundError(f"landing folder not found: {landing_path}")
        lines = landing.read_landing_files(spark, landing_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
        return append_new(spark, lines, lambda batch: landing.parse_records(landing.number_lines(batch), contract),
                          bronze_path, checkpoint, contract.name)
    except Exception as exc:  # one table's failure must not stop the others
        return IngestOutcome(contract.name, "failed", 0, str(exc) or repr(exc))


def ingest_all(spark: SparkSession, configured: list[tuple[TableContract, str]], bronze_root: str,
               checkpoint_root: str) -> list[IngestOutcome]:
    """Ingest every configured (contract, landing folder) in turn, waiting for each; a
    failing table is reported and the rest still run."""
    return [ingest_csv(spark, path, contract, f"{bronze_root}/{contract.name}",
                       f"{checkpoint_root}/{contract.name}") for contract, path in configured]


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.parquet(bronze_path).drop(BATCH_COLUMN)


def json_bronze_stream(spark: SparkSession, landing_path: str, contract: TableContract,
                       glob: str = "*.json") -> DataFrame:
    """JSON-lines landing files as bronze rows: one row per object (a line holding an array
    gives one row per element); any other line gives one row with every column NULL and
    the line kept in ``_rescued_data``. Fields are typed by the contract with the same
    kind-checked, case-sensitive rules as message decoding."""
    lines = (spark.readStream.format("text").option("pathGlobFilter", glob).option("maxFileAge", NO_AGE_LIMIT).load(landing_path)
             .where(F.col("value") != ""))
    # One element per object; none for an empty array; one NULL element for any other line.
    objects = json_fields.parse_objects(F.col("value"), contract.column_names)
    staged = lines.select(F.col("_metadata.file_path").alias("_source_file"), "value",
                          F.explode(F.coalesce(objects, F.array(F.lit(None)))).alias("_element"))
    typed = [json_fields.typed_value(F.col("_element").getField(n), t).alias(n) for n, t in contract.types.items()]
    return staged.select(*typed, F.when(F.col("_element").isNull(), F.col("value")).alias("_rescued_data"), "_source_file")


def ingest_json(spark: SparkSession, landing_path: str, contract: TableContract, bronze_path: str,
                checkpoint: str) -> IngestOutcome:
    try:
        return append_new(spark, json_bronze_stream(spark, landing_path, contract), lambda batch: batch, bronze_path, checkpoint, contract.name)
    except Exception as exc:
        return IngestOutcome(contract.name, "failed", 0, str(exc) or repr(exc))


def infer_and_remember(spark: SparkSession, lines_with_header: DataFrame, table_name: str,
                       schema_path: str) -> DataFrame:
    """The table's inferred column types; the first run stores them at ``schema_path`` (beside
    the checkpoint) and later runs read the stored schema instead of inferring again."""
    if tables.path_exists(spark, f"{schema_path}/_SUCCESS"):
        return spark.read.parquet(schema_path)
    inferred = landing.infer_column_types(lines_with_header, table_name)
    inferred.coalesce(1).write.mode("errorifexists").parquet(schema_path)
    return spark.read.parquet(schema_path)
