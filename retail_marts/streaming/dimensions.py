"""Bronze → silver dimension loads as a checkpointed stream.

The bronze table written by the file ingest is itself read as a file stream, so each run
merges only the records of landing files ingested since the previous run: every
micro-batch goes through the full audited load (validate, profile, quarantine, merge).
Replaying a micro-batch is harmless because both merges are idempotent for the same
records (SCD1 rewrites equal values; SCD2 ignores records not newer than the current
version).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from retail_marts.contracts import TableContract
from retail_marts.operators import audit
from retail_marts.plans.silver import Layout, LoadOutcome
from retail_marts.streaming import bronze
from retail_marts.streaming.topics import NO_AGE_LIMIT

Loader = Callable[[SparkSession, DataFrame, TableContract, Layout, str], LoadOutcome]


def load_dimension_stream(spark: SparkSession, bronze_path: str, contract: TableContract, layout: Layout,
                          checkpoint: str, load: Loader) -> list[LoadOutcome]:
    """Merge newly ingested bronze records into silver; one audited load per micro-batch. A batch
    whose load fails stops the run and is loaded again by the next one."""
    if not bronze.has_rows(spark, bronze_path):
        return []
    schema = spark.read.parquet(bronze_path).schema
    outcomes: list[LoadOutcome] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes.append(load(spark, batch, contract, layout, f"{batch_id}"))
        if outcomes[-1].status == "failed":  # else the checkpoint would move past these records
            raise RuntimeError(outcomes[-1].message)

    query = (spark.readStream.schema(schema).option("maxFileAge", NO_AGE_LIMIT).parquet(bronze_path)
             .drop(bronze.BATCH_COLUMN).writeStream
             .foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .queryName(f"{contract.name}_bronze_to_silver").trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as exc:
        if not outcomes or outcomes[-1].status != "failed":  # the load has audited its own failure
            outcomes.append(LoadOutcome(contract.name, "failed", str(exc), 0))
            audit.log_audit(spark, layout.audit, contract.name, "failed", str(exc), 0)
    return outcomes
