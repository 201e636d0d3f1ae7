"""Message streams → append-only silver fact tables, and generic topic landing.

Each micro-batch is handled in ``foreachBatch``: the decoded batch is profiled (metrics are
stored tagged with the batch id), rows without a key go to quarantine and the rest are
appended to silver. Every write goes to the batch's own ``batch_id=<n>`` folder in
overwrite mode, so a micro-batch replayed after a failure replaces its own output instead
of adding rows; with the checkpoint this gives exactly-once tables. Streams are stateless:
no watermark or state store is involved.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_marts.contracts import TableContract
from retail_marts.operators import audit, quality, scd
from retail_marts.plans.silver import Layout, LoadOutcome
from retail_marts.sources import messages, tables

SUCCESS_MESSAGES = {"orders": "Orders table loaded successfully"}
BATCH_COLUMN = "batch_id"


@dataclass
class BatchLog:
    rows: list[int] = field(default_factory=list)


def _read_batches(spark: SparkSession, path: str, merge_schema: bool) -> DataFrame | None:
    if not tables.path_exists(spark, path) or not any(
            n.startswith(BATCH_COLUMN + "=") for n in tables.list_names(spark, path)):
        return None
    return spark.read.option("mergeSchema", merge_schema).parquet(path)


def read_fact_table(spark: SparkSession, path: str, contract: TableContract,
                    merge_schema: bool = False) -> DataFrame:
    """Silver fact rows (batch folders read together, the batch id dropped). Schema merging,
    which reads every file footer, is only needed after an additive schema change."""
    df = _read_batches(spark, path, merge_schema)
    if df is None:
        return spark.createDataFrame([], contract.schema)
    return df.drop(BATCH_COLUMN)


def batch_writer(contract: TableContract, layout: Layout, log: BatchLog, profile: bool = True):
    """The ``foreachBatch`` function of a fact stream."""
    name = contract.name

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if profile:
                report = quality.quality_report(cached, contract).withColumn(BATCH_COLUMN, F.lit(batch_id))
                rows = report.collect()  # one row per contract column plus two
                spark.createDataFrame(rows, report.schema).coalesce(1).write.mode("overwrite").parquet(
                    f"{layout.metrics(name)}/{BATCH_COLUMN}={batch_id}")
                log.rows.append(int(next(r.value for r in rows if r.metric == "row_count")))
            else:
                log.rows.append(cached.count())
            accepted, quarantined = quality.split_quarantine(cached, contract.keys)
            quarantined.write.mode("overwrite").parquet(f"{layout.quarantine(name)}/{BATCH_COLUMN}={batch_id}")
            accepted.select(*[c for c in accepted.columns if c != "_reason"]).write.mode("overwrite").parquet(
                f"{layout.silver(name)}/{BATCH_COLUMN}={batch_id}")
        finally:
            cached.unpersist()

    return on_batch


def _audited(spark: SparkSession, layout: Layout, outcome: LoadOutcome) -> LoadOutcome:
    audit.log_audit(spark, layout.audit, outcome.table_name, outcome.status, outcome.message, outcome.record_count)
    return outcome


@dataclass
class FactLoad:
    """A running load of one fact table."""
    spark: SparkSession
    name: str
    layout: Layout
    query: StreamingQuery
    log: BatchLog

    def stop(self) -> LoadOutcome:
        """End the load and audit how it went. A new start on the same checkpoint goes on where this one ended."""
        self.query.stop()
        error = self.query.exception()
        if error:
            return _audited(self.spark, self.layout, LoadOutcome(self.name, "failed", str(error), 0))
        message = SUCCESS_MESSAGES.get(self.name, f"{self.name.capitalize()} table loaded successfully")
        return _audited(self.spark, self.layout, LoadOutcome(self.name, "success", message, sum(self.log.rows)))

    def drain(self) -> LoadOutcome:
        """Load everything that has arrived so far, then stop."""
        try:
            self.query.processAllAvailable()
        except StreamingQueryException:
            pass  # stop() audits and returns it
        return self.stop()


def start_fact_load(spark: SparkSession, source: DataFrame, contract: TableContract, layout: Layout, checkpoint: str,
                    profile: bool = True, available_now: bool = False, lineage: tuple[str, ...] = ()) -> FactLoad:
    """Start decoding, validating, profiling, quarantining and appending a message stream to silver, and
    return at once. It runs until stopped, or with ``available_now`` until the messages
    present at the start are loaded. A source that does not fit the contract raises."""
    decoded = messages.decode_messages(source, contract, keep=lineage)
    if not quality.validate_schema(decoded.schema, contract):
        raise ValueError("Schema validation failed")
    log = BatchLog()
    writer = (decoded.writeStream.foreachBatch(batch_writer(contract, layout, log, profile))
              .option("checkpointLocation", checkpoint).queryName(f"{contract.name}_to_silver"))
    return FactLoad(spark, contract.name, layout, (writer.trigger(availableNow=True) if available_now else writer).start(), log)


def load_fact_stream(spark: SparkSession, source: DataFrame, contract: TableContract, layout: Layout,
                     checkpoint: str, profile: bool = True, lineage: tuple[str, ...] = ()) -> LoadOutcome:
    """Load the messages present now, then stop; audit the outcome. Never raises."""
    try:
        load = start_fact_load(spark, source, contract, layout, checkpoint, profile, True, lineage)
        load.query.awaitTermination()
    except StreamingQueryException:
        pass  # stop() audits and returns it
    except Exception as exc:  # an audited load reports failures instead of raising
        return _audited(spark, layout, LoadOutcome(contract.name, "failed", str(exc) or repr(exc), 0))
    return load.stop()


def land_topic(source: DataFrame, contract: TableContract, path: str, checkpoint: str,
               available_now: bool = False):
    """Land a generic (id, value) topic at ``path`` as a checkpointed append stream. Runs
    until stopped by default; a restart resumes after the last committed offset."""
    decoded = messages.decode_messages(source, contract)
    writer = decoded.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def upsert_stream(spark: SparkSession, source: DataFrame, contract: TableContract, table_path: str,
                  checkpoint: str, keys: tuple[str, ...], values: tuple[str, ...]) -> None:
    """Upsert decoded messages into a keyed table that keeps each key's latest message
    (greatest timestamp, then partition, then offset). Each micro-batch merges into the
    buckets that hold its keys; because the merge keeps the latest row by
    message position, a replayed or re-split batch gives the same table. Rows with a NULL
    key part never match and are left out."""
    decoded = messages.decode_messages(source, contract, keep=("timestamp", "partition", "offset"))
    order = ("_ts", "_partition", "_offset")
    positioned = decoded.withColumnsRenamed({"timestamp": "_ts", "partition": "_partition", "offset": "_offset"})

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(~quality.null_key(list(keys))).select(*keys, *values, *order).persist(StorageLevel.MEMORY_AND_DISK)
        try:  # kept, as a merge reads its batch twice
            tables.merge_keyed(keyed, table_path, keys, lambda current: scd.upsert_latest(
                current, keyed, list(keys), list(order), list(values)).select(*keys, *values, *order))
        finally:
            keyed.unpersist()

    writer = positioned.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def read_upserted(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    return tables.read_keyed(spark, table_path).select(*columns)
