"""Silver layer: typed, validated, de-duplicated tables built from bronze records.

Two ways in, one result:

* the ``*_from_*`` builders derive a silver table from its whole input in one lazy plan
  (a backfill, and what the KPI reports read);
* the ``load_*`` jobs apply one landing batch or message batch to a stored silver table with
  the full procedure: validate against the contract (stop on failure), profile, quarantine
  rows without a key, merge, and audit the outcome. A failure writes a 'failed' audit row
  and returns the outcome instead of raising.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.contracts import TableContract
from retail_marts.operators import audit, quality, scd
from retail_marts.operators.sizing import keep_where
from retail_marts.sources import feeds, landing, messages, tables

CUSTOMER_ORDER = ("_landed_at", "_source_file", "_line_no")
PRODUCT_BATCH_ORDER = ("_source_file", "_line_no")
MESSAGE_ORDER = ("_ts", "_partition", "_offset")


# ---- builders ------------------------------------------------------------------------------

def landing_records(spark: SparkSession, tables_dir: str, table: str,
                    contract: TableContract) -> DataFrame:
    """Bronze records (contract columns + rescued data + lineage) from a landing-lines feed."""
    return landing.records_from_lines(feeds.landing_lines(spark, tables_dir, table), contract)


def customers_from_records(records: DataFrame, contract: TableContract) -> DataFrame:
    """SCD1 over everything at once: per non-NULL key, the values of its latest record
    (greatest landed_at, then file, then line), NULLs included."""
    keyed = records.where(~quality.null_key(contract.keys))
    return scd.latest_per_key(keyed, contract.keys, CUSTOMER_ORDER, contract.value_columns).select(
        *contract.column_names)


def product_batches(records: DataFrame, contract: TableContract) -> DataFrame:
    """Each key's last record per landing batch (greatest file, then line), with the batch's
    landed_at as ``_clock``."""
    keyed = records.where(~quality.null_key(contract.keys))
    per_batch = scd.latest_per_key(keyed, [*contract.keys, "_landed_at"], PRODUCT_BATCH_ORDER,
                                   contract.value_columns)
    return per_batch.withColumnRenamed("_landed_at", "_clock")


def products_history_from_records(records: DataFrame, contract: TableContract,
                                  existing: DataFrame | None = None) -> DataFrame:
    """SCD2 history of all landing batches applied in landed_at order."""
    return scd.scd2_history(product_batches(records, contract), contract.keys,
                            contract.value_columns, "_clock", existing).select(
        *contract.column_names, scd.IS_CURRENT, scd.UPDATED_AT)


def current_products(history: DataFrame, contract: TableContract) -> DataFrame:
    return scd.current_rows(history, contract.column_names)


def decoded_messages(spark: SparkSession, tables_dir: str, table: str, contract: TableContract,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    return messages.decode_messages(feeds.messages(spark, tables_dir, table), contract, keep)


def facts_from_messages(decoded: DataFrame, contract: TableContract) -> DataFrame:
    """Append-only fact rows: every decoded message with a key, repeats kept."""
    return keep_where(decoded.select(*contract.column_names), ~quality.null_key(contract.keys))


# ---- stored loads --------------------------------------------------------------------------

@dataclass(frozen=True)
class Layout:
    """Where each layer lives under one root folder."""
    root: str

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def quarantine(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"

    def metrics(self, table: str) -> str:
        return f"{self.root}/metrics/{table}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit_log"


@dataclass(frozen=True)
class LoadOutcome:
    table_name: str
    status: str
    message: str
    record_count: int


def _profile_and_quarantine(spark: SparkSession, records: DataFrame, contract: TableContract,
                            layout: Layout, batch_tag: str) -> tuple[DataFrame, int]:
    """Store the quality report and the quarantined rows of one batch; return the accepted
    rows and the source row count. Re-running a batch overwrites its own report and
    quarantine folders, so a replay adds nothing."""
    report = quality.quality_report(records, contract).withColumn("batch", F.lit(batch_tag))
    report_rows = report.collect()  # a few rows: one per contract column plus two
    spark.createDataFrame(report_rows, report.schema).coalesce(1).write.mode("overwrite").parquet(
        f"{layout.metrics(contract.name)}/batch={batch_tag}")
    rows = next(r.value for r in report_rows if r.metric == "row_count")
    accepted, quarantined = quality.split_quarantine(records, contract.keys)
    quarantined.write.mode("overwrite").parquet(f"{layout.quarantine(contract.name)}/batch={batch_tag}")
    return accepted, int(rows)


def _audited(spark: SparkSession, layout: Layout, table: str, run) -> LoadOutcome:
    try:
        outcome = run()
    except Exception as exc:  # an audited load reports failures instead of raising
        outcome = LoadOutcome(table, "failed", str(exc) or repr(exc), 0)
    audit.log_audit(spark, layout.audit, outcome.table_name, outcome.status, outcome.message,
                    outcome.record_count)
    return outcome



def load_customers(spark: SparkSession, records: DataFrame, contract: TableContract, layout: Layout,
                   batch_tag: str = "all") -> LoadOutcome:
    """Validate, profile, quarantine NULL keys, keep the latest record per key, SCD1-merge
    into the stored silver customers and audit ('Loaded with SCD1'). Each row keeps the place
    of its record in the input, so loading an older batch again changes nothing."""
    def run():
        if not quality.validate_schema(records.schema, contract):
            return LoadOutcome(contract.name, "failed", "Schema validation failed", 0)
        src = records.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted, rows = _profile_and_quarantine(spark, src, contract, layout, batch_tag)
            placed = accepted.select(*contract.column_names, *CUSTOMER_ORDER)
            tables.merge_keyed(placed, layout.silver(contract.name), contract.keys, lambda target: scd.upsert_latest(
                target, placed, contract.keys, CUSTOMER_ORDER, contract.value_columns))
        finally:
            src.unpersist()
        return LoadOutcome(contract.name, "success", "Loaded with SCD1", rows)
    return _audited(spark, layout, contract.name, run)


def load_products(spark: SparkSession, records: DataFrame, contract: TableContract, layout: Layout,
                  batch_tag: str = "all") -> LoadOutcome:
    """Validate, profile, quarantine NULL keys, drop system columns and SCD2-merge the
    records' landing batches (in landed_at order, each batch's landed_at as its clock) into
    the stored silver products; audit ('Loaded with SCD2')."""
    def run():
        if not quality.validate_schema(records.schema, contract):
            return LoadOutcome(contract.name, "failed", "Schema validation failed", 0)
        src = records.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted, rows = _profile_and_quarantine(spark, src, contract, layout, batch_tag)
            tables.merge_keyed(accepted, layout.silver(contract.name), contract.keys,
                               lambda existing: products_history_from_records(accepted, contract, existing))
        finally:
            src.unpersist()
        return LoadOutcome(contract.name, "success", "Loaded with SCD2", rows)
    return _audited(spark, layout, contract.name, run)


def read_silver(spark: SparkSession, layout: Layout, table: str) -> DataFrame | None:
    """The stored table without the columns that only its merges use; None before the first load."""
    stored = tables.read_keyed(spark, layout.silver(table))
    return stored and stored.select(*[c for c in stored.columns if c not in CUSTOMER_ORDER])
