"""A fact stream that keeps running while producers add fields.

Each micro-batch looks for top-level fields it has not met, gives each a column of its own and records that column before
it writes rows. Readers build the table's schema from the records, so older rows read a new column as NULL and no file is
rewritten. A batch that runs again after a failure knows only the fields of earlier batches and replaces its own record and
rows. Names of fields, not rows, pass through the driver: there are as many as the table has columns.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.contracts import TableContract
from retail_marts.operators import quality
from retail_marts.plans.silver import Layout
from retail_marts.sources import messages, tables
from retail_marts.streaming.facts import BATCH_COLUMN, BatchLog, FactLoad

ARRIVED = "message_time"
_MORE = "_fields_as_text"


def _records(layout: Layout, table: str) -> str:
    return layout.metrics(f"{table}_new_fields")


def known_fields(spark: SparkSession, layout: Layout, table: str, before: int | None = None) -> dict[str, str]:
    """The column that holds each field outside the contract; with ``before``, only what earlier batches recorded."""
    path = _records(layout, table)
    if not any(n.startswith(f"{BATCH_COLUMN}=") for n in tables.list_names(spark, path)):
        return {}
    rows = spark.read.schema(f"field string, stored_as string, {BATCH_COLUMN} bigint").parquet(path)
    if before is not None:
        rows = rows.where(F.col(BATCH_COLUMN) < before)
    return {r.field: r.stored_as for r in rows.collect()}  # one row per column


def column_names(fields: list[str], taken: set[str]) -> dict[str, str]:
    """A column name for each field: its own, or with a number where it differs from a taken one in case or signs only."""
    named, taken = {}, {t.lower() for t in taken}
    for field in sorted(fields):
        plain = re.sub(r"\W", "_", field) or "_"
        name, n = plain, 1
        while name.lower() in taken:
            n += 1
            name = f"{plain}_{n}"
        taken.add(name.lower())
        named[field] = name
    return named


def start_open_load(spark: SparkSession, source: DataFrame, contract: TableContract, layout: Layout, checkpoint: str) -> FactLoad:
    """Start appending a message stream to silver with every further top-level field as a text column (strings as sent, other
    values as their JSON text without spaces). Rows without a key go to quarantine. Runs until stopped."""
    name, log = contract.name, BatchLog()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)  # read for its fields, then for its rows
        try:
            accepted, quarantined = quality.split_quarantine(kept, contract.keys)
            columns = known_fields(session, layout, name, before=batch_id)
            seen = accepted.select(F.explode(F.map_keys(F.map_filter(_MORE, lambda _, v: v.isNotNull()))).alias("field")).distinct()
            new = [r.field for r in seen.where(~F.col("field").isin([*contract.column_names, *columns])).collect()]
            if new:
                added = column_names(new, {*contract.column_names, *columns.values(), ARRIVED, BATCH_COLUMN})
                session.createDataFrame(list(added.items()), "field string, stored_as string").coalesce(1).write.mode("overwrite").parquet(
                    f"{_records(layout, name)}/{BATCH_COLUMN}={batch_id}")
                columns |= added
            accepted.select(*contract.column_names, ARRIVED, *[F.col(_MORE)[f].alias(c) for f, c in columns.items()]) \
                .write.mode("overwrite").parquet(f"{layout.silver(name)}/{BATCH_COLUMN}={batch_id}")
            quarantined.drop(_MORE).write.mode("overwrite").parquet(f"{layout.quarantine(name)}/{BATCH_COLUMN}={batch_id}")
            log.rows.append(kept.count())
        finally:
            kept.unpersist()

    decoded = messages.decode_messages(source, contract, keep=("timestamp", "value"))
    rows = decoded.withColumn(_MORE, F.from_json(F.col("value").cast("string"), "map<string,string>")).withColumnRenamed("timestamp", ARRIVED)
    writer = rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).queryName(f"{name}_with_new_fields")
    return FactLoad(spark, name, layout, writer.start(), log)


def read_open_table(spark: SparkSession, layout: Layout, contract: TableContract) -> DataFrame:
    """The stored rows: contract columns, the message's time and a column for each further field met so far."""
    extra = [T.StructField(ARRIVED, T.TimestampType())]
    extra += [T.StructField(c, T.StringType()) for c in known_fields(spark, layout, contract.name).values()]
    schema = T.StructType([*contract.schema.fields, *extra])
    path = layout.silver(contract.name)
    return spark.read.schema(schema).parquet(path).select(*schema.names) if tables.path_exists(spark, path) else spark.createDataFrame([], schema)


def field_report(spark: SparkSession, layout: Layout, contract: TableContract) -> DataFrame:
    """For each field of the stored table: whether the contract lists it, how many rows hold it and since when."""
    columns = {**{c: c for c in contract.column_names}, **known_fields(spark, layout, contract.name)}
    counts = [F.struct(F.lit(field).alias("field_name"), F.lit(field in contract.column_names).alias("in_contract"),
                       F.count(column).alias("stored_values"), F.min(F.when(F.col(column).isNotNull(), F.col(ARRIVED))).alias("first_seen"))
              for field, column in columns.items()]
    return read_open_table(spark, layout, contract).agg(F.array(*counts).alias("fields")).select(F.inline("fields"))
