"""Ingest of landing tables in different file formats, with column types inferred once.

The first run of a table infers each column's type from every value that has arrived and stores the types
beside the checkpoint. Later runs read only new files and keep the stored types: a value that does not fit is
NULL in bronze and stays in ``_rescued_data``, so a table never changes its schema because of one bad file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.contracts import TableContract
from retail_marts.functions import json_fields
from retail_marts.sources import landing, tables
from retail_marts.streaming import bronze
from retail_marts.streaming.topics import NO_AGE_LIMIT


@dataclass(frozen=True)
class LandingTable:
    """A configured table: which columns to take from the files of ``path``, in 'csv' or 'json' format."""
    name: str
    file_format: str
    path: str
    columns: tuple[str, ...]


# ---- JSON lines ----------------------------------------------------------------------------

def _json_lines(spark: SparkSession, table: LandingTable, streaming: bool) -> DataFrame:
    reader = spark.readStream.option("maxFileAge", NO_AGE_LIMIT) if streaming else spark.read
    lines = reader.format("text").option("lineSep", "\n").option("pathGlobFilter", "*.json").load(table.path)
    return lines.select(F.col("_metadata.file_path").alias("_source_file"), "value").where(F.col("value") != "")


def _with_value(kind: Column) -> Column:
    return kind.isNotNull() & (kind != "VOID")


def infer_json_types(lines: DataFrame, table: LandingTable) -> DataFrame:
    """(table_name, column_name, data_type) over all values of JSON ``lines`` that are not null: bigint if each is a
    64-bit integer, double if each is a number, else string."""
    objects = lines.select(F.explode(json_fields.parse_objects(F.col("value"), table.columns)).alias("o"))
    fields = [F.struct(F.lit(c).alias("column_name"), json_fields.kind_of(F.col("o").getField(c)).alias("kind")) for c in table.columns]
    kinds = objects.select(F.explode(F.array(*fields)).alias("f")).select("f.*")
    kind, has = F.col("kind"), _with_value(F.col("kind"))
    found = kinds.groupBy("column_name").agg(
        F.bool_and(F.when(has, json_fields.kind_fits(kind, "bigint"))).alias("whole"),
        F.bool_and(F.when(has, json_fields.kind_fits(kind, "double"))).alias("number"))
    data_type = F.when(F.col("whole"), "bigint").when(F.col("number"), "double").otherwise("string")
    return found.select(F.lit(table.name).alias("table_name"), "column_name", data_type.alias("data_type"))


def _json_value(field: Column, data_type: str) -> Column:
    """The field as ``data_type``. Any value fits a string: one that is not text is kept as JSON."""
    if data_type == "string":
        kind = json_fields.kind_of(field)
        return F.when(_with_value(kind) & (kind != "STRING"), F.to_json(field)).otherwise(json_fields.typed_value(field, "string"))
    return json_fields.typed_value(field, data_type)


def parse_json_records(lines: DataFrame, types: dict[str, str]) -> DataFrame:
    """One row per object of JSON ``lines``. Fields of another type and lines that are not JSON are in ``_rescued_data``."""
    objects = json_fields.parse_objects(F.col("value"), list(types))
    staged = lines.select("_source_file", "value", F.explode(F.coalesce(objects, F.array(F.lit(None)))).alias("o"))
    typed = staged.select("*", F.struct(*[_json_value(F.col("o").getField(c), t).alias(c) for c, t in types.items()]).alias("typed"))
    misfits = [F.when(_with_value(json_fields.kind_of(F.col("o").getField(c))) & F.col("typed").getField(c).isNull(),
                      F.to_json(F.col("o").getField(c))).alias(c) for c in types]
    rescued = (F.when(F.col("o").isNull(), F.to_json(F.struct(F.lit("not_object").alias("reason"), F.col("value").alias("line"))))
               .when(F.coalesce(*misfits).isNotNull(), F.to_json(F.struct(F.lit("bad_value").alias("reason"), F.struct(*misfits).alias("values")))))
    return typed.select("typed.*", rescued.alias("_rescued_data"), "_source_file")


# ---- both formats --------------------------------------------------------------------------

def _infer(spark: SparkSession, table: LandingTable) -> DataFrame:
    if table.file_format == "json":
        return infer_json_types(_json_lines(spark, table, streaming=False), table)
    return landing.infer_column_types(landing.number_lines(landing.read_landing_files(spark, table.path)), table.name)


def column_types(spark: SparkSession, table: LandingTable, checkpoint: str) -> dict[str, str]:
    """The type of each of the table's columns; inferred from what has arrived on the first call, stored from then
    on. A column that has no values yet is a string."""
    path = f"{checkpoint}/_schema"
    if not tables.path_exists(spark, f"{path}/_SUCCESS"):
        _infer(spark, table).coalesce(1).write.mode("overwrite").parquet(path)
    stored = {r.column_name: r.data_type for r in spark.read.parquet(path).collect()}  # one row per column
    return {c: stored.get(c, "string") for c in table.columns}


def _reader(spark: SparkSession, table: LandingTable, types: dict[str, str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    if table.file_format == "json":
        return _json_lines(spark, table, streaming=True), lambda batch: parse_json_records(batch, types)
    if table.file_format != "csv":
        raise ValueError(f"unsupported file format {table.file_format!r}")
    contract = TableContract(table.name, tuple((c, t, True) for c, t in types.items()), (), "append")
    lines = landing.read_landing_files(spark, table.path, streaming=True)
    return lines, lambda batch: landing.parse_records(landing.number_lines(batch), contract, keep_misfits=True)


def ingest(spark: SparkSession, table: LandingTable, bronze_path: str, checkpoint: str) -> bronze.IngestOutcome:
    """Append the table's new files to bronze by its stored types. Never raises."""
    try:
        lines, parse = _reader(spark, table, column_types(spark, table, checkpoint))
        return bronze.append_new(spark, lines, parse, bronze_path, checkpoint, table.name)
    except Exception as exc:  # one table's failure must not stop the others
        return bronze.IngestOutcome(table.name, "failed", 0, str(exc) or repr(exc))


def ingest_configured(spark: SparkSession, configured: Sequence[LandingTable], bronze_root: str,
                      checkpoint_root: str) -> list[bronze.IngestOutcome]:
    """Ingest every table, a few at a time; one that fails is reported and the others go on."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(lambda t: ingest(spark, t, f"{bronze_root}/{t.name}", f"{checkpoint_root}/{t.name}"), configured))


def column_report(spark: SparkSession, table: LandingTable, bronze_path: str, checkpoint: str) -> DataFrame:
    """Per column its stored type, the rows with a value in bronze and the values that were rescued because they did
    not fit the type. A table without rows has counts of 0."""
    types = column_types(spark, table, checkpoint)
    columns = spark.createDataFrame([(table.name, table.file_format, c, t) for c, t in types.items()],
                                    "table_name string, file_format string, column_name string, data_type string")
    if not bronze.has_rows(spark, bronze_path):
        return columns.withColumns({"stored_values": F.lit(0).cast("long"), "rescued_values": F.lit(0).cast("long")})
    values = F.from_json("_rescued_data", "struct<values: map<string, string>>")["values"]
    rows = bronze.read_bronze(spark, bronze_path).select(*types, values.alias("_misfits"))
    counts = rows.agg(*[F.struct(F.count(c).alias("s"), F.count(F.col("_misfits").getItem(c)).alias("r")).alias(c) for c in types])
    per_column = counts.select(F.explode(F.create_map(*[x for c in types for x in (F.lit(c), F.col(c))])).alias("column_name", "n"))
    return columns.join(per_column, "column_name").select(
        "table_name", "file_format", "column_name", "data_type", F.col("n.s").alias("stored_values"), F.col("n.r").alias("rescued_values"))
