"""CSV landing files → typed bronze records, binding fields by each file's header names.

A landing file's first line is its header, and files may list the contract columns in any
order, so fields bind by name per file. Lines arrive either as a landing-lines table
(one row per text line) or straight from files, read in splits and numbered afterwards.
Both routes end in ``parse_records``, which is pure Column expressions: it runs unchanged
on batch and streaming frames and keeps all parsing inside the JVM.

Bronze records carry lineage: ``_source_file``, ``_line_no``, ``_landed_at`` (the file's
arrival time, which orders landing batches) and ``_rescued_data`` (NULL when the line fit
the schema, else a JSON note with the reason and the raw line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.contracts import TableContract
from retail_marts.functions.text import (
    is_iso_date,
    is_iso_timestamp,
    is_plain_decimal,
    is_whole_bigint,
    is_whole_int,
    plain_decimal,
    split_csv_line,
    strict_iso_date,
)
from retail_marts.operators.sizing import spread_for_cpu

SYSTEM_COLUMNS = ("_rescued_data", "_source_file", "_ingest_time")
LINEAGE_COLUMNS = ("_source_file", "_line_no", "_landed_at")


def attach_headers(lines: DataFrame) -> DataFrame:
    """Data lines of a landing-lines frame (source_file, line_no, line, landed_at), each with
    its file's header line. Empty lines and the header itself are not data lines."""
    headers = lines.where(F.col("line_no") == 1).select(
        "source_file", F.col("line").alias("header_line")
    )
    data = spread_for_cpu(lines.where((F.col("line_no") > 1) & (F.col("line") != "")))
    # One header per file: by its size in bytes, Spark broadcasts it or shuffles both sides.
    return data.join(headers, "source_file", "left")


def read_landing_files(spark: SparkSession, path: str, streaming: bool = False,
                       glob: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """Every line of the landing files under ``path`` (batch or stream) with the start of the file
    block it was read from. A large file is read by several tasks."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("lineSep", "\n").option("pathGlobFilter", glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if streaming:  # a file that lands late must be read, however old it is
        reader = reader.option("maxFileAge", "36500d")
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Data lines of ``read_landing_files`` (batch), each with its line number and its file's header.

    A task reads a block's lines one after another, so a line's number is its place in the block
    after the lines of the file's earlier blocks. That takes one count per block. The counts are sent
    to every task (the file listing holds as many entries), so the lines are parsed where they were read:
    dealt by file, a bulk file's lines would all be parsed by one task.
    """
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    blocks = placed.groupBy("source_file", "block").agg(
        F.count("*").alias("n"), F.min("_at").alias("start"), F.min_by("line", "_at").alias("top"))
    in_file = Window.partitionBy("source_file").orderBy("block")
    earlier = F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("source_file", "block", (earlier - F.col("start") + 1).alias("_shift"),
                           F.first("top").over(in_file).alias("header_line"))
    numbered = placed.join(F.broadcast(blocks), ["source_file", "block"]).select(
        "source_file", (F.col("_at") + F.col("_shift")).cast("int").alias("line_no"), "line", "landed_at", "header_line")
    return numbered.where((F.col("line_no") > 1) & (F.col("line") != ""))


def _convert(raw: Column, data_type: str) -> tuple[Column, Column]:
    """(typed value, is-bad flag) for one raw CSV field; a bad value becomes NULL."""
    if data_type == "string":
        return raw, F.lit(False)
    if data_type == "date":
        value = strict_iso_date(raw)
    elif data_type == "double":
        value = plain_decimal(raw)
    elif data_type == "int":
        value = F.when(is_whole_int(raw), raw.try_cast("int"))
    elif data_type == "bigint":
        value = F.when(is_whole_bigint(raw), raw.try_cast("bigint"))
    elif data_type == "timestamp":
        value = F.when(is_iso_timestamp(raw), raw.try_cast("timestamp"))
    else:
        raise ValueError(f"unsupported contract type {data_type!r}")
    return value, raw.isNotNull() & value.isNull()


def parse_records(lines: DataFrame, contract: TableContract, keep_misfits: bool = False) -> DataFrame:
    """Data lines with header → contract columns + rescued data + lineage. With ``keep_misfits`` the rescued
    data also names each field that did not fit its type, with its text."""
    fields = split_csv_line(F.col("line"))
    header = split_csv_line(F.col("header_line"))
    staged = lines.select(
        "source_file", "line_no", "line", "landed_at",
        fields.alias("_fields"), header.alias("_header"),
    )
    values, bads, misfits = [], [], []
    for name, data_type in contract.types.items():
        pos = F.array_position("_header", name).cast("int")
        raw = F.when(pos > 0, F.try_element_at("_fields", pos))
        value, bad = _convert(raw, data_type)
        values.append(value.alias(name))
        bads.append(bad)
        misfits.append(F.when(bad, raw).alias(name))
    any_bad = F.greatest(*bads) if len(bads) > 1 else bads[0]
    reason = (
        F.when(F.size("_fields") != F.size("_header"), F.lit("field_count"))
        .when(any_bad, F.lit("bad_value"))
    )
    rescued = F.when(
        reason.isNotNull(),
        F.to_json(F.struct(reason.alias("reason"), F.col("line").alias("line"),
                           *([F.struct(*misfits).alias("values")] if keep_misfits else []))),
    )
    return staged.select(
        *values,
        rescued.alias("_rescued_data"),
        F.col("source_file").alias("_source_file"),
        F.col("line_no").alias("_line_no"),
        F.col("landed_at").alias("_landed_at"),
    )


def records_from_lines(lines: DataFrame, contract: TableContract) -> DataFrame:
    """Landing-lines table → bronze records (batch)."""
    return parse_records(attach_headers(lines), contract)


def rescue_reason(records: DataFrame) -> Column:
    return F.get_json_object(F.col("_rescued_data"), "$.reason")


def header_check(lines: DataFrame, contract: TableContract) -> DataFrame:
    """One row per landing file: contract columns missing from its header, header names the
    contract lacks, whether the order matches, and whether the file passes (nothing missing)."""
    expected = F.array(*[F.lit(c) for c in contract.column_names])
    header = split_csv_line(F.col("line"))
    heads = lines.where(F.col("line_no") == 1).select(
        F.col("source_file").alias("file_name"), header.alias("h")
    )
    missing = F.array_join(F.filter(expected, lambda c: ~F.coalesce(F.array_contains("h", c), F.lit(False))), ",")
    unexpected = F.array_join(F.filter("h", lambda c: ~F.array_contains(expected, c)), ",")
    return heads.select(
        F.lit(contract.name).alias("table_name"),
        "file_name",
        missing.alias("missing"),
        unexpected.alias("unexpected"),
        (F.col("h") == expected).alias("same_order"),
        (missing == "").alias("passes"),
    )


INFERRED_TYPE_ORDER = ("int", "bigint", "double", "date", "timestamp")


def infer_column_types(lines_with_header: DataFrame, table_name: str) -> DataFrame:
    """Infer each header column's type from every non-empty value of every data line.

    One distributed aggregation: (column name, value) pairs are exploded and reduced with
    ``bool_and`` per candidate type; partial aggregation keeps the shuffle to one row per
    column per partition. A column is the first type every value parses as, else string.
    """
    pairs = lines_with_header.select(
        F.explode(F.arrays_zip(split_csv_line(F.col("header_line")).alias("name"),
                               split_csv_line(F.col("line")).alias("value"))).alias("p")
    ).select(F.col("p.name").alias("column_name"), F.col("p.value").alias("value"))
    pairs = pairs.where(F.col("column_name").isNotNull())
    checks = {
        "int": is_whole_int, "bigint": is_whole_bigint, "double": is_plain_decimal,
        "date": is_iso_date, "timestamp": is_iso_timestamp,
    }
    v = F.col("value")
    aggs = [F.count(v).alias("n_values")] + [
        F.coalesce(F.bool_and(F.when(v.isNotNull(), checks[t](v))), F.lit(True)).alias(t)
        for t in INFERRED_TYPE_ORDER
    ]
    per_column = pairs.groupBy("column_name").agg(*aggs)
    chosen = F.lit("string")
    for t in reversed(INFERRED_TYPE_ORDER):
        chosen = F.when(F.col(t), F.lit(t)).otherwise(chosen)
    chosen = F.when(F.col("n_values") == 0, F.lit("string")).otherwise(chosen)
    return per_column.select(F.lit(table_name).alias("table_name"), "column_name", chosen.alias("data_type"))
