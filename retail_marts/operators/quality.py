"""Schema validation, data-quality profiling and quarantine of rows without a key.

Profiling a frame costs one scan: a key aggregation that carries the NULL counts along
(partial aggregation makes hot keys cheap). Validation compares schemas only and runs no
job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.contracts import TableContract
from retail_marts.operators.sizing import keep_where

PROBLEM_SCHEMA = "table_name string, column_name string, problem string, expected string, actual string"
REPORT_SCHEMA = "table_name string, metric string, column_name string, value bigint"


def schema_problems(schema: T.StructType, contract: TableContract) -> list[tuple[str, str, str, str | None]]:
    """(column, problem, expected, actual) for every contract column that is missing from
    ``schema`` or has another type. Names compare case-sensitively and types by exact simple
    name; extra columns, order and nullability never count."""
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    out = []
    for name, expected in contract.types.items():
        if name not in actual:
            out.append((name, "missing", expected, None))
        elif actual[name] != expected:
            out.append((name, "type", expected, actual[name]))
    return out


def validate_schema(schema: T.StructType, contract: TableContract) -> bool:
    return not schema_problems(schema, contract)


def schema_problem_frame(spark: SparkSession, schemas: dict[str, T.StructType],
                         contracts: dict[str, TableContract]) -> DataFrame:
    rows = [
        (table, *problem)
        for table, schema in schemas.items()
        for problem in schema_problems(schema, contracts[table])
    ]
    return spark.createDataFrame(rows, PROBLEM_SCHEMA)


def null_and_row_counts(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Long form (table_name, metric, column_name, value): one 'null_count' row per column and
    one 'row_count' row, from a single aggregation. Only NULL counts, not '' or NaN."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit("null_count").alias("metric"), F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("value")) for i, c in enumerate(columns)]
    entries.append(F.struct(F.lit("row_count").alias("metric"),
                            F.lit(None).cast("string").alias("column_name"), F.col("rows").alias("value")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.metric", "e.column_name", F.col("e.value").cast("bigint").alias("value"))


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: the number of distinct key values seen in two or more rows (groups, not
    surplus rows); all NULL keys form one group."""
    return df.groupBy(*keys).count().agg(F.count_if(F.col("count") > 1).cast("bigint").alias("duplicate_keys"))


def quality_report(df: DataFrame, contract: TableContract, table_name: str | None = None) -> DataFrame:
    """Null counts per contract column, duplicated primary keys and row count, in long form,
    from a single pass: rows are grouped by key (partial aggregation absorbs hot keys) with
    per-column null counts riding along, then folded into the totals. The report never
    stops a load."""
    name = table_name or contract.name
    cols = [c for c in contract.column_names if c in df.columns]
    if not contract.keys:
        return null_and_row_counts(df, cols, name)
    per_key = df.groupBy(*contract.keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    totals = per_key.agg(
        F.sum("_rows").alias("rows"), F.count_if(F.col("_rows") > 1).alias("dups"),
        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(cols))])
    none = F.lit(None).cast("string")
    entries = [F.struct(F.lit("null_count").alias("metric"), F.lit(c).alias("column_name"),
                        F.coalesce(F.col(f"n{i}"), F.lit(0)).alias("value")) for i, c in enumerate(cols)]
    entries.append(F.struct(F.lit("duplicate_primary_keys").alias("metric"), none.alias("column_name"),
                            F.col("dups").alias("value")))
    entries.append(F.struct(F.lit("row_count").alias("metric"), none.alias("column_name"),
                            F.coalesce(F.col("rows"), F.lit(0)).alias("value")))
    return totals.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(name).alias("table_name"), "e.metric", "e.column_name", F.col("e.value").cast("bigint").alias("value"))


def null_key(keys: Sequence[str]):
    cond = F.col(keys[0]).isNull()
    for k in keys[1:]:
        cond = cond | F.col(k).isNull()
    return cond


def split_quarantine(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): rows with a NULL key part go to quarantine with
    ``_reason`` 'null_key'; every row lands in exactly one of the two."""
    bad = null_key(keys)
    accepted = keep_where(df, ~bad)
    quarantined = keep_where(df, bad).withColumn("_reason", F.lit("null_key"))
    return accepted, quarantined
