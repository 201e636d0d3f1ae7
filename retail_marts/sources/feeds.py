"""Readers for the raw retail feeds stored as tables.

Landing-line tables hold CSV landing files one text line per row
(file_name, line_no, line, landed_at). Message tables hold topic messages with the columns
of a topic source (key, value, topic, partition, offset, timestamp, timestampType).
Reads are lazy Parquet scans, so column pruning and filters reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.contracts import DEFAULT_CONTRACTS, TableContract, contracts_from_table

LANDING_FEEDS = {"customers": "customer_files", "products": "product_files"}
MESSAGE_FEEDS = {"orders": "order_messages", "transactions": "transaction_messages", "stock": "stock_messages"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def landing_lines(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Landing lines of one dimension table: source_file, line_no, line, landed_at."""
    df = read_table(spark, tables_dir, LANDING_FEEDS[table])
    return df.selectExpr("file_name AS source_file", "line_no", "line", "landed_at")


def messages(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGE_FEEDS[table])


def contracts(spark: SparkSession, tables_dir: str | None = None) -> dict[str, TableContract]:
    """Contracts from the schema_contracts table when a folder is given, else the defaults."""
    if tables_dir is None:
        return dict(DEFAULT_CONTRACTS)
    found = contracts_from_table(read_table(spark, tables_dir, "schema_contracts"))
    return {**DEFAULT_CONTRACTS, **found}
