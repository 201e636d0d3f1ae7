"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.sources.tables import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back, which cuts
    its lineage: a lost executor costs a reread, not a recomputation."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
