"""Gold marts: publish every KPI as a table by a fixed plan and report each outcome.

Daily and monthly marts are partitioned by ``year`` (derived from their date when the KPI
has no year column) and written with dynamic partition overwrite, so a publish replaces
only the years it writes and keeps the others. Every other mart is replaced whole.
Publishing the same inputs twice leaves every mart unchanged. A plan entry without a KPI
in the registry is reported as 'missing', and one whose write fails as 'failed', while the
rest are still written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.operators import audit, kpis
from retail_marts.sources import tables

# Marts written by a refresh, in publishing order, with the date column whose year
# partitions the mart (None: the mart is replaced whole).
MART_PLAN: dict[str, str | None] = {name: k.partition_by_year_of for name, k in kpis.KPIS.items()}

REPORT_SCHEMA = "mart string, status string, rows bigint"


def publish_mart(df: DataFrame, path: str, year_of: str | None = None) -> None:
    """Write one mart. With ``year_of``, partition by year and replace only the years present
    in ``df``; otherwise replace the mart."""
    if year_of is None:
        df.write.mode("overwrite").parquet(path)
        return
    if "year" not in df.columns:
        df = df.withColumn("year", F.year(F.col(year_of)))
    (df.repartition("year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("year").parquet(path))


def read_mart(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def publish_all(spark: SparkSession, silver_inputs: dict[str, DataFrame], gold_root: str,
                plan: dict[str, str | None] | None = None,
                builders: dict[str, Callable[[], DataFrame]] | None = None,
                parallelism: int = 4, namespace: str | None = None,
                audit_path: str | None = None) -> DataFrame:
    """Compute and write every planned mart under ``gold_root``; one (mart, status, rows) row
    per plan entry, rows counted from the written table. Marts are derived from shared
    rollups (three scans of the transaction lines in all) and, being independent, are
    written by a few concurrent jobs. With ``namespace``, each mart is also named in the
    catalog as soon as it is written; with ``audit_path``, the error of a failed mart is logged."""
    plan = MART_PLAN if plan is None else plan
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    rollups = kpis.Rollups(silver_inputs)
    builders = rollups.marts() if builders is None else builders

    def publish(name: str) -> tuple[str, str, int]:
        build = builders.get(name)
        if build is None:
            return name, "missing", 0
        path = f"{gold_root}/{name}"
        try:
            mart = build()
            publish_mart(mart, path, plan[name])
            rows = spark.read.schema(mart.schema).parquet(path).count()
            if namespace and (rows or plan[name] is None):  # an empty partitioned mart has no file to name yet
                tables.register_table(spark, namespace, name, path)
            return name, "written", rows
        except Exception as exc:  # one mart failing must not stop the others; it is reported
            if audit_path:
                audit.log_audit(spark, audit_path, f"gold_{name}", "failed", str(exc) or repr(exc), 0)
            return name, "failed", 0

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            report = list(pool.map(publish, plan))
    finally:
        rollups.release()
    return spark.createDataFrame(report, REPORT_SCHEMA)


def register_marts(spark: SparkSession, gold_root: str, namespace: str = "gold",
                   plan: dict[str, str | None] = MART_PLAN) -> None:
    """Name every written mart in the catalog as ``namespace.<mart>``."""
    for name in plan:
        path = f"{gold_root}/{name}"
        if tables.path_exists(spark, path):
            tables.register_table(spark, namespace, name, path)
