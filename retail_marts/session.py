"""Spark session settings the jobs are designed around.

* Adaptive execution re-plans at runtime: it coalesces small shuffle partitions, turns
  joins into broadcasts when a side turns out small, and splits skewed join partitions
  (one product or customer may hold a large share of the lines).
* Shuffle partitions are sized so each holds about ``target_partition_mb`` of input, with
  a floor of three waves of tasks over the cluster's cores; AQE merges the excess.
* Business dates are dates, not timestamps, but message times are compared as instants,
  so the session zone is pinned to UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shuffle_partitions(total_cores: int, input_gb: float, target_partition_mb: int = 200) -> int:
    by_size = int(input_gb * 1024 / target_partition_mb) + 1
    return max(3 * total_cores, by_size)


def recommended_conf(total_cores: int, input_gb: float) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions(total_cores, input_gb)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def build_session(app_name: str, total_cores: int, input_gb: float, master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``extra`` (for example
    ``spark.checkpoint.dir``, which must name a shared folder on a cluster) wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(total_cores, input_gb), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
