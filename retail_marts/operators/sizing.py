"""Plan-shaping helpers: spreading under-partitioned input over
all cores, and a filter that keeps expensive projections from being recomputed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Before CPU-heavy per-row work (JSON or CSV parsing), spread an input that has fewer
    partitions than the cluster has cores (a few large row groups) round-robin over all
    cores. Inputs that already have enough splits, and streams, are returned unchanged, so
    at scale this adds no shuffle."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, emitted as zero or one row per input row.

    Equivalent to ``df.where(condition)``, but the optimizer cannot push it below ``df``'s
    projection, so expensive derived columns (decoded JSON fields) are computed once per
    row instead of once in a pushed-down filter and again in the projection."""
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.explode(packed).alias("_row")).select("_row.*")
