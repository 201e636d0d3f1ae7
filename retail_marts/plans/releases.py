"""Gold marts published together as releases.

A release is written to a folder of its own, apart from the one being read. Once every mart is there, one small manifest
that names them all is committed, and that is the switch. A reader opens a release once and takes all its marts from
it, so old and new marts never mix; an interrupted publish commits nothing. Going back commits the earlier manifest
again, without computing anything. Readers that still hold an older release keep its files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import kpis
from retail_marts.plans import marts
from retail_marts.sources import tables

MANIFEST = "release int, mart string, path string"


@dataclass(frozen=True)
class Release:
    """All marts of one release, by their published names."""
    spark: SparkSession
    number: int
    paths: dict[str, str]

    def mart(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    def name_views(self) -> None:
        """Name every mart as a temporary view, so that all SQL of this session reads this release."""
        for name in self.paths:
            self.mart(name).createOrReplaceTempView(name)


def _manifests(spark: SparkSession, root: str) -> list[str]:
    return [f"{root}/current/v={v:06d}" for v in tables.committed_versions(spark, f"{root}/current")]


def _release_of(spark: SparkSession, manifest: str) -> Release:
    rows = spark.read.schema(MANIFEST).parquet(manifest).collect()  # one row per mart
    return Release(spark, rows[0].release, {r.mart: r.path for r in rows})


def _switch_to(release: Release, root: str) -> Release:
    rows = [(release.number, mart, path) for mart, path in release.paths.items()]
    tables.write_versioned(release.spark.createDataFrame(rows, MANIFEST).coalesce(1), f"{root}/current")
    return release


def current_release(spark: SparkSession, root: str) -> Release | None:
    """The release that readers get now; None before the first."""
    manifests = _manifests(spark, root)
    return _release_of(spark, manifests[-1]) if manifests else None


def publish_release(spark: SparkSession, silver_inputs: dict[str, DataFrame], root: str, audit_path: str | None = None) -> DataFrame:
    """Compute every mart and switch readers to them if all were written; (mart, status, rows) for each. If one fails, readers
    stay with the release they have."""
    folder = f"{root}/{uuid.uuid4().hex[:12]}"
    report = marts.publish_all(spark, silver_inputs, folder, plan=dict.fromkeys(kpis.KPIS), audit_path=audit_path)
    if not report.where("status != 'written'").count():
        latest = max((_release_of(spark, m).number for m in _manifests(spark, root)), default=0)
        _switch_to(Release(spark, latest + 1, {name: f"{folder}/{name}" for name in kpis.KPIS}), root)
    return report


def go_back(spark: SparkSession, root: str) -> Release:
    """Switch readers to the release before the current one."""
    releases = [_release_of(spark, m) for m in _manifests(spark, root)]
    earlier = [r for r in releases if r.number < releases[-1].number]
    if not earlier:
        raise ValueError("there is no earlier release to go back to")
    return _switch_to(max(earlier, key=lambda r: r.number), root)
