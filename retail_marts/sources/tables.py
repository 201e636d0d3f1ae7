"""Table storage: a shared work root, versioned Parquet snapshots and catalog registration.

A merged dimension is written as a new snapshot directory ``<table>/v=<n>`` and readers pick
the highest snapshot whose write committed (``_SUCCESS``), so a merge never overwrites the
files it is reading and a failed write leaves the previous snapshot in place. One writer
per table is assumed.

A keyed table (``merge_keyed``) is dealt over buckets by a hash of its key. A merge reads and writes only the
buckets that its batch touches; the table is, for each bucket, what the latest committed write of it holds.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_DIR = re.compile(r"^v=(\d+)$")
_BUCKET = "_bucket"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session (a test or
    a laptop run) without one gets a fresh local folder, set as its checkpoint dir; on a
    cluster the setting is required, since executors cannot share a machine-local folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="retail-marts-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_names(spark, root):
        m = _VERSION_DIR.match(name)
        if m and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def read_versioned(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root}/v={versions[-1]:06d}")


def write_versioned(df: DataFrame, root: str) -> str:
    spark = df.sparkSession
    versions = [int(m.group(1)) for m in (_VERSION_DIR.match(n) for n in list_names(spark, root)) if m]
    path = f"{root}/v={(max(versions) + 1 if versions else 1):06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def bucket_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder that holds each bucket of a keyed table now."""
    found = {}
    for version in committed_versions(spark, root):
        folder = f"{root}/v={version:06d}"
        found.update({int(n.split("=")[1]): f"{folder}/{n}" for n in list_names(spark, folder) if n.startswith(f"{_BUCKET}=")})
    return found


def read_keyed(spark: SparkSession, root: str, buckets: Sequence[int] | None = None) -> DataFrame | None:
    """A keyed table, or only its ``buckets``; None before the first merge."""
    folders = bucket_folders(spark, root)
    if not folders:  # nothing, or a first merge without rows
        return read_versioned(spark, root)
    schema = spark.read.parquet(next(iter(folders.values()))).schema
    chosen = [path for bucket, path in folders.items() if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def merge_keyed(batch: DataFrame, root: str, keys: Sequence[str], merge: Callable[[DataFrame | None], DataFrame]) -> list[int]:
    """Replace the buckets of a keyed table that hold a key of ``batch`` by what ``merge`` makes of them, and return them.

    ``merge`` gets the stored rows of those buckets (None: no table yet) and returns all rows they are to hold. A bucket
    keeps its number for the table's whole life, so their count is stored with the table."""
    spark = batch.sparkSession
    current = read_versioned(spark, root) if not (folders := bucket_folders(spark, root)) else None
    count = _bucket_count(spark, root)

    def bucket() -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")

    touched = sorted(r[0] for r in batch.select(bucket()).distinct().collect())  # at most ``count`` numbers
    if not touched and (folders or current is not None):
        return []
    rows = merge(read_keyed(spark, root, touched) if folders else current)
    if touched:
        versions = [int(m.group(1)) for m in (_VERSION_DIR.match(n) for n in list_names(spark, root)) if m]
        rows.withColumn(_BUCKET, bucket()).repartition(len(touched), _BUCKET).write.partitionBy(_BUCKET).parquet(
            f"{root}/v={max(versions, default=0) + 1:06d}")
    else:
        write_versioned(rows, root)
    return touched


def _bucket_count(spark: SparkSession, root: str) -> int:
    """The table's number of buckets: ``spark.sql.shuffle.partitions`` at its first merge, 64 at most."""
    stored = [int(n.split("-")[1]) for n in list_names(spark, root) if n.startswith("_buckets-")]
    if stored:
        return stored[0]
    count = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 64)
    fs, p = _fs(spark, f"{root}/_buckets-{count}")
    fs.mkdirs(p)
    return count


def register_table(spark: SparkSession, namespace: str, name: str, location: str,
                   fmt: str = "parquet") -> None:
    """Idempotently create ``namespace`` and name an existing storage location as an
    external table; partitions found under the location are recovered into the catalog.
    Registering the same location again picks up what was written since; a new location replaces the
    table's definition (only catalog metadata is dropped, never data)."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    qualified = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        current = [r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
                   if r.col_name == "Location"]
        if current and current[0].removeprefix("file:").rstrip("/") == location.removeprefix("file:").rstrip("/"):
            _refresh(spark, namespace, name)
            return
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{location}'")
    _refresh(spark, namespace, name)


def register_keyed(spark: SparkSession, namespace: str, name: str, root: str) -> None:
    """Name a keyed table in the catalog, each bucket as a partition at the folder that holds it now."""
    folders = bucket_folders(spark, root)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read_keyed(spark, root).schema)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
    spark.sql(f"CREATE TABLE `{namespace}`.`{name}` ({schema}, {_BUCKET} int) USING parquet PARTITIONED BY ({_BUCKET}) LOCATION '{root}'")
    if folders:
        parts = " ".join(f"PARTITION ({_BUCKET}={b}) LOCATION '{path}'" for b, path in folders.items())
        spark.sql(f"ALTER TABLE `{namespace}`.`{name}` ADD {parts}")


def _refresh(spark: SparkSession, namespace: str, name: str) -> None:
    """Make partitions and files written since the last look readable by name."""
    if [c for c in spark.catalog.listColumns(f"{namespace}.{name}") if c.isPartition]:
        spark.catalog.recoverPartitions(f"{namespace}.{name}")
    spark.catalog.refreshTable(f"{namespace}.{name}")


def append_table(df: DataFrame, path: str) -> None:
    """Append rows; a batch may carry new columns (additive schema change)."""
    df.write.mode("append").parquet(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose appends added columns: older rows read the new columns as NULL."""
    return spark.read.option("mergeSchema", True).parquet(path)
