"""Audit log: one appended row per load outcome (time, table, status, message, row count)."""

from __future__ import annotations

import re
import threading
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Loads may run concurrently in one application; appends to one log folder are serialized.
_APPEND_LOCK = threading.Lock()

AUDIT_SCHEMA = "timestamp timestamp, table_name string, status string, message string, record_count bigint"

# Option names whose values are secrets; their values are masked in audit messages.
_SECRET = re.compile(
    r"(?i)((?:password|passwd|secret|token|api[_.-]?key|access[_.-]?key|account[_.-]?key|sasl\.jaas\.config|credential)s?"
    r"[\"']?\s*[=:]\s*)(\"[^\"]*\"|'[^']*'|[^\s,;]+)"
)
_BEARER = re.compile(r"(?i)\b(bearer|basic)\s+[\w.~+/=-]+")
_USER_INFO = re.compile(r"(?<=://)[^/\s@]+@|\b[^\s:/@]+:[^\s:/@]+@(?=[\w.-]+)")


def redact(message: str) -> str:
    message = _USER_INFO.sub("***@", _BEARER.sub(r"\1 ***", message or ""))
    return _SECRET.sub(lambda m: m.group(1) + "***", message)


def audit_row(spark: SparkSession, table_name: str, status: str, message: str = "",
              record_count: int = 0) -> DataFrame:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame([(now, table_name, status, redact(message), int(record_count))], AUDIT_SCHEMA)


def log_audit(spark: SparkSession, audit_path: str, table_name: str, status: str,
              message: str = "", record_count: int = 0) -> DataFrame:
    """Append one audit row to the log at ``audit_path`` and return it."""
    row = audit_row(spark, table_name, status, message, record_count)
    with _APPEND_LOCK:
        row.coalesce(1).write.mode("append").parquet(audit_path)
    return row


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)
