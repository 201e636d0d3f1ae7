"""Result comparison for tests: rows as multisets, floats within a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re) and all(close(x, y) for x, y in zip(ra, re)), (
            f"{label}: row {i} differs: {ra} vs {re}")


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


FEEDS = ["customer_files", "product_files", "order_messages", "transaction_messages",
         "stock_messages", "schema_contracts"]
