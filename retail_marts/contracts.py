"""Table contracts: the fixed silver schema, key and load type of every retail table.

A contract is metadata (a handful of rows per table), so it is held on the driver as a
frozen dataclass. Contracts can be read from a ``schema_contracts`` table
(table_name, column_name, ordinal, data_type, nullable, is_key, load_type) or taken from
the built-in defaults below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[tuple[str, str, bool], ...]  # (column, simple type name, nullable)
    keys: tuple[str, ...]
    load_type: str  # 'scd1', 'scd2' or 'append'

    @property
    def column_names(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    @property
    def types(self) -> dict[str, str]:
        return {c: t for c, t, _ in self.columns}

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, SIMPLE_TYPES[t], n) for c, t, n in self.columns])

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.column_names if c not in self.keys]


def _contract(name, load_type, keys, *columns):
    return TableContract(name, tuple(columns), tuple(keys), load_type)


# Silver contracts of the retail tables: column, type, nullable; keys; load type.
DEFAULT_CONTRACTS: dict[str, TableContract] = {
    "customers": _contract(
        "customers", "scd1", ["customer_id"],
        ("customer_id", "string", False), ("name", "string", True),
        ("email", "string", True), ("join_date", "date", True),
    ),
    "products": _contract(
        "products", "scd2", ["product_id"],
        ("product_id", "string", False), ("product_name", "string", True),
        ("category", "string", True), ("price", "double", True),
    ),
    "orders": _contract(
        "orders", "append", ["order_id"],
        ("order_id", "string", False), ("customer_id", "string", True),
        ("product_id", "string", True), ("order_date", "date", True), ("status", "string", True),
    ),
    "transactions": _contract(
        "transactions", "append", ["transaction_id"],
        ("transaction_id", "string", True), ("order_id", "string", True),
        ("product_id", "string", True), ("quantity", "int", True),
        ("price", "double", True), ("transaction_date", "date", True),
    ),
    "stock": _contract("stock", "append", [], ("id", "string", True), ("value", "string", True)),
}


def contracts_from_table(df: DataFrame) -> dict[str, TableContract]:
    """Build contracts from a schema-contracts table; it is small metadata, so it is collected."""
    rows = df.select(
        "table_name", "column_name", "ordinal", "data_type", "nullable", "is_key", "load_type"
    ).distinct().collect()
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    out = {}
    for name, rs in by_table.items():
        rs.sort(key=lambda r: r.ordinal)
        out[name] = TableContract(
            name,
            tuple((r.column_name, r.data_type, bool(r.nullable)) for r in rs),
            tuple(r.column_name for r in rs if r.is_key),
            rs[0].load_type,
        )
    return out


def contract_with_extra(contract: TableContract, *extra: tuple[str, str, bool]) -> TableContract:
    """The contract plus additive columns (schema evolution)."""
    return TableContract(contract.name, contract.columns + tuple(extra), contract.keys, contract.load_type)
