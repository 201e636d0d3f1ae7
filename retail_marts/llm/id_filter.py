"""Joins of wide rows with a list of ids that shuffle only the rows which may be on the list.

The ids set bits in a bitmap of fixed size (2 MB), so it may always be broadcast. Rows whose bit is
unset are certainly not on the list; only the others take part in the exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_key``, never NULL, that only rows of the same doc_id and text share."""
    return docs.withColumn("_key", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``_listed``: whether the row's key may be among ``ids``."""
    number = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1
    maps = ids.groupBy(F.bitmap_bucket_number(number).alias("_map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("_bits"))
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = rows.withColumn("_map", F.bitmap_bucket_number(number)).join(F.broadcast(maps), "_map", "left")
    return joined.withColumn("_listed", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))).drop("_map", "_bits")


def join_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Inner join with ``listed``, which holds few of the keys of ``rows``."""
    return _marked(rows, listed.select(key), key).where("_listed").drop("_listed").join(listed, key)


def drop_listed(rows: DataFrame, ids: DataFrame, key: str, repeated: DataFrame | None = None) -> DataFrame:
    """``rows`` without those whose key is among ``ids``; a NULL key is never dropped. Of the rows that
    share a key among ``repeated`` one is kept."""
    marked = _marked(rows, ids if repeated is None else ids.union(repeated), key)
    rest = marked.where("_listed").drop("_listed").join(ids, key, "left_anti")
    if repeated is not None:
        rest = rest.dropDuplicates([key])
    return marked.where("NOT _listed").select(rows.columns).union(rest.select(rows.columns))
