"""Merkle trees over datasets, with a witness for every row.

A tree is built by appending its leaves in order. Subtrees whose sibling has not been completed yet stay
open, each with the partial witnesses of its leaves; when the sibling is complete, its digest extends
them. Spark appends aligned blocks of leaves side by side, then appends the blocks' digests in the same
way, until one digest is left. The witnesses of a block's digest then extend those of its leaves.

A digest is the SHA-256 of its children's digests as hex text. Two neighbours share a parent; a last one
without a neighbour has a parent of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.llm.storage import stored


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class OpenTree:
    """Grows by one leaf at a time. ``witnesses`` holds for each leaf the siblings met so far on its way
    up: "<" and a digest where the sibling stands left, ">" where it stands right, "" for none."""

    def __init__(self) -> None:
        self.open: list[tuple[int, str, int]] = []  # height, digest and first leaf of every open subtree
        self.witnesses: list[list[str]] = []

    def append(self, leaf: str) -> None:
        self.open.append((0, leaf, len(self.witnesses)))
        self.witnesses.append([])
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._join()

    def _join(self) -> None:
        height, right, middle = self.open.pop()
        _, left, first = self.open.pop()
        for witness in self.witnesses[first:middle]:
            witness.append(">" + right)
        for witness in self.witnesses[middle:]:
            witness.append("<" + left)
        self.open.append((height + 1, _digest(left, right), first))

    def close(self, height: int) -> str:
        """Complete every subtree without further leaves and return the digest at ``height`` or, if the
        tree is higher, at its top."""
        while len(self.open) > 1 or self.open[0][0] < height:
            if len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
                self._join()
                continue
            at, digest, first = self.open.pop()
            for witness in self.witnesses[first:]:
                witness.append("")
            self.open.append((at + 1, _digest(digest), first))
        return self.open[0][1]


def _append_all(block: pa.Table, height: int) -> tuple[pa.Table, str, list[list[str]]]:
    """A block's leaves in order, its digest and its leaves' witnesses. The only block of a tree ends at its
    top, any other at the height that all full blocks have."""
    block, tree = block.sort_by("place"), OpenTree()
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    return block, tree.close(0 if block["size"][0].as_py() <= 1 << height else height), tree.witnesses


def _block_digest(height: int) -> Callable[[pa.Table], pa.Table]:
    def digest(block: pa.Table) -> pa.Table:
        _, top, _ = _append_all(block, height)
        size = -(-block["size"][0].as_py() >> height)
        return pa.table({"tree": block["tree"][:1], "size": pa.array([size], pa.int64()), "place": block["block"][:1], "digest": [top]})

    return digest


def _extended(names: list[str], height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block, _, witnesses = _append_all(block, height)
        rest, top = above["witness"][0].as_py(), above["top"][0].as_py()
        return block.select(names).append_column("witness", pa.array([w + rest for w in witnesses], pa.list_(pa.string()))) \
            .append_column("top", pa.array([top] * len(witnesses), pa.string()))

    return extend


def grown(nodes: DataFrame, height: int = 12) -> DataFrame:
    """``nodes`` (tree, size: nodes of the tree, place: gapless from 0, digest, any more columns) with
    ``witness`` and ``top``, the digest of the whole tree. A tree's size does not matter: a task holds one block of
    it at a time, at most 2 ** ``height`` nodes."""
    blocks = nodes.withColumn("block", F.shiftright("place", height))
    schema = "tree long, size long, place long, digest string"
    above = stored(blocks.groupBy("tree", "block").applyInArrow(_block_digest(height), schema), "tree-level")
    if above.where("size > 1").isEmpty():
        above = above.select("tree", "place", F.array().cast("array<string>").alias("witness"), F.col("digest").alias("top"))
    else:
        above = grown(above, height).select("tree", "place", "witness", "top")
    schema = T.StructType([*nodes.schema, T.StructField("witness", T.ArrayType(T.StringType())), T.StructField("top", T.StringType())])
    above = above.withColumnRenamed("place", "block")
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_extended(nodes.columns, height), schema)


def placed(rows: DataFrame, within: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree``, the rank of the value of ``within`` (NULL first), and ``place``, the row's
    position by ``order`` among the ``size`` rows with that value; both count from 0.

    Rows are sorted over all partitions at once, so a value with very many rows is spread; only the number of
    rows for each value and partition is gathered.
    """
    at = rows.repartitionByRange(within, *order).sortWithinPartitions(within, *order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
    at = stored(at, "sorted-leaves")
    runs = at.groupBy("_part", F.col(within).alias("_value")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    values = runs.select("_value").distinct().select("_value", (F.row_number().over(Window.orderBy("_value")) - 1).cast("long").alias("tree"))
    earlier = Window.partitionBy("_value").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))) \
        .withColumn("size", F.sum("_n").over(Window.partitionBy("_value")))
    runs = runs.join(values.withColumnRenamed("_value", "_same"), F.col("_value").eqNullSafe(F.col("_same"))).withColumnRenamed("_part", "_in")
    return at.join(runs, (F.col("_part") == F.col("_in")) & F.col(within).eqNullSafe(F.col("_value"))).select(
        *rows.columns, "tree", "size", (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"))


def manifest(leaves: DataFrame, within: str, order: list[str], height: int = 12) -> DataFrame:
    """One tree for each value of ``within`` over its rows by ``order``, and one tree over those trees.

    ``leaves`` holds a column ``leaf`` with each row's digest. Adds ``subroot``, ``root`` and ``witness``: the
    siblings from the leaf to the root. Rows that are equal in ``order`` follow their digests, so repeated
    rows each have a place. No rows give no rows. The root does not depend on ``height``, which bounds what a
    task holds.
    """
    nodes = stored(placed(leaves, within, [*order, "leaf"]).withColumn("digest", F.col("leaf")), "leaves")
    low = stored(grown(nodes, height).drop("size", "place", "digest"), "witnesses")
    subroots = stored(low.groupBy("tree").agg(F.first("top").alias("digest")), "subroots")
    subroots = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("size"), F.col("tree").alias("place"), "digest")
    high = grown(subroots, height).select(F.col("place").alias("tree"), F.col("witness").alias("_above"), F.col("top").alias("root"))
    return low.join(high, "tree").select(
        *leaves.columns, F.col("top").alias("subroot"), "root", F.concat("witness", "_above").alias("witness"))


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row: of each value its length in UTF-8 bytes, a colon and the value; "-" for NULL."""
    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    def up(digest: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith("<"), F.concat(other, digest)).otherwise(F.concat(digest, other)), 256)

    return F.aggregate(witness, leaf, up)


def proof_digest(witness: Column) -> Column:
    """The digest of a witness: of its siblings' digests in order."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.substring(s, 2, 64)), ""), 256)
