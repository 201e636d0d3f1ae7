"""A verifiable manifest of all documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.merkle import folded, manifest, proof_digest, row_digest
from retail_marts.llm.storage import read_table


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle tree per language under one root, and whether it still verifies once
    every seventh document (by a hash of its id) claims one character more than it has."""
    docs = read_table(spark, folder, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claimed = F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select(
        "doc_id", "lang", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        row_digest("doc_id", "source", "lang", claimed, "text").alias("claimed"))
    proven = manifest(leaves, "lang", ["doc_id"]).withColumn("folded_root", folded(F.col("claimed"), F.col("witness")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("witness")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
