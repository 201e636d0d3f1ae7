"""Token counts and byte-level BPE of every document. ``tokenizer_dir`` holds the vocabulary files
and defaults to the folder that the environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.byte_bpe import decoded, encoded
from retail_marts.llm.storage import read_table
from retail_marts.llm.token_counts import token_count

CONTEXT_TOKENS = 4096


def _vocabulary(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document its bytes, its tokens under a 32k piece vocabulary, and whether it overflows a
    context of 4,096 tokens."""
    model = _vocabulary(tokenizer_dir, "piece_bpe_32k.model")
    return read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, model, F.col("text")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_ids(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, ids, n_tokens): the byte-level BPE ids of each text, packed four bytes an id."""
    ranks = _vocabulary(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    return docs.select("doc_id", encoded(spark, ranks, F.col("text")).alias("ids")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def document_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number and digest of its byte-level BPE ids, and the digest of the bytes that
    the ids decode to, which equals that of the text."""
    ranks = _vocabulary(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    return document_ids(spark, read_table(spark, folder, "documents"), tokenizer_dir).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded(spark, ranks, F.col("ids")), 256).alias("decoded_sha256"))
