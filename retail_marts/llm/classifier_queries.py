"""Quality and toxicity of every document, learned from a table of labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import quality, toxicity
from retail_marts.llm.labels import labelled_sample
from retail_marts.llm.storage import read_table

MAX_TRAINING_ROWS = 20_000
GOOD, TOXIC = 0.7, 0.5


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_model(spark: SparkSession, folder: str):
    """Weights learned from the labels outside fold 2 of 4."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality.train(labelled_sample(docs, labels, "quality", _fold(4) != 2, MAX_TRAINING_ROWS))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Token weights and calibration learned from the labels outside fold 0 of 5."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return toxicity.train(labelled_sample(docs, labels, "toxic", _fold(5) != 0, MAX_TRAINING_ROWS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability that it is good text, and whether it is kept as such."""
    scored = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
        quality.quality_score(quality_model(spark, folder), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability that it is toxic, with its toxic passages."""
    scored = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        toxicity.toxicity(toxicity_model(spark, folder), F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"), "found.passages")
