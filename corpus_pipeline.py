"""From raw documents to training tokens.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before it kept and ``sf_dir``
the folder with the tables of labels and benchmark items, and returns the rows it keeps with the
columns of ``docs``; the last returns token ids. A document is its doc_id and its text together: an
id may be missing or stand for several texts, and each of them is judged by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import classifier_queries as classifiers
from retail_marts.llm.decontamination import phrase_matches
from retail_marts.llm.id_filter import drop_listed, join_listed, with_key
from retail_marts.llm.jaccard_join import near_duplicates
from retail_marts.llm.quality import quality_score
from retail_marts.llm.storage import read_table, stored
from retail_marts.llm.token_queries import document_ids
from retail_marts.llm.toxicity import toxicity


ROWS_AT_ONCE = 1000


def _whole_texts(spark: SparkSession) -> None:
    """Let Python workers take few rows at once: a row is a whole document here, not a few numbers, and a worker keeps the
    memory that its largest batch took for all later stages."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic."""
    _whole_texts(spark)
    return docs.where(toxicity(classifiers.toxicity_model(spark, sf_dir), F.col("text"))["score"] < classifiers.TOXIC)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    _whole_texts(spark)
    return docs.where(quality_score(classifiers.quality_model(spark, sf_dir), F.col("text")) >= classifiers.GOOD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, and one row of each
    document that is repeated."""
    _whole_texts(spark)
    keyed = with_key(docs)
    classes = stored(near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_key"), "classes")
    linked = stored(classes.where("n_links > 0").select("_key", "class_id").distinct(), "linked")
    first = join_listed(keyed.select("_key", "doc_id"), linked, "_key").groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")).alias("first")).select("first._key")
    copies = stored(linked.join(first, "_key", "left_anti").select("_key"), "copies")
    repeated = stored(classes.groupBy("_key").agg(F.count("*").alias("n")).where("n > 1").select("_key"), "repeated")
    return drop_listed(keyed, copies, "_key", repeated).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a passage of any benchmark item."""
    keyed = with_key(docs)
    matches = phrase_matches(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = stored(matches.where("n_hit > 0").select(F.col("doc_id").alias("_key")), "leaks")
    return drop_listed(keyed, leaks, "_key").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn each text into packed token ids."""
    _whole_texts(spark)
    return document_ids(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
