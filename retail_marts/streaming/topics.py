"""Topic sources: a message stream with the columns of Spark's Kafka source.

``topic_stream`` subscribes through the Kafka source when given connection options (the
caller supplies servers, topic and security settings; none are stored here). Without
them it streams Parquet files that hold messages with the same columns, which is how
message dumps and offline replays are fed through the same jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A file stream ignores files far older than the newest one it has seen; late files must count.
NO_AGE_LIMIT = "36500d"

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def topic_stream(spark: SparkSession, *, kafka_options: dict[str, str] | None = None,
                 path: str | None = None, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    if kafka_options:
        return spark.readStream.format("kafka").options(**kafka_options).load()
    if path is None:
        raise ValueError("a topic stream needs kafka_options or a path of message files")
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", NO_AGE_LIMIT)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
