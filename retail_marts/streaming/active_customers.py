"""Distinct ordering customers over the last day, week and four weeks, kept up to date from new messages.

Counts of distinct customers cannot be added up, so each date's customers are stored, by month. A run stores those of the
new messages and recalculates only the dates whose four weeks hold a new one, from the months around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.contracts import TableContract
from retail_marts.operators import quality
from retail_marts.operators.sizing import keep_where
from retail_marts.sources import messages, tables
from retail_marts.streaming.daily_marts import BATCH, MONTH, replace_dates

SPANS = {"active_1d": 1, "active_7d": 7, "active_28d": 28}
LONGEST = max(SPANS.values())


def active_customers(ordered: DataFrame) -> DataFrame:
    """For each order_date of ``ordered`` (distinct order_date, customer_id): the distinct customers who ordered in each span
    of days that ends with it.

    A customer is active from an order date until the span has passed or the next order date takes over. Each such stretch
    adds one where it begins and takes one away where it ends, so a running total over the dates counts every customer once,
    without repeating rows for each day of a span."""
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    change = [F.struct(F.col("order_date").alias("date"), F.lit(1).alias("orders"), *[F.lit(1).alias(s) for s in SPANS])]
    change += [F.struct(F.least(F.date_add("order_date", days), F.col("following")).alias("date"), F.lit(0).alias("orders"),
                        *[F.lit(-1 if s == span else 0).alias(s) for s in SPANS]) for span, days in SPANS.items()]
    daily = ordered.withColumn("following", following).select(F.inline(F.array(*change))).groupBy("date").agg(
        F.sum("orders").alias("orders"), *[F.sum(s).alias(s) for s in SPANS])
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # over one row per date
    return daily.select(F.col("date").alias("order_date"), "orders", *[F.sum(s).over(so_far).alias(s) for s in SPANS]).where("orders > 0").drop("orders")


def _around(dates: DataFrame, before: int, after: int) -> DataFrame:
    return dates.select(F.explode(F.sequence(F.date_sub("order_date", before), F.date_add("order_date", after))).alias("order_date")).distinct()


def catch_up(spark: SparkSession, source: DataFrame, contract: TableContract, store: str, mart: str, checkpoint: str) -> None:
    """Take in the new order messages of a topic stream and bring the mart up to date; without new ones nothing changes."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        usable = ~quality.null_key(contract.keys) & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
        rows = keep_where(batch, usable).select("order_date", "customer_id").distinct().withColumn(MONTH, F.date_format("order_date", "yyyyMM"))
        rows.write.mode("overwrite").partitionBy(MONTH).parquet(f"{store}/{BATCH}={batch_id}")
        touched = spark.read.schema(rows.schema).parquet(f"{store}/{BATCH}={batch_id}").select("order_date").distinct()
        near = _around(touched, LONGEST - 1, LONGEST - 1)
        months = [r[0] for r in near.select(F.date_format("order_date", "yyyyMM")).distinct().collect()]  # names of folders
        if months:
            held = spark.read.schema(f"order_date date, customer_id string, {MONTH} string, {BATCH} bigint").parquet(store)
            ordered = held.where(F.col(MONTH).isin(months)).select("order_date", "customer_id").join(near, "order_date", "left_semi").distinct()
            due = _around(touched, 0, LONGEST - 1)
            replace_dates(spark, mart, active_customers(ordered).join(due, "order_date", "left_semi"), due, "order_date")

    decoded = messages.decode_messages(source, contract)
    decoded.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_active_customers(spark: SparkSession, mart: str) -> DataFrame:
    """One row per date with orders; none before the first run."""
    stored = tables.read_versioned(spark, mart)
    return spark.createDataFrame([], "order_date date, " + ", ".join(f"{s} bigint" for s in SPANS)) if stored is None else stored
