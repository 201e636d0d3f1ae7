"""Daily marts that catch up: each run reads only new messages and recalculates only the dates they touch.

New silver rows are stored by the month of their date, so a recalculation reads the months it needs, however long the
history is. What each batch touched is recorded beside them. A batch that runs again after a failure replaces its own
rows and record and recalculates the same dates, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.contracts import TableContract
from retail_marts.operators import kpis, quality
from retail_marts.operators.sizing import keep_where
from retail_marts.plans.silver import Layout
from retail_marts.sources import messages, tables

BATCH, MONTH = "batch_id", "month"
TOUCHED = "mart string, new_rows bigint, dates_changed bigint, oldest_date date"


@dataclass(frozen=True)
class DailyMart:
    name: str
    table: str
    date: str
    build: Callable[[DataFrame], DataFrame]


DAILY_MARTS = (
    DailyMart("revenue_by_day", "transactions", "transaction_date", lambda t: kpis.revenue_by_day(kpis.line_totals(t))),
    DailyMart("daily_transaction_volume", "transactions", "transaction_date", kpis.daily_transaction_volume),
    DailyMart("daily_orders_and_customers", "orders", "order_date", kpis.daily_orders_and_customers),
)


def _same_date(rows: DataFrame, dates: DataFrame, date: str, how: str) -> DataFrame:
    return rows.join(dates.select(F.col(date).alias("_date")), F.col(date).eqNullSafe(F.col("_date")), how)


def replace_dates(spark: SparkSession, path: str, recalculated: DataFrame, dates: DataFrame, date: str) -> None:
    """Write the mart at ``path`` with the rows of ``dates`` replaced and all others as stored. Readers keep the snapshot they
    have; a daily mart holds one row per date, so a whole one is small."""
    stored = tables.read_versioned(spark, path)
    rows = recalculated if stored is None else _same_date(stored, dates, date, "left_anti").unionByName(recalculated)
    tables.write_versioned(rows.coalesce(1), path)


def catch_up(spark: SparkSession, source: DataFrame, contract: TableContract, layout: Layout, checkpoint: str,
             marts: tuple[DailyMart, ...] = DAILY_MARTS) -> DataFrame:
    """Append the new messages of a topic stream to silver and bring the table's daily marts up to date; one row per mart
    that had new rows: (mart, new_rows, dates_changed, oldest_date). A run without new messages changes nothing."""
    due = [m for m in marts if m.table == contract.name]
    silver, record = layout.silver(contract.name), f"{layout.metrics(contract.name)}/touched"
    date = due[0].date
    done: list[int] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        month = F.coalesce(F.date_format(date, "yyyyMM"), F.lit("none"))
        rows = keep_where(batch, ~quality.null_key(contract.keys)).withColumn(MONTH, month)
        rows.write.mode("overwrite").partitionBy(MONTH).parquet(f"{silver}/{BATCH}={batch_id}")
        new = spark.read.schema(rows.schema).parquet(f"{silver}/{BATCH}={batch_id}")
        new.groupBy(date, MONTH).agg(F.count("*").alias("n")).coalesce(1).write.mode("overwrite").parquet(f"{record}/{BATCH}={batch_id}")
        touched = spark.read.parquet(f"{record}/{BATCH}={batch_id}")
        months = [r[0] for r in touched.select(MONTH).distinct().collect()]  # names of folders
        if not months:
            return
        so_far = spark.read.schema(T.StructType([*rows.schema, T.StructField(BATCH, T.IntegerType())])).parquet(silver)
        affected = _same_date(so_far.where(F.col(MONTH).isin(months)), touched, date, "left_semi")
        for mart in due:
            replace_dates(spark, layout.gold(mart.name), mart.build(affected), touched, date)
        done.append(batch_id)

    decoded = messages.decode_messages(source, contract)
    decoded.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    if not done:
        return spark.createDataFrame([], TOUCHED)
    per_run = spark.read.parquet(*[f"{record}/{BATCH}={i}" for i in done]).agg(
        F.sum("n").alias("new_rows"), F.count_distinct(F.coalesce(F.col(date).cast("string"), F.lit("none"))).alias("dates_changed"),
        F.min(date).alias("oldest_date"))
    return per_run.select(F.explode(F.array(*[F.lit(m.name) for m in due])).alias("mart"), "new_rows", "dates_changed", "oldest_date")


def read_daily_mart(spark: SparkSession, layout: Layout, name: str) -> DataFrame | None:
    return tables.read_versioned(spark, layout.gold(name))
