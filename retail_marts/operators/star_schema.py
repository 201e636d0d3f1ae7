"""A star schema for a warehouse: a sales fact and its customer, product and date dimensions.

The fact keeps one row per line sold, whatever its order, customer or product turns out to be. A line takes the
product version in force on its date. Versions are looked up once for each product and day that has sales, not for
each line, so the products that sell most cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = ("timestamp", "partition", "offset")
VERSION = ("product_from", "category", "list_price")


def versions_in_force(versions: DataFrame, days: DataFrame) -> DataFrame:
    """For each row of ``days`` (product_id, day) whose product has any version: the version that started last on or
    before that day, or NULLs. ``versions``: product_id, starts_at, category, price; several may start on one day."""
    version = F.struct(F.col("starts_at").alias("product_from"), "category", F.col("price").alias("list_price"))
    started = versions.select("product_id", F.to_date("starts_at").alias("day"), version.alias("version"), F.lit(False).alias("asked"))
    asked = days.select("product_id", "day", F.lit(None).alias("version"), F.lit(True).alias("asked"))
    per_day = started.unionByName(asked).groupBy("product_id", "day").agg(F.max("version").alias("version"), F.bool_or("asked").alias("asked"))
    product = Window.partitionBy("product_id")
    so_far = product.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = per_day.select("product_id", "day", "asked", F.last("version", ignorenulls=True).over(so_far).alias("version"),
                           F.count("version").over(product).alias("n"))
    return found.where("asked AND n > 0").select("product_id", "day", *[F.col("version").getField(c).alias(c) for c in VERSION])


def sales_fact(lines: DataFrame, orders: DataFrame, customers: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per row of ``lines`` (one per transaction_id). ``orders`` holds one row per order_id, ``customers`` one per
    customer_id. A customer or product that its dimension lacks is NULL."""
    known = customers.select(F.col("customer_id").alias("_known"))
    buyers = orders.join(known, F.col("customer_id") == F.col("_known"), "left").select(F.col("order_id").alias("_order"), "_known")
    sold = lines.where(F.col("product_id").isNotNull()).select("product_id", F.col("transaction_date").alias("day")).distinct()
    offers = versions_in_force(versions, sold).withColumnRenamed("product_id", "_product")
    same_offer = (F.col("product_id") == F.col("_product")) & F.col("transaction_date").eqNullSafe(F.col("day"))
    return lines.join(buyers, F.col("order_id") == F.col("_order"), "left").join(offers, same_offer, "left").select(
        "transaction_id", "order_id", F.col("_known").alias("customer_id"), F.col("_product").alias("product_id"), "product_from",
        "transaction_date", "quantity", "price", "category", "list_price")


def date_dimension(fact: DataFrame) -> DataFrame:
    """One row per transaction date, with the parts that reports group by."""
    days = fact.where(F.col("transaction_date").isNotNull()).select(F.col("transaction_date").alias("date")).distinct()
    return days.select("date", F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"),
                       F.weekofyear("date").alias("iso_week"), F.dayofweek("date").isin(1, 7).alias("is_weekend"))
