"""What customers, orders and products do over time: changes, retention, returns, delivery, baskets,
repurchase and stock cover.

Message rows carry their position (timestamp, partition, offset); of several messages with the
same id, the one with the greatest position counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.operators.scd import latest_per_key

POSITION = ("timestamp", "partition", "offset")
HISTORY = ("orders_before", "idle_days", "known_days")


def _status(status: Column) -> Column:
    return F.upper(F.regexp_replace(status, r"^\s+|\s+$", ""))


def _utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def customer_changes(records: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """One row per field that differs between a customer's records in successive landing batches. A
    batch holds all files that landed together; its last record of a customer counts."""
    latest = latest_per_key(records.where(F.col(key).isNotNull()), [key, "_landed_at"], ["_source_file", "_line_no"], fields)
    before = F.lag(F.struct(*fields)).over(Window.partitionBy(key).orderBy("_landed_at"))
    compared = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_before.{f}").cast("string").alias("old_value"),
                                  F.col(f).cast("string").alias("new_value")) for f in fields])
    changes = (latest.withColumn("_before", before).where("_before IS NOT NULL")
               .select(key, F.col("_landed_at").alias("changed_at"), F.explode(compared).alias("c")).select(key, "changed_at", "c.*"))
    change = (F.when(F.col("new_value").isNull(), "blanked").when(F.col("old_value").isNull(), "filled")
              .when(F.lower("old_value") == F.lower("new_value"), "re-cased").otherwise("changed"))
    return changes.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        key, "changed_at", "field", change.alias("change"), "old_value", "new_value")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and the share that orders in each later month. One
    row per customer and month is left before the window, however many orders a customer has."""
    active = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", F.trunc("order_date", "MM").alias("month")).distinct()
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    sizes = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("customers"))
    whole = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return sizes.select("cohort_month", "months_since", "customers", (F.col("customers") / whole).alias("retention"))


def net_revenue_by_month(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Reported revenue per month split into re-sent lines, lines of cancelled and of returned orders, and
    the rest. ``orders``: each order's latest status."""
    newest = Window.partitionBy("transaction_id").orderBy(*[F.desc(c) for c in POSITION])
    state = orders.where(F.col("order_id").isNotNull()).select("order_id", _status(F.col("status")).alias("_status"))
    sent = lines.select("order_id", "transaction_date", F.coalesce("total_price", F.lit(0.0)).alias("_revenue"),
                        (F.row_number().over(newest) > 1).alias("_resent"))
    part = (F.when(F.col("_resent"), "resent").when(F.col("_status") == "CANCELLED", "cancelled")
            .when(F.col("_status") == "RETURNED", "returned").otherwise("net"))
    parted = sent.join(state, "order_id", "left").select("transaction_date", "_revenue", part.alias("_part"))
    return parted.groupBy(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")).agg(
        F.sum("_revenue").alias("reported_revenue"),
        *[F.sum(F.when(F.col("_part") == p, F.col("_revenue")).otherwise(0.0)).alias(f"{p}_revenue")
          for p in ("resent", "cancelled", "returned", "net")])


def order_fulfilment_times(messages: DataFrame) -> DataFrame:
    """Per UTC month of placing: orders placed, shipped and delivered, and the whole hours within which
    nine in ten of them got there. An order reaches a status with its first message of that status."""
    def first(status: str) -> Column:
        return F.min(F.when(F.col("_status") == status, F.col("timestamp")))

    def hours(event: str) -> Column:
        passed = F.floor((F.unix_micros(event) - F.unix_micros("placed")) / 3_600_000_000)
        return F.when(F.col(event).isNotNull(), F.greatest(passed, F.lit(0)))

    orders = (messages.where(F.col("order_id").isNotNull()).select("order_id", "timestamp", _status(F.col("status")).alias("_status"))
              .groupBy("order_id").agg(first("PLACED").alias("placed"), first("SHIPPED").alias("shipped"), first("DELIVERED").alias("delivered"))
              .where("placed IS NOT NULL"))
    day = _utc_date(F.col("placed"))
    timed = orders.select(F.year(day).alias("year"), F.month(day).alias("month"), hours("shipped").alias("_ship"), hours("delivered").alias("_deliver"))
    return timed.groupBy("year", "month").agg(
        F.count("*").alias("orders"), F.count("_ship").alias("shipped"), F.count("_deliver").alias("delivered"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY _ship)").cast("bigint").alias("hours_to_ship"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY _deliver)").cast("bigint").alias("hours_to_deliver"))


def products_bought_together(lines: DataFrame, top: int = 5) -> DataFrame:
    """Each product's ``top`` companions by the number of orders that hold both, with their lift over
    chance. An order is joined with itself only on its distinct products, each pair once."""
    baskets = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    pairs = (baskets.join(baskets.withColumnRenamed("product_id", "companion_id"), "order_id").where("product_id < companion_id")
             .groupBy("product_id", "companion_id").agg(F.count("*").alias("baskets_together")))
    either = F.array(F.struct(F.col("product_id").alias("a"), F.col("companion_id").alias("b")),
                     F.struct(F.col("companion_id").alias("a"), F.col("product_id").alias("b")))
    both = pairs.select(F.explode(either).alias("p"), "baskets_together").select(
        F.col("p.a").alias("product_id"), F.col("p.b").alias("companion_id"), "baskets_together")
    best = Window.partitionBy("product_id").orderBy(F.desc("baskets_together"), "companion_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = baskets.groupBy("product_id").agg(F.count("*").alias("_own"))
    others = sizes.withColumnsRenamed({"product_id": "companion_id", "_own": "_other"})
    n_baskets = baskets.select("order_id").distinct().agg(F.count("*").cast("double")).scalar()
    return ranked.join(sizes, "product_id").join(others, "companion_id").select(
        "product_id", "rank", "companion_id", "baskets_together",
        (F.col("baskets_together") * n_baskets / (F.col("_own").cast("double") * F.col("_other"))).alias("lift"))


def _history(orders: DataFrame, start: Column) -> DataFrame:
    """Customers with an order before ``start``: their history until then, and whether they order in the
    three months from then on."""
    past = F.when(F.col("order_date") < start, F.col("order_date"))
    later = (F.col("order_date") >= start) & (F.col("order_date") < F.add_months(start, 3))
    return orders.groupBy("customer_id").agg(
        F.count_distinct(F.when(past.isNotNull(), F.col("order_id"))).alias("orders_before"), F.bool_or(later).alias("ordered_again"),
        F.datediff(start, F.max(past)).alias("idle_days"), F.datediff(start, F.min(past)).alias("known_days"),
    ).where("known_days IS NOT NULL")


def repurchase_scores(orders: DataFrame, quarter: date) -> DataFrame:
    """The probability that each known customer orders in the quarter that starts at ``quarter``: a
    logistic regression on order count, idle time and age, learned from the quarter before.
    Nothing dated in or after the quarter reaches the scores. Without both outcomes to learn
    from, every score is 0.5."""
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select("customer_id", "order_id", "order_date")
    start = F.lit(quarter)
    inputs = [F.log1p(c).alias(f"_{c}") for c in HISTORY]
    vectors = VectorAssembler(inputCols=[f"_{c}" for c in HISTORY], outputCol="features")
    customers = _history(dated, start)
    examples = _history(dated.where(F.col("order_date") < start), F.add_months(start, -3)).select(
        F.col("ordered_again").cast("double").alias("label"), *inputs).persist()
    try:
        if examples.select("label").distinct().count() < 2:
            return customers.select("customer_id", "orders_before", "ordered_again", F.lit(0.5).alias("score"))
        model = LogisticRegression(regParam=0.001).fit(vectors.transform(examples))
    finally:
        examples.unpersist()
    scored = model.transform(vectors.transform(customers.select("customer_id", "orders_before", "ordered_again", *inputs)))
    return scored.select("customer_id", "orders_before", "ordered_again", vector_to_array("probability")[1].alias("score"))


def stock_cover(stock: DataFrame, lines: DataFrame) -> DataFrame:
    """Each counted product's expected stock, its last count less the sales since, and how many days that
    lasts at the pace of the 28 days up to the latest stock message."""
    numbered = stock.where(F.col("id").isNotNull() & F.col("value").rlike(r"\A[0-9]{1,9}\z"))
    counts = latest_per_key(numbered, ["id"], POSITION, ["value"]).select(
        F.col("id").alias("product_id"), F.col("timestamp").alias("counted_at"), F.col("value").cast("bigint").alias("counted"))
    daily = (latest_per_key(lines, ["transaction_id"], POSITION, ["product_id", "quantity", "transaction_date"])
             .groupBy("product_id", "transaction_date").agg(F.sum("quantity").alias("_sold")))
    today = stock.agg(F.max(_utc_date(F.col("timestamp")))).scalar()
    day, sold = F.col("transaction_date"), F.col("_sold")
    until_today = counts.join(daily, "product_id", "left").withColumn("_today", today).groupBy("product_id", "counted_at", "counted").agg(
        F.coalesce(F.sum(F.when((day > _utc_date(F.col("counted_at"))) & (day <= F.col("_today")), sold)), F.lit(0)).alias("sold_since"),
        F.coalesce(F.sum(F.when((day > F.date_sub("_today", 28)) & (day <= F.col("_today")), sold)), F.lit(0)).alias("sold_28d"))
    expected = F.col("counted") - F.col("sold_since")
    days = F.when(F.col("sold_28d") > 0, F.greatest(expected, F.lit(0)) * 28 / F.col("sold_28d"))
    return until_today.select("product_id", "counted_at", "counted", "sold_since", expected.alias("expected"), "sold_28d", days.alias("days_left"))
