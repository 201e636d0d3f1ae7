"""Star-join views over transaction lines: enriched lines, orphans, orders without lines and
the revenue reconciliation between the overall total and the join-based marts.

Joins that only ask "does the other side have this id?" join against the *distinct* ids of
that side, so each line matches at most once and the right side is bounded by the number
of ids. NULL ids never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transaction_lines_enriched(t: DataFrame, p: DataFrame, o: DataFrame) -> DataFrame:
    """Each line with its current product's category and the customer of every order row of
    its order (an order sent three times triples its lines). Unmatched lines drop out."""
    products = p.select("product_id", "category")
    with_category = t.join(products, "product_id", "inner")
    enriched = with_category.join(o.select("order_id", "customer_id"), "order_id", "inner")
    return enriched.select(
        "transaction_id", "order_id", "product_id", "quantity", "price", "total_price",
        "transaction_date", "category", "customer_id")


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def orphan_transaction_lines(t: DataFrame, p: DataFrame, o: DataFrame) -> DataFrame:
    """Lines whose order or product is unknown (or NULL), with which side is missing."""
    known_products = _known(p, "product_id", "_has_product")
    flagged = (t.join(_known(o, "order_id", "_has_order"), "order_id", "left")
                .join(known_products, "product_id", "left"))
    missing_order = F.col("_has_order").isNull()
    missing_product = F.col("_has_product").isNull()
    return flagged.where(missing_order | missing_product).select(
        "transaction_id", "order_id", "product_id", "total_price",
        missing_order.alias("missing_order"), missing_product.alias("missing_product"))


def orders_without_transactions(o: DataFrame, t: DataFrame) -> DataFrame:
    """Order ids with no transaction line, with their number of order rows."""
    per_order = o.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows"))
    with_lines = t.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return per_order.join(with_lines, "order_id", "left_anti")


def revenue_reconciliation(t: DataFrame, p: DataFrame, o: DataFrame) -> DataFrame:
    """One row: total revenue, the category and customer mart totals, and the revenue lost
    to unknown products and orders. total = category + unknown products.

    Lines are aggregated once per product and once per order, and each aggregate joins its other side
    once: an id found there ``_rows`` times counts that often in the mart, an id not found is lost."""
    def side(key: str, other: DataFrame, mart: str, lost: str) -> DataFrame:
        found = other.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        revenue = t.groupBy(key).agg(F.sum("total_price").alias("_revenue")).join(found, key, "left")
        return revenue.agg(
            F.sum("_revenue").alias("total_revenue"), F.sum(F.col("_revenue") * F.col("_rows")).alias(mart),
            F.sum(F.when(F.col("_rows").isNull(), F.col("_revenue"))).alias(lost))

    products = side("product_id", p, "category_revenue", "unknown_product_revenue")
    orders = side("order_id", o, "customer_revenue", "unknown_order_revenue").drop("total_revenue")
    columns = ("total_revenue", "category_revenue", "customer_revenue", "unknown_product_revenue", "unknown_order_revenue")
    # Two single rows with different columns filled, folded into one.
    return products.unionByName(orders, allowMissingColumns=True).agg(*[F.max(c).cast("double").alias(c) for c in columns])
