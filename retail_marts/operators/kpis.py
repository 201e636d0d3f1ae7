"""Retail KPIs over the silver tables, each a lazy DataFrame named after its gold mart.

Inputs: ``t`` transaction lines with ``total_price`` (see ``line_totals``), ``o`` order rows
(append-only: a re-sent order is several rows), ``c`` the customer dimension and ``p`` the
current products. NULL group keys form their own group; sums ignore NULLs and are NULL when
nothing is non-NULL. Joins are inner, so category and customer revenue can total less than
the overall revenue.

Scale notes: every aggregate is a hash aggregate with map-side partial aggregation, so a hot
product or customer is collapsed before the shuffle. The two star joins aggregate the
transaction lines to one row per product or order *before* joining, so a skewed key never
reaches a join and the shuffled volume is bounded by the number of products or orders.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def line_totals(transactions: DataFrame) -> DataFrame:
    """Transaction lines plus ``total_price`` = unit sale price × quantity (NULL if either is)."""
    return transactions.withColumn("total_price", F.col("price") * F.col("quantity"))


def line_totals_rounded(transactions: DataFrame, price_scale: int = 4) -> DataFrame:
    """Line totals from the exact decimal product of price and quantity, rounded half away
    from zero to cents per line before any sum."""
    exact = F.col("price").cast(f"decimal(18,{price_scale})") * F.col("quantity").cast("decimal(10,0)")
    return transactions.withColumn("total_price", F.round(exact, 2).cast("double"))


def _year_month(date_col: str) -> list:
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


# ---- revenue -------------------------------------------------------------------------------

def total_revenue(t: DataFrame) -> DataFrame:
    """Sum of all line totals (NULL totals ignored; returns reduce it)."""
    return t.agg(F.sum("total_price").alias("total_revenue"))


def revenue_by_product(t: DataFrame) -> DataFrame:
    """Revenue per product id of the lines, unknown ids and the NULL id included."""
    return t.groupBy("product_id").agg(F.sum("total_price").alias("revenue"))


def _category_sales(t: DataFrame, p: DataFrame, name: str) -> DataFrame:
    per_product = t.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("total_price").alias("_rev"))
    joined = per_product.join(p.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy("category").agg(F.sum("_rev").alias(name))


def revenue_by_category(t: DataFrame, p: DataFrame) -> DataFrame:
    """Revenue per category of the current product; lines with unknown or NULL products drop out."""
    return _category_sales(t, p, "revenue")


def revenue_by_day(t: DataFrame) -> DataFrame:
    """Revenue per transaction date (the NULL date is its own row)."""
    return t.groupBy("transaction_date").agg(F.sum("total_price").alias("daily_revenue"))


def revenue_by_customer(t: DataFrame, o: DataFrame) -> DataFrame:
    """Each line counts once per order row of its order (an order sent three times triples)."""
    per_order = t.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("total_price").alias("_rev"))
    order_rows = o.where(F.col("order_id").isNotNull()).groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"))
    joined = per_order.join(order_rows, "order_id", "inner")
    return joined.groupBy("customer_id").agg(F.sum(F.col("_rev") * F.col("_n")).alias("customer_revenue"))


def revenue_per_order(t: DataFrame) -> DataFrame:
    """Revenue per order id seen in the lines."""
    return t.groupBy("order_id").agg(F.sum("total_price").alias("order_revenue"))


def average_order_value(t: DataFrame) -> DataFrame:
    """Sum of order revenues over the number of orders whose revenue is not NULL."""
    per_order = revenue_per_order(t)
    return per_order.agg(
        F.try_divide(F.sum("order_revenue"), F.count("order_revenue").cast("double")).alias("average_order_value"))


def monthly_revenue_trend(t: DataFrame) -> DataFrame:
    """Revenue per (year, month) of the transaction date."""
    return t.groupBy(*_year_month("transaction_date")).agg(F.sum("total_price").alias("monthly_revenue"))


def daily_revenue_growth(t: DataFrame) -> DataFrame:
    """Each date's revenue, the previous date's (dates without lines are skipped) and the
    fractional change. The window runs over the per-day aggregate, one row per calendar day,
    so its single ordered partition is bounded by the number of days, not by the data."""
    return _growth(revenue_by_day(t))


def top_categories_by_sales(t: DataFrame, p: DataFrame) -> DataFrame:
    return _category_sales(t, p, "category_sales").orderBy(
        F.col("category_sales").desc_nulls_last(), F.col("category").asc_nulls_last())


# ---- customers and orders ------------------------------------------------------------------

def total_customers(c: DataFrame) -> DataFrame:
    """Distinct customer ids of the customer dimension."""
    return c.agg(F.count_distinct("customer_id").alias("total_customers"))


def repeat_customers(o: DataFrame) -> DataFrame:
    """Customers (NULL excluded) with two or more order rows."""
    per_customer = o.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_customer.agg(F.count_if(F.col("n") > 1).cast("bigint").alias("repeat_customers"))


def first_order_per_customer(o: DataFrame) -> DataFrame:
    """Earliest order date per ordering customer."""
    return o.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))


def total_orders(o: DataFrame) -> DataFrame:
    """Distinct order ids; a re-sent order counts once."""
    return o.agg(F.count_distinct("order_id").alias("total_orders"))


def orders_by_status(o: DataFrame) -> DataFrame:
    """Order rows per status exactly as sent."""
    return o.groupBy("status").agg(F.count(F.lit(1)).alias("orders_count"))


def orders_per_customer(o: DataFrame) -> DataFrame:
    """Order rows per customer, re-sent messages included."""
    return o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_per_customer"))


def monthly_active_customers(o: DataFrame) -> DataFrame:
    """Distinct non-NULL customers per (year, month) of order date."""
    return o.groupBy(*_year_month("order_date")).agg(
        F.count_distinct("customer_id").alias("active_customers"))


def new_customers_per_month(c: DataFrame) -> DataFrame:
    """Customers per (year, month) of their join date."""
    return c.groupBy(*_year_month("join_date")).agg(F.count(F.lit(1)).alias("new_customers"))


def monthly_orders(o: DataFrame) -> DataFrame:
    """Order rows per (year, month) of order date."""
    return o.groupBy(*_year_month("order_date")).agg(F.count(F.lit(1)).alias("monthly_orders"))


def daily_orders_and_customers(o: DataFrame) -> DataFrame:
    """Order rows and distinct non-NULL customers per order date."""
    return o.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("distinct_customers"))


# ---- quantities and prices -----------------------------------------------------------------

def average_items_per_order(t: DataFrame) -> DataFrame:
    """Mean of units per order over orders whose units are not NULL."""
    units = t.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    return units.agg(F.avg("units").alias("average_items_per_order"))


def total_quantity_sold(t: DataFrame) -> DataFrame:
    """Units over all lines (NULL quantities ignored)."""
    return t.agg(F.sum("quantity").cast("bigint").alias("total_quantity_sold"))


def best_selling_products(t: DataFrame) -> DataFrame:
    """Units per product, highest first (NULL last), every product kept."""
    per_product = t.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    return per_product.orderBy(F.col("total_quantity").desc_nulls_last(), F.col("product_id").asc_nulls_last())


def total_transactions(t: DataFrame) -> DataFrame:
    """Lines with a transaction id (every silver line), repeats counted."""
    return t.agg(F.count("transaction_id").alias("total_transactions"))


def avg_transaction_price(t: DataFrame) -> DataFrame:
    """Mean unit sale price over lines, not weighted by quantity."""
    return t.agg(F.avg("price").alias("avg_transaction_price"))


def daily_transaction_volume(t: DataFrame) -> DataFrame:
    """Lines per transaction date."""
    return t.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("transactions_per_day"))


def total_products(p: DataFrame) -> DataFrame:
    """Distinct current products."""
    return p.agg(F.count_distinct("product_id").alias("total_products"))


def avg_product_price(p: DataFrame) -> DataFrame:
    """Mean list price over current products with a price."""
    return p.agg(F.avg("price").alias("avg_product_price"))


def product_price_distribution(p: DataFrame) -> DataFrame:
    """Five rows (summary, price): count (as a double), min, max, mean and sample stddev."""
    stats = p.agg(
        F.count("price").cast("double").alias("count"), F.min("price").alias("min"),
        F.max("price").alias("max"), F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("stddev"))
    return stats.unpivot([], ["count", "min", "max", "mean", "stddev"], "summary", "price")


# ---- registry ------------------------------------------------------------------------------

@dataclass(frozen=True)
class Kpi:
    name: str
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]  # silver inputs by letter: t, o, c, p
    partition_by_year_of: str | None = None  # daily and monthly marts are partitioned by year


def _k(fn, inputs, year_of=None):
    return Kpi(fn.__name__, fn, tuple(inputs), year_of)


KPIS: dict[str, Kpi] = {k.name: k for k in [
    _k(total_revenue, "t"),
    _k(revenue_by_product, "t"),
    _k(revenue_by_category, "tp"),
    _k(revenue_by_day, "t", "transaction_date"),
    _k(revenue_by_customer, "to"),
    _k(revenue_per_order, "t"),
    _k(average_order_value, "t"),
    _k(total_customers, "c"),
    _k(repeat_customers, "o"),
    _k(first_order_per_customer, "o"),
    _k(total_orders, "o"),
    _k(orders_by_status, "o"),
    _k(orders_per_customer, "o"),
    _k(average_items_per_order, "t"),
    _k(total_quantity_sold, "t"),
    _k(best_selling_products, "t"),
    _k(total_transactions, "t"),
    _k(avg_transaction_price, "t"),
    _k(daily_transaction_volume, "t", "transaction_date"),
    _k(total_products, "p"),
    _k(avg_product_price, "p"),
    _k(top_categories_by_sales, "tp"),
    _k(product_price_distribution, "p"),
    _k(monthly_revenue_trend, "t", "year"),
    _k(monthly_active_customers, "o", "year"),
    _k(new_customers_per_month, "c", "year"),
    _k(monthly_orders, "o", "year"),
    _k(daily_revenue_growth, "t", "transaction_date"),
    _k(daily_orders_and_customers, "o"),
]}


def compute_kpi(name: str, silver: dict[str, DataFrame]) -> DataFrame:
    kpi = KPIS[name]
    return kpi.compute(*[silver[i] for i in kpi.inputs])


# ---- shared rollups for publishing ---------------------------------------------------------

class Rollups:
    """Pre-aggregates shared by many marts, so a publish scans the transaction lines three
    times and the order rows three times instead of once per mart. Each rollup is a hash
    aggregate (partial aggregation absorbs hot keys) and is persisted for the length of a
    publish; the marts derived from it match the per-KPI definitions above.

    Rows per customer and date, and per order and customer, are dealt by customer and by order once
    they are aggregated, so that no mart derived from them shuffles them again. A hot customer then
    has one row per date at most. Rollups of one row per date fit one partition."""

    def __init__(self, silver: dict[str, DataFrame]):
        from pyspark import StorageLevel
        t, o = silver["t"], silver["o"]
        self.c, self.p, self.o = silver["c"], silver["p"], o
        level = StorageLevel.MEMORY_AND_DISK
        self.by_product = t.groupBy("product_id").agg(
            F.sum("total_price").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity")).persist(level)
        self.by_order = t.groupBy("order_id").agg(
            F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units")).persist(level)
        self.by_date = t.groupBy("transaction_date").agg(
            F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("lines"),
            F.count("transaction_id").alias("with_id"), F.sum("quantity").alias("quantity"),
            F.sum("price").alias("price_sum"), F.count("price").alias("price_n")).repartition(1).persist(level)
        self.by_customer_date = o.groupBy("customer_id", "order_date").agg(
            F.count(F.lit(1)).alias("rows")).repartition("customer_id").persist(level)
        self.by_customer = self.by_customer_date.groupBy("customer_id").agg(
            F.sum("rows").alias("rows"), F.min("order_date").alias("first_order_date")).persist(level)
        self.by_order_date = self.by_customer_date.groupBy("order_date").agg(
            F.sum("rows").alias("rows"), F.count("customer_id").alias("customers")).repartition(1).persist(level)
        self.order_rows = o.where(F.col("order_id").isNotNull()).groupBy("order_id", "customer_id").agg(
            F.count(F.lit(1)).alias("_n")).repartition("order_id").persist(level)
        self._persisted = [self.by_product, self.by_order, self.by_date, self.by_customer, self.by_order_date,
                           self.by_customer_date, self.order_rows]

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()

    def _category(self, name):
        joined = self.by_product.where(F.col("product_id").isNotNull()).join(
            self.p.select("product_id", "category"), "product_id", "inner")
        return joined.groupBy("category").agg(F.sum("revenue").alias(name))

    def _orders_per_customer(self):
        return self.by_customer.select("customer_id", F.col("rows").alias("orders_per_customer"))

    def _daily_revenue(self):
        return self.by_date.select("transaction_date", F.col("revenue").alias("daily_revenue"))

    def marts(self) -> dict[str, Callable[[], DataFrame]]:
        ym = _year_month
        return {
            "total_revenue": lambda: self.by_date.agg(F.sum("revenue").alias("total_revenue")),
            "revenue_by_product": lambda: self.by_product.select("product_id", "revenue"),
            "revenue_by_category": lambda: self._category("revenue"),
            "revenue_by_day": self._daily_revenue,
            "revenue_by_customer": lambda: self.by_order.where(F.col("order_id").isNotNull())
                .join(self.order_rows, "order_id", "inner").groupBy("customer_id")
                .agg(F.sum(F.col("revenue") * F.col("_n")).alias("customer_revenue")),
            "revenue_per_order": lambda: self.by_order.select("order_id", F.col("revenue").alias("order_revenue")),
            "average_order_value": lambda: self.by_order.agg(F.try_divide(
                F.sum("revenue"), F.count("revenue").cast("double")).alias("average_order_value")),
            "total_customers": lambda: total_customers(self.c),
            "repeat_customers": lambda: self._orders_per_customer().where(F.col("customer_id").isNotNull()).agg(
                F.count_if(F.col("orders_per_customer") > 1).cast("bigint").alias("repeat_customers")),
            "first_order_per_customer": lambda: self.by_customer.select("customer_id", "first_order_date"),
            "total_orders": lambda: total_orders(self.order_rows),
            "orders_by_status": lambda: orders_by_status(self.o),
            "orders_per_customer": self._orders_per_customer,
            "average_items_per_order": lambda: self.by_order.agg(F.avg("units").alias("average_items_per_order")),
            "total_quantity_sold": lambda: self.by_date.agg(
                F.sum("quantity").cast("bigint").alias("total_quantity_sold")),
            "best_selling_products": lambda: self.by_product.select(
                "product_id", F.col("quantity").alias("total_quantity")).orderBy(
                F.col("total_quantity").desc_nulls_last(), F.col("product_id").asc_nulls_last()),
            "total_transactions": lambda: self.by_date.agg(
                F.coalesce(F.sum("with_id"), F.lit(0)).cast("bigint").alias("total_transactions")),
            "avg_transaction_price": lambda: self.by_date.agg(F.try_divide(
                F.sum("price_sum"), F.sum("price_n").cast("double")).alias("avg_transaction_price")),
            "daily_transaction_volume": lambda: self.by_date.select(
                "transaction_date", F.col("lines").alias("transactions_per_day")),
            "total_products": lambda: total_products(self.p),
            "avg_product_price": lambda: avg_product_price(self.p),
            "top_categories_by_sales": lambda: self._category("category_sales").orderBy(
                F.col("category_sales").desc_nulls_last(), F.col("category").asc_nulls_last()),
            "product_price_distribution": lambda: product_price_distribution(self.p),
            "monthly_revenue_trend": lambda: self.by_date.groupBy(*ym("transaction_date")).agg(
                F.sum("revenue").alias("monthly_revenue")),
            "monthly_active_customers": lambda: self.by_customer_date.groupBy(*ym("order_date")).agg(
                F.count_distinct("customer_id").alias("active_customers")),
            "new_customers_per_month": lambda: new_customers_per_month(self.c),
            "monthly_orders": lambda: self.by_order_date.groupBy(*ym("order_date")).agg(
                F.sum("rows").alias("monthly_orders")),
            "daily_revenue_growth": lambda: _growth(self._daily_revenue()),
            "daily_orders_and_customers": lambda: self.by_order_date.select(
                "order_date", F.col("rows").alias("order_count"), F.col("customers").alias("distinct_customers")),
        }


def _growth(daily: DataFrame) -> DataFrame:
    daily = daily.where(F.col("transaction_date").isNotNull())
    w = Window.orderBy("transaction_date")
    with_prev = daily.withColumn("previous_revenue", F.lag("daily_revenue").over(w))
    growth = F.try_divide(F.col("daily_revenue") - F.col("previous_revenue"), F.col("previous_revenue"))
    return with_prev.select(
        "transaction_date", "daily_revenue", "previous_revenue",
        F.when(F.col("previous_revenue") != 0, growth).alias("revenue_growth"))


def stock_levels_current(stock: DataFrame) -> DataFrame:
    """Latest stock message per product id (greatest timestamp, then partition, then offset):
    the value as sent and, when it is a whole number, as an integer on-hand quantity."""
    from retail_marts.operators.scd import latest_per_key
    keyed = stock.where(F.col("id").isNotNull())
    latest = latest_per_key(keyed, ["id"], ["timestamp", "partition", "offset"], ["value"])
    on_hand = F.when(F.col("value").rlike(r"^[+-]?[0-9]+$"), F.col("value").try_cast("bigint"))
    return latest.select(F.col("id").alias("product_id"), on_hand.alias("on_hand"),
                         F.col("value").alias("raw_value"), F.col("timestamp").alias("as_of"))


def transaction_arrival_lag(lines: DataFrame) -> DataFrame:
    """Lines and revenue per arrival lag: whole UTC days between a line's transaction date
    and the day its message arrived (its create time). It shows how far back a daily mart
    refresh must reach to pick up late lines; lines without a date form the NULL row."""
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("timestamp")) / 86400).cast("int"))
    lagged = lines.select(F.datediff(arrival_day, F.col("transaction_date")).alias("lag_days"), "total_price")
    return lagged.groupBy("lag_days").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("revenue"))
