"""Report jobs over a folder of raw retail feeds: each takes ``(spark, tables_dir)`` and
returns a lazy DataFrame.

The silver inputs are derived from the raw feeds inside the same plan: order and
transaction messages are decoded by their contracts (keeping every message with a key),
customer landing lines become the SCD1 dimension and product landing lines the SCD2
history whose current rows feed the product KPIs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.contracts import TableContract
from retail_marts.operators import insights, kpis, quality, star
from retail_marts.operators.sizing import keep_where
from retail_marts.plans import silver
from retail_marts.sources import feeds, landing, messages

_CONTRACTS: dict[tuple[str, str], dict[str, TableContract]] = {}


def contracts(spark: SparkSession, tables_dir: str) -> dict[str, TableContract]:
    """Contracts from the folder's schema_contracts table, read once per session."""
    key = (spark.sparkContext.applicationId, tables_dir)
    if key not in _CONTRACTS:
        _CONTRACTS[key] = feeds.contracts(spark, tables_dir)
    return _CONTRACTS[key]


# ---- silver inputs -------------------------------------------------------------------------

def customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.landing_records(spark, tables_dir, "customers", contracts(spark, tables_dir)["customers"])


def product_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.landing_records(spark, tables_dir, "products", contracts(spark, tables_dir)["products"])


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.customers_from_records(customer_records(spark, tables_dir), contracts(spark, tables_dir)["customers"])


def products_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.products_history_from_records(product_records(spark, tables_dir),
                                                contracts(spark, tables_dir)["products"])


def scd2_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.current_products(products_history(spark, tables_dir), contracts(spark, tables_dir)["products"])


def decode_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.decoded_messages(spark, tables_dir, "orders", contracts(spark, tables_dir)["orders"])


def decode_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.decoded_messages(spark, tables_dir, "transactions", contracts(spark, tables_dir)["transactions"])


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.facts_from_messages(decode_order_messages(spark, tables_dir), contracts(spark, tables_dir)["orders"])


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.facts_from_messages(decode_transaction_messages(spark, tables_dir),
                                      contracts(spark, tables_dir)["transactions"])


def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.line_totals(silver_transactions(spark, tables_dir))


def line_totals_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.line_totals_rounded(silver_transactions(spark, tables_dir))


def silver_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "t": line_totals(spark, tables_dir),
        "o": silver_orders(spark, tables_dir),
        "c": silver_customers(spark, tables_dir),
        "p": scd2_current(spark, tables_dir),
    }


# ---- KPIs ----------------------------------------------------------------------------------

def _t(spark, d):
    return line_totals(spark, d)


def total_revenue(spark, d): return kpis.total_revenue(_t(spark, d))
def revenue_by_product(spark, d): return kpis.revenue_by_product(_t(spark, d))
def revenue_by_category(spark, d): return kpis.revenue_by_category(_t(spark, d), scd2_current(spark, d))
def revenue_by_day(spark, d): return kpis.revenue_by_day(_t(spark, d))
def revenue_by_customer(spark, d): return kpis.revenue_by_customer(_t(spark, d), silver_orders(spark, d))
def revenue_per_order(spark, d): return kpis.revenue_per_order(_t(spark, d))
def average_order_value(spark, d): return kpis.average_order_value(_t(spark, d))
def total_customers(spark, d): return kpis.total_customers(silver_customers(spark, d))
def repeat_customers(spark, d): return kpis.repeat_customers(silver_orders(spark, d))
def first_order_per_customer(spark, d): return kpis.first_order_per_customer(silver_orders(spark, d))
def total_orders(spark, d): return kpis.total_orders(silver_orders(spark, d))
def orders_by_status(spark, d): return kpis.orders_by_status(silver_orders(spark, d))
def orders_per_customer(spark, d): return kpis.orders_per_customer(silver_orders(spark, d))
def average_items_per_order(spark, d): return kpis.average_items_per_order(_t(spark, d))
def total_quantity_sold(spark, d): return kpis.total_quantity_sold(_t(spark, d))
def best_selling_products(spark, d): return kpis.best_selling_products(_t(spark, d))
def total_transactions(spark, d): return kpis.total_transactions(_t(spark, d))
def avg_transaction_price(spark, d): return kpis.avg_transaction_price(_t(spark, d))
def daily_transaction_volume(spark, d): return kpis.daily_transaction_volume(_t(spark, d))
def total_products(spark, d): return kpis.total_products(scd2_current(spark, d))
def avg_product_price(spark, d): return kpis.avg_product_price(scd2_current(spark, d))
def top_categories_by_sales(spark, d): return kpis.top_categories_by_sales(_t(spark, d), scd2_current(spark, d))
def product_price_distribution(spark, d): return kpis.product_price_distribution(scd2_current(spark, d))
def monthly_revenue_trend(spark, d): return kpis.monthly_revenue_trend(_t(spark, d))
def monthly_active_customers(spark, d): return kpis.monthly_active_customers(silver_orders(spark, d))
def new_customers_per_month(spark, d): return kpis.new_customers_per_month(silver_customers(spark, d))
def monthly_orders(spark, d): return kpis.monthly_orders(silver_orders(spark, d))
def daily_revenue_growth(spark, d): return kpis.daily_revenue_growth(_t(spark, d))
def daily_orders_and_customers(spark, d): return kpis.daily_orders_and_customers(silver_orders(spark, d))


# ---- star views ----------------------------------------------------------------------------

def transaction_lines_enriched(spark, d):
    return star.transaction_lines_enriched(_t(spark, d), scd2_current(spark, d), silver_orders(spark, d))


def orphan_transaction_lines(spark, d):
    return star.orphan_transaction_lines(_t(spark, d), scd2_current(spark, d), silver_orders(spark, d))


def orders_without_transactions(spark, d):
    return star.orders_without_transactions(silver_orders(spark, d), silver_transactions(spark, d))


def revenue_reconciliation(spark, d):
    return star.revenue_reconciliation(_t(spark, d), scd2_current(spark, d), silver_orders(spark, d))


def revenue_by_customer_rounded(spark, d):
    return kpis.revenue_by_customer(line_totals_rounded(spark, d), silver_orders(spark, d))


def stock_levels_current(spark, d):
    """Each product's latest on-hand stock level from the stock topic."""
    decoded = silver.decoded_messages(spark, d, "stock", contracts(spark, d)["stock"],
                                      keep=("timestamp", "partition", "offset"))
    return kpis.stock_levels_current(decoded)


def transaction_arrival_lag(spark, d):
    """Transaction lines and revenue by how many days after their date they arrived."""
    c = contracts(spark, d)["transactions"]
    decoded = silver.decoded_messages(spark, d, "transactions", c, keep=("timestamp",))
    return kpis.transaction_arrival_lag(kpis.line_totals(decoded.where(F.col("transaction_id").isNotNull())))


# ---- customers, orders and products over time ----------------------------------------------

def _with_position(spark, d, table: str) -> DataFrame:
    """Decoded messages of ``table`` that have a key, each with its position in the topic."""
    c = contracts(spark, d)[table]
    return keep_where(silver.decoded_messages(spark, d, table, c, keep=insights.POSITION), ~quality.null_key(c.keys))


def customer_changes_audit(spark, d):
    """What changed in each customer's record from one landing batch to the next."""
    c = contracts(spark, d)["customers"]
    return insights.customer_changes(customer_records(spark, d), "customer_id", c.value_columns)


def customer_cohort_retention(spark, d):
    """The share of each month's new customers that orders again in later months."""
    return insights.cohort_retention(silver_orders(spark, d))


def net_revenue_by_month(spark, d):
    """How reported revenue shrinks once re-sent, cancelled and returned lines are taken out."""
    lines = kpis.line_totals(_with_position(spark, d, "transactions"))
    return insights.net_revenue_by_month(lines, orders_latest_status(spark, d)).select(
        "year", "month", "reported_revenue", "resent_revenue", "cancelled_revenue", "returned_revenue", "net_revenue")


def order_fulfilment_times(spark, d):
    """How many orders of each month were shipped and delivered, and how fast."""
    return insights.order_fulfilment_times(_with_position(spark, d, "orders"))


def products_bought_together(spark, d):
    """Each product's five most frequent companions in an order."""
    return insights.products_bought_together(silver_transactions(spark, d))


def repurchase_scores(spark, d, quarter: date = date(2025, 10, 1)):
    """How likely each customer is to order in the quarter that starts at ``quarter``."""
    return insights.repurchase_scores(silver_orders(spark, d), quarter)


def stock_cover(spark, d):
    """How many days each product's stock will last, for reordering."""
    stock = silver.decoded_messages(spark, d, "stock", contracts(spark, d)["stock"], keep=insights.POSITION)
    return insights.stock_cover(stock, _with_position(spark, d, "transactions"))


# ---- keyed order tables --------------------------------------------------------------------

def _orders_with_position(spark, d) -> DataFrame:
    c = contracts(spark, d)["orders"]
    decoded = silver.decoded_messages(spark, d, "orders", c, keep=("timestamp", "partition", "offset"))
    return decoded.withColumnsRenamed({"timestamp": "_ts", "partition": "_partition", "offset": "_offset"})


def orders_latest_status(spark, d):
    """Each order's latest message (greatest timestamp, then partition, then offset)."""
    from retail_marts.operators import scd
    c = contracts(spark, d)["orders"]
    rows = _orders_with_position(spark, d).where(F.col("order_id").isNotNull())
    return scd.latest_per_key(rows, ["order_id"], silver.MESSAGE_ORDER, c.value_columns).select(*c.column_names)


def order_status_events(spark, d):
    """One row per (order_id, status) an order reached, retries merged to the latest message."""
    from retail_marts.operators import scd
    rows = _orders_with_position(spark, d).where(F.col("order_id").isNotNull() & F.col("status").isNotNull())
    values = ["customer_id", "product_id", "order_date"]
    return scd.latest_per_key(rows, ["order_id", "status"], silver.MESSAGE_ORDER, values).select(
        "order_id", "status", *values)


def scd2_expire_or_insert(spark, d):
    from retail_marts.operators import scd
    c = contracts(spark, d)["products"]
    batches = silver.product_batches(product_records(spark, d), c)
    return scd.scd2_expire_or_insert(batches, c.keys, c.value_columns, "_clock").select(
        *c.column_names, scd.IS_CURRENT, scd.UPDATED_AT)


# ---- quality -------------------------------------------------------------------------------

def quality_frames(spark, d) -> dict[str, DataFrame]:
    """The four silver inputs before quarantine: bronze records and decoded messages."""
    return {
        "customers": customer_records(spark, d),
        "products": product_records(spark, d),
        "orders": decode_order_messages(spark, d),
        "transactions": decode_transaction_messages(spark, d),
    }


def _union_all(frames):
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def dq_null_counts(spark, d):
    cs = contracts(spark, d)
    parts = [quality.null_and_row_counts(df, cs[name].column_names, name)
             for name, df in quality_frames(spark, d).items()]
    return _union_all(parts).where(F.col("metric") == "null_count").select(
        "table_name", "column_name", F.col("value").alias("null_count"))


def dq_duplicate_keys(spark, d):
    cs = contracts(spark, d)
    return _union_all([
        quality.duplicate_key_count(df, cs[name].keys).select(F.lit(name).alias("table_name"), "duplicate_keys")
        for name, df in quality_frames(spark, d).items()])


def dq_report(spark, d):
    cs = contracts(spark, d)
    return _union_all([quality.quality_report(df, cs[name], name) for name, df in quality_frames(spark, d).items()])


def quarantined_rows(spark, d) -> dict[str, DataFrame]:
    """Per silver input its whole rows with a NULL key, with their origin and ``_reason``."""
    cs = contracts(spark, d)
    frames = {name: silver.landing_records(spark, d, name, cs[name]) for name in ("customers", "products")}
    frames |= {name: silver.decoded_messages(spark, d, name, cs[name], keep=("partition", "offset")) for name in ("orders", "transactions")}
    return {name: quality.split_quarantine(frame, cs[name].keys)[1] for name, frame in frames.items()}


def quarantine_listing(quarantined: dict[str, DataFrame]) -> DataFrame:
    """Where each quarantined row came from (landing line or message) and why it is there."""
    def origin(frame: DataFrame, column: str, data_type: str, name: str):
        return (F.col(column) if column in frame.columns else F.lit(None)).cast(data_type).alias(name)

    return _union_all([rows.select(
        F.lit(table).alias("table_name"), origin(rows, "_source_file", "string", "file_name"), origin(rows, "_line_no", "int", "line_no"),
        origin(rows, "partition", "int", "partition"), origin(rows, "offset", "bigint", "offset"), F.col("_reason").alias("reason"))
        for table, rows in quarantined.items()])


def quarantine_split(spark, d):
    """Rows with a NULL key, with their origin (landing line or message) and reason."""
    return quarantine_listing(quarantined_rows(spark, d))


def corrupt_messages(spark, d):
    cs = contracts(spark, d)
    return _union_all([
        messages.corrupt_message_reasons(feeds.messages(spark, d, name), name, cs[name])
        for name in ("orders", "transactions")])


# ---- landing files -------------------------------------------------------------------------

def rescued_records(spark, d):
    parts = []
    for name in ("customers", "products"):
        records = silver.landing_records(spark, d, name, contracts(spark, d)[name])
        parts.append(records.where(F.col("_rescued_data").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_source_file").alias("file_name"),
            F.col("_line_no").alias("line_no"), landing.rescue_reason(records).alias("reason")))
    return _union_all(parts)


def bronze_schema_inference(spark, d):
    """Column types inferred from every value of every landing file (not stored)."""
    parts = [landing.infer_column_types(landing.attach_headers(feeds.landing_lines(spark, d, name)), name)
             for name in ("customers", "products")]
    return parts[0].unionByName(parts[1])


def schema_validate(spark, d):
    """Schema problems of the silver inputs against their contracts (see the load jobs)."""
    from retail_marts.plans import jobs
    return jobs.schema_validate(spark, d)


def csv_header_check(spark, d):
    cs = contracts(spark, d)
    return _union_all([landing.header_check(feeds.landing_lines(spark, d, name), cs[name])
                       for name in ("customers", "products")])
