"""Load and publish jobs over a folder of raw retail feeds, each taking ``(spark, tables_dir)``.

Jobs write under a fresh folder of the shared work root (``spark.checkpoint.dir``) and
return what they stored, read back. Message tables are fed through the same streaming
jobs a topic would feed (a file stream over the table's Parquet file); landing-line
tables are parsed with the same record parser the file ingest uses.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.contracts import SIMPLE_TYPES
from retail_marts.operators import audit, kpis, quality, scd, star_schema
from retail_marts.operators.sizing import keep_where
from retail_marts.plans import marts, reports, silver
from retail_marts.plans.silver import Layout
from retail_marts.sources import feeds, landing, tables
from retail_marts.streaming import active_customers, bronze, dimensions, facts, new_fields, resent, topics

SYSTEM_FIELDS = [T.StructField("_rescued_data", T.StringType()), T.StructField("_source_file", T.StringType()),
                 T.StructField("_ingest_time", T.TimestampType())]


def _layout(spark: SparkSession, name: str) -> Layout:
    return Layout(tables.run_folder(spark, name))


def message_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The message table of ``table`` offered as a topic stream."""
    name = f"{feeds.MESSAGE_FEEDS[table]}.parquet"
    if tables.is_folder(spark, f"{tables_dir}/{name}"):
        return topics.topic_stream(spark, path=f"{tables_dir}/{name}")
    return topics.topic_stream(spark, path=tables_dir, glob=name)


# ---- bronze --------------------------------------------------------------------------------

def inferred_types(spark: SparkSession, tables_dir: str, layout: Layout | None = None) -> DataFrame:
    parts = []
    for name in ("customers", "products"):
        lines = landing.attach_headers(feeds.landing_lines(spark, tables_dir, name))
        if layout is None:
            parts.append(landing.infer_column_types(lines, name))
        else:
            parts.append(bronze.infer_and_remember(spark, lines, name, f"{layout.checkpoint(name)}/_schema"))
    return parts[0].unionByName(parts[1])


def bronze_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types inferred from every value of every landing file, stored beside each
    table's checkpoint and reused on later runs."""
    layout = _layout(spark, "schema-inference")
    inferred_types(spark, tables_dir, layout).collect()
    return inferred_types(spark, tables_dir, layout)


def schema_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of each silver input's schema against its contract: customers and products
    as bronze would type them by inference, orders and transactions as decoded."""
    cs = reports.contracts(spark, tables_dir)
    schemas: dict[str, T.StructType] = {}
    for r in inferred_types(spark, tables_dir).collect():  # one row per landing column
        fields = schemas.setdefault(r.table_name, T.StructType())
        fields.add(T.StructField(r.column_name, SIMPLE_TYPES[r.data_type]))
    for name in ("customers", "products"):
        schemas[name] = T.StructType(list(schemas.get(name, T.StructType()).fields) + SYSTEM_FIELDS)
    schemas["orders"] = reports.decode_order_messages(spark, tables_dir).schema
    schemas["transactions"] = reports.decode_transaction_messages(spark, tables_dir).schema
    return quality.schema_problem_frame(spark, schemas, cs)


def quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each silver input's rows without a key at its quarantine location, and list them."""
    layout, stored = _layout(spark, "quarantine-split"), {}
    for table, rows in reports.quarantined_rows(spark, tables_dir).items():
        rows.write.parquet(layout.quarantine(table))
        stored[table] = spark.read.schema(rows.schema).parquet(layout.quarantine(table))
    return reports.quarantine_listing(stored)


# ---- silver --------------------------------------------------------------------------------

def _customer_records(spark, tables_dir):
    return reports.customer_records(spark, tables_dir).withColumn("_ingest_time", F.current_timestamp())


def _product_records(spark, tables_dir):
    return reports.product_records(spark, tables_dir).withColumn("_ingest_time", F.current_timestamp())


def load_customers_into(spark, tables_dir, layout: Layout) -> silver.LoadOutcome:
    return silver.load_customers(spark, _customer_records(spark, tables_dir),
                                 reports.contracts(spark, tables_dir)["customers"], layout)


def load_products_into(spark, tables_dir, layout: Layout) -> silver.LoadOutcome:
    return silver.load_products(spark, _product_records(spark, tables_dir),
                                reports.contracts(spark, tables_dir)["products"], layout)


def load_stream_into(spark, tables_dir, layout: Layout, table: str, profile: bool = True) -> silver.LoadOutcome:
    return facts.load_fact_stream(spark, message_stream(spark, tables_dir, table),
                                  reports.contracts(spark, tables_dir)[table], layout,
                                  layout.checkpoint(f"{table}_stream"), profile=profile)


def customers_silver_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "customers-silver")
    load_customers_into(spark, tables_dir, layout)
    return silver.read_silver(spark, layout, "customers")


def products_silver_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "products-silver")
    load_products_into(spark, tables_dir, layout)
    return silver.read_silver(spark, layout, "products")


def orders_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "orders-silver")
    load_stream_into(spark, tables_dir, layout, "orders")
    return facts.read_fact_table(spark, layout.silver("orders"), reports.contracts(spark, tables_dir)["orders"])


def transactions_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "transactions-silver")
    load_stream_into(spark, tables_dir, layout, "transactions", profile=False)
    return facts.read_fact_table(spark, layout.silver("transactions"),
                                 reports.contracts(spark, tables_dir)["transactions"])


def facts_live_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both fact loads as always-on streams, stopped once every message is in: per table the messages
    of its topic and how many of them were appended and quarantined."""
    layout, cs = _layout(spark, "facts-live"), reports.contracts(spark, tables_dir)
    loads = [facts.start_fact_load(spark, message_stream(spark, tables_dir, table), cs[table], layout,
                                   layout.checkpoint(f"{table}_stream"), profile=False) for table in ("orders", "transactions")]
    for load in loads:
        load.drain()
    rows = None
    for table in ("orders", "transactions"):
        frames = {"messages": feeds.messages(spark, tables_dir, table),
                  "appended": facts.read_fact_table(spark, layout.silver(table), cs[table]),
                  "quarantined": facts.read_fact_table(spark, layout.quarantine(table), cs[table])}
        for kind, frame in frames.items():
            counted = frame.agg(F.count("*").alias("n")).select(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), "n")
            rows = counted if rows is None else rows.union(counted)
    return rows.groupBy("table_name").agg(*[F.max(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k in frames])


def orders_live_new_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders stream with a column for every field that producers added, stopped once every message is in: each stored
    field, how many rows hold it and since when."""
    layout, contract = _layout(spark, "orders-new-fields"), reports.contracts(spark, tables_dir)["orders"]
    load = new_fields.start_open_load(spark, message_stream(spark, tables_dir, "orders"), contract, layout, layout.checkpoint("orders_open"))
    outcome = load.drain()
    if outcome.status != "success":
        raise RuntimeError(outcome.message)
    return new_fields.field_report(spark, layout, contract)


def resent_transactions_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts on transactions that were sent again, as harmless copies or with other values, from an always-on stream."""
    layout, contract = _layout(spark, "resent-transactions"), reports.contracts(spark, tables_dir)["transactions"]
    alerts = layout.metrics("resent_transactions")
    query = resent.start_resent_alerts(message_stream(spark, tables_dir, "transactions"), contract, alerts, layout.checkpoint("resent"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return resent.read_alerts(spark, alerts, contract)


def active_customers_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ordering customers over the last day, week and four weeks for every date with orders."""
    layout, contract = _layout(spark, "active-customers"), reports.contracts(spark, tables_dir)["orders"]
    mart = layout.gold("active_customers_rolling")
    active_customers.catch_up(spark, message_stream(spark, tables_dir, "orders"), contract, layout.metrics("ordering_customers"), mart,
                              layout.checkpoint("active_customers"))
    return active_customers.read_active_customers(spark, mart)


def silver_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log after one run each of the customers, products and orders loads."""
    layout = _layout(spark, "silver-audit")
    load_customers_into(spark, tables_dir, layout)
    load_products_into(spark, tables_dir, layout)
    load_stream_into(spark, tables_dir, layout, "orders")
    return audit.read_audit(spark, layout.audit)


def dq_streaming_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality metrics of every micro-batch of the orders stream, tagged with the batch id."""
    layout = _layout(spark, "orders-batch-quality")
    load_stream_into(spark, tables_dir, layout, "orders")
    return spark.read.parquet(layout.metrics("orders")).select(
        "batch_id", "table_name", "metric", "column_name", "value")


def topic_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock messages landed as (id, value) by an always-on stream, stopped once drained."""
    layout = _layout(spark, "stock-landing")
    contract = reports.contracts(spark, tables_dir)["stock"]
    query = facts.land_topic(message_stream(spark, tables_dir, "stock"), contract,
                             layout.bronze("stock"), layout.checkpoint("stock"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.parquet(layout.bronze("stock"))


def _upsert_orders(spark, tables_dir, name, keys, values) -> DataFrame:
    layout = _layout(spark, name)
    path = layout.silver(name)
    facts.upsert_stream(spark, message_stream(spark, tables_dir, "orders"), reports.contracts(spark, tables_dir)["orders"],
                        path, layout.checkpoint(name), keys, values)
    return facts.read_upserted(spark, path, [*keys, *values])


def orders_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages upserted by order id into an order-status table: each order keeps the
    values of its latest message."""
    return _upsert_orders(spark, tables_dir, "order_status", ("order_id",),
                          ("customer_id", "product_id", "order_date", "status")).select(
        "order_id", "customer_id", "product_id", "order_date", "status")


def order_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages upserted on (order_id, status): one row per status an order reached."""
    return _upsert_orders(spark, tables_dir, "order_status_events", ("order_id", "status"),
                          ("customer_id", "product_id", "order_date"))


# ---- gold ----------------------------------------------------------------------------------

def stored_silver_inputs(spark: SparkSession, layout: Layout, tables_dir: str) -> dict[str, DataFrame]:
    """The stored silver tables as KPI inputs; a table no load has written yet (its stage
    failed) reads as empty, so the marts still publish from what is stored."""
    cs = reports.contracts(spark, tables_dir)

    def dimension(table, extra=()):
        stored = silver.read_silver(spark, layout, table)
        if stored is None:
            schema = T.StructType(list(cs[table].schema.fields) + list(extra))
            return spark.createDataFrame([], schema)
        return stored

    products = dimension("products", (T.StructField(scd.IS_CURRENT, T.BooleanType()),
                                      T.StructField(scd.UPDATED_AT, T.TimestampType())))
    return {
        "t": kpis.line_totals(facts.read_fact_table(spark, layout.silver("transactions"), cs["transactions"])),
        "o": facts.read_fact_table(spark, layout.silver("orders"), cs["orders"]),
        "c": dimension("customers"),
        "p": scd.current_rows(products, cs["products"].column_names),
    }


def refresh_gold(spark: SparkSession, layout: Layout, tables_dir: str, namespace: str | None = "gold") -> DataFrame:
    """Publish every mart from the stored silver tables and name them in the catalog."""
    inputs = stored_silver_inputs(spark, layout, tables_dir)
    return marts.publish_all(spark, inputs, f"{layout.root}/gold", namespace=namespace, audit_path=layout.audit)


def run_concurrently(*loads) -> list:
    """Run independent loads (different tables) as concurrent Spark jobs and wait for all;
    each load audits its own outcome, so one failing does not stop the others."""
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        futures = [pool.submit(load) for load in loads]
    results = []
    for future in futures:
        try:
            results.append(future.result())
        except Exception as exc:  # a failed stage is already audited by its load
            results.append(exc)
    return results


def register_silver(spark: SparkSession, layout: Layout, namespace: str = "silver") -> list[str]:
    """Name the stored silver tables in the catalog: each dimension with its buckets
    where the latest merges left them, each fact table at its batch folders."""
    named = []
    for table in ("customers", "products"):
        if tables.bucket_folders(spark, layout.silver(table)):
            tables.register_keyed(spark, namespace, table, layout.silver(table))
            named.append(table)
    for table in ("orders", "transactions"):
        if tables.path_exists(spark, layout.silver(table)):
            tables.register_table(spark, namespace, table, layout.silver(table))
            named.append(table)
    return named


def scheduled_refresh(spark: SparkSession, tables_dir: str, layout: Layout,
                      landing: dict[str, str]) -> DataFrame:
    """The end-to-end refresh: bronze ingest of every landing folder (``landing`` maps
    customers and products to their folders), silver loads of the newly ingested records
    and the fact streams (independent, so concurrent), then every gold mart. A stage that
    fails is audited as failed and the later stages still run on what is stored. Rerunning
    with no new input adds no bronze or silver rows and leaves every mart unchanged."""
    cs = reports.contracts(spark, tables_dir)
    for outcome in bronze.ingest_all(spark, [(cs[t], folder) for t, folder in landing.items()],
                                     f"{layout.root}/bronze", f"{layout.root}/_checkpoints/bronze"):
        if outcome.status != "success":
            audit.log_audit(spark, layout.audit, f"bronze_{outcome.table_name}", "failed", outcome.message, 0)

    def dimension(table, load):
        return lambda: dimensions.load_dimension_stream(spark, layout.bronze(table), cs[table], layout,
                                                        layout.checkpoint(f"silver_{table}"), load)

    def fact(table):
        return lambda: facts.load_fact_stream(spark, message_stream(spark, tables_dir, table), cs[table], layout,
                                              layout.checkpoint(f"{table}_stream"), profile=(table == "orders"))

    run_concurrently(dimension("customers", silver.load_customers), dimension("products", silver.load_products),
                     fact("orders"), fact("transactions"))
    register_silver(spark, layout)
    return refresh_gold(spark, layout, tables_dir)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the four silver tables (independent, so concurrently), then publish every KPI
    mart by the fixed plan."""
    layout = _layout(spark, "gold-refresh")
    run_concurrently(
        lambda: load_customers_into(spark, tables_dir, layout),
        lambda: load_products_into(spark, tables_dir, layout),
        lambda: load_stream_into(spark, tables_dir, layout, "orders"),
        lambda: load_stream_into(spark, tables_dir, layout, "transactions", profile=False))
    return refresh_gold(spark, layout, tables_dir)


def star_schema_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the customer, product and date dimensions and the sales fact, and return the fact. Re-sent lines and orders
    count once, as their latest message says."""
    layout, cs = _layout(spark, "star-schema"), reports.contracts(spark, tables_dir)

    def latest(table: str) -> DataFrame:
        decoded = silver.decoded_messages(spark, tables_dir, table, cs[table], keep=star_schema.POSITION)
        rows = keep_where(decoded, ~quality.null_key(cs[table].keys))
        return scd.latest_per_key(rows, cs[table].keys, star_schema.POSITION, cs[table].value_columns).drop(*star_schema.POSITION)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(layout.gold(name))
        return spark.read.schema(df.schema).parquet(layout.gold(name))

    products = cs["products"]
    batches = silver.product_batches(reports.product_records(spark, tables_dir), products)
    dimensions_written = run_concurrently(
        lambda: written(reports.silver_customers(spark, tables_dir), "dim_customer"),
        lambda: written(scd.version_periods(batches, products.keys, products.value_columns, "_clock"), "dim_product"))
    for failure in (r for r in dimensions_written if isinstance(r, Exception)):
        raise failure
    customers, versions = dimensions_written
    fact = written(star_schema.sales_fact(latest("transactions"), latest("orders"), customers, versions), "fact_sales")
    written(star_schema.date_dimension(fact), "dim_date")
    return fact
