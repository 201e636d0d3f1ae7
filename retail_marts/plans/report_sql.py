"""Expected-result SQL (DuckDB dialect) for the reports, over the raw feeds registered as views
under their table names. Written independently of the Spark plans and used by the tests
to check them. Each constant is named after the report it states.
"""

from __future__ import annotations

# Payload of one message as JSON text when it is a JSON object, else NULL.
_OBJECT = ("CASE WHEN value IS NOT NULL AND json_valid(decode(value)) "
           "AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END")


def _str(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(j, '$.{field}') END AS {field}")


def _date(field: str) -> str:
    text = f"json_extract_string(j, '$.{field}')"
    return (f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' "
            f"AND regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(substr({text}, 1, 10) AS DATE) END AS {field}")


ORDER_ROWS = f"""
om AS (SELECT partition, "offset", "timestamp" AS ts, {_OBJECT} AS j FROM order_messages),
decoded_orders AS (
  SELECT partition, "offset", ts, {_str('order_id')}, {_str('customer_id')}, {_str('product_id')},
         {_date('order_date')}, {_str('status')}
  FROM om),
o AS (SELECT order_id, customer_id, product_id, order_date, status FROM decoded_orders
      WHERE order_id IS NOT NULL)"""

TRANSACTION_ROWS = f"""
tm AS (SELECT partition, "offset", "timestamp" AS ts, {_OBJECT} AS j FROM transaction_messages),
decoded_transactions AS (
  SELECT partition, "offset", ts, {_str('transaction_id')}, {_str('order_id')}, {_str('product_id')},
         CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) END AS quantity,
         CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
         {_date('transaction_date')}
  FROM tm),
silver_t AS (SELECT transaction_id, order_id, product_id, quantity, price, transaction_date
             FROM decoded_transactions WHERE transaction_id IS NOT NULL),
t AS (SELECT *, price * quantity AS total_price FROM silver_t)"""

# RFC 4180 fields of a line: each match is a comma plus one (possibly quoted) field.
_FIELDS = ("list_transform(regexp_extract_all(',' || {0}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
           "lambda x: nullif(CASE WHEN length(x) >= 2 AND x LIKE '\"%\"' "
           "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END, ''))")


def _landing(feed: str, alias: str) -> str:
    return f"""
{alias}_lines AS (SELECT file_name, line_no, line, landed_at FROM {feed}),
{alias}_heads AS (SELECT file_name, {_FIELDS.format('line')} AS h FROM {alias}_lines WHERE line_no = 1),
{alias}_data AS (
  SELECT l.file_name, l.line_no, l.landed_at, {_FIELDS.format('l.line')} AS f, hd.h
  FROM {alias}_lines l LEFT JOIN {alias}_heads hd USING (file_name)
  WHERE l.line_no > 1 AND l.line <> '')"""


def _by_name(col: str) -> str:
    return f"CASE WHEN coalesce(list_position(h, '{col}'), 0) > 0 THEN f[list_position(h, '{col}')] END"


CUSTOMER_ROWS = _landing("customer_files", "cust") + f""",
customer_records AS (
  SELECT file_name, line_no, landed_at,
         {_by_name('customer_id')} AS customer_id, {_by_name('name')} AS name,
         {_by_name('email')} AS email,
         CASE WHEN regexp_full_match({_by_name('join_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST({_by_name('join_date')} AS DATE) END AS join_date,
         len(f) <> len(h) AS wrong_count,
         ({_by_name('join_date')} IS NOT NULL AND (NOT regexp_full_match({_by_name('join_date')},
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST({_by_name('join_date')} AS DATE) IS NULL)) AS bad_value
  FROM cust_data),
c AS (SELECT customer_id, name, email, join_date FROM customer_records WHERE customer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id
                                 ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1)"""

PRODUCT_ROWS = _landing("product_files", "prod") + f""",
product_records AS (
  SELECT file_name, line_no, landed_at,
         {_by_name('product_id')} AS product_id, {_by_name('product_name')} AS product_name,
         {_by_name('category')} AS category,
         CASE WHEN regexp_full_match({_by_name('price')}, '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST({_by_name('price')} AS DOUBLE) END AS price,
         len(f) <> len(h) AS wrong_count,
         ({_by_name('price')} IS NOT NULL AND NOT regexp_full_match({_by_name('price')},
              '[+-]?[0-9]+(\\.[0-9]+)?')) AS bad_value
  FROM prod_data),
p AS (SELECT product_id, product_name, category, price FROM product_records WHERE product_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id
                                 ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_T = _with(TRANSACTION_ROWS)
_O = _with(ORDER_ROWS)
_TO = _with(TRANSACTION_ROWS, ORDER_ROWS)
_TP = _with(TRANSACTION_ROWS, PRODUCT_ROWS)
_TPO = _with(TRANSACTION_ROWS, PRODUCT_ROWS, ORDER_ROWS)
_C = _with(CUSTOMER_ROWS)
_P = _with(PRODUCT_ROWS)

DECODE_ORDER_MESSAGES_SQL = _O + "SELECT order_id, customer_id, product_id, order_date, status FROM decoded_orders"
DECODE_TRANSACTION_MESSAGES_SQL = _T + """SELECT transaction_id, order_id, product_id, quantity, price,
  transaction_date FROM decoded_transactions"""
LINE_TOTALS_SQL = _T + "SELECT * FROM t"
LINE_TOTALS_ROUNDED_SQL = _T + """SELECT transaction_id, order_id, product_id, quantity, price, transaction_date,
  CAST(round(CAST(price AS DECIMAL(18,4)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DOUBLE) AS total_price
  FROM silver_t"""

TOTAL_REVENUE_SQL = _T + "SELECT sum(total_price) AS total_revenue FROM t"
REVENUE_BY_PRODUCT_SQL = _T + "SELECT product_id, sum(total_price) AS revenue FROM t GROUP BY product_id"
REVENUE_BY_CATEGORY_SQL = _TP + """SELECT p.category, sum(t.total_price) AS revenue
  FROM t JOIN p ON t.product_id = p.product_id GROUP BY p.category"""
REVENUE_BY_DAY_SQL = _T + "SELECT transaction_date, sum(total_price) AS daily_revenue FROM t GROUP BY 1"
REVENUE_BY_CUSTOMER_SQL = _TO + """SELECT o.customer_id, sum(t.total_price) AS customer_revenue
  FROM t JOIN o ON t.order_id = o.order_id GROUP BY o.customer_id"""
REVENUE_PER_ORDER_SQL = _T + "SELECT order_id, sum(total_price) AS order_revenue FROM t GROUP BY order_id"
AVERAGE_ORDER_VALUE_SQL = _T + """SELECT sum(order_revenue) / nullif(count(order_revenue), 0) AS average_order_value
  FROM (SELECT order_id, sum(total_price) AS order_revenue FROM t GROUP BY order_id)"""
TOTAL_CUSTOMERS_SQL = _C + "SELECT count(DISTINCT customer_id) AS total_customers FROM c"
REPEAT_CUSTOMERS_SQL = _O + """SELECT count(*) AS repeat_customers FROM (
  SELECT customer_id FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)"""
FIRST_ORDER_PER_CUSTOMER_SQL = _O + "SELECT customer_id, min(order_date) AS first_order_date FROM o GROUP BY 1"
TOTAL_ORDERS_SQL = _O + "SELECT count(DISTINCT order_id) AS total_orders FROM o"
ORDERS_BY_STATUS_SQL = _O + "SELECT status, count(*) AS orders_count FROM o GROUP BY status"
ORDERS_PER_CUSTOMER_SQL = _O + "SELECT customer_id, count(*) AS orders_per_customer FROM o GROUP BY 1"
AVERAGE_ITEMS_PER_ORDER_SQL = _T + """SELECT avg(units) AS average_items_per_order FROM (
  SELECT order_id, sum(quantity) AS units FROM t GROUP BY order_id)"""
TOTAL_QUANTITY_SOLD_SQL = _T + "SELECT sum(quantity) AS total_quantity_sold FROM t"
BEST_SELLING_PRODUCTS_SQL = _T + """SELECT product_id, sum(quantity) AS total_quantity FROM t GROUP BY 1
  ORDER BY total_quantity DESC NULLS LAST"""
TOTAL_TRANSACTIONS_SQL = _T + "SELECT count(transaction_id) AS total_transactions FROM t"
AVG_TRANSACTION_PRICE_SQL = _T + "SELECT avg(price) AS avg_transaction_price FROM t"
DAILY_TRANSACTION_VOLUME_SQL = _T + "SELECT transaction_date, count(*) AS transactions_per_day FROM t GROUP BY 1"
TOTAL_PRODUCTS_SQL = _P + "SELECT count(DISTINCT product_id) AS total_products FROM p"
AVG_PRODUCT_PRICE_SQL = _P + "SELECT avg(price) AS avg_product_price FROM p"
TOP_CATEGORIES_BY_SALES_SQL = _TP + """SELECT p.category, sum(t.total_price) AS category_sales
  FROM t JOIN p ON t.product_id = p.product_id GROUP BY p.category ORDER BY category_sales DESC NULLS LAST"""
PRODUCT_PRICE_DISTRIBUTION_SQL = _P + """, s AS (SELECT CAST(count(price) AS DOUBLE) AS n, min(price) AS lo,
  max(price) AS hi, avg(price) AS mean, stddev_samp(price) AS sd FROM p)
  SELECT 'count' AS summary, n AS price FROM s UNION ALL SELECT 'min', lo FROM s
  UNION ALL SELECT 'max', hi FROM s UNION ALL SELECT 'mean', mean FROM s UNION ALL SELECT 'stddev', sd FROM s"""
MONTHLY_REVENUE_TREND_SQL = _T + """SELECT CAST(year(transaction_date) AS INTEGER) AS year,
  CAST(month(transaction_date) AS INTEGER) AS month, sum(total_price) AS monthly_revenue FROM t GROUP BY 1, 2"""
MONTHLY_ACTIVE_CUSTOMERS_SQL = _O + """SELECT CAST(year(order_date) AS INTEGER) AS year,
  CAST(month(order_date) AS INTEGER) AS month, count(DISTINCT customer_id) AS active_customers FROM o GROUP BY 1, 2"""
NEW_CUSTOMERS_PER_MONTH_SQL = _C + """SELECT CAST(year(join_date) AS INTEGER) AS year,
  CAST(month(join_date) AS INTEGER) AS month, count(*) AS new_customers FROM c GROUP BY 1, 2"""
MONTHLY_ORDERS_SQL = _O + """SELECT CAST(year(order_date) AS INTEGER) AS year,
  CAST(month(order_date) AS INTEGER) AS month, count(*) AS monthly_orders FROM o GROUP BY 1, 2"""
DAILY_REVENUE_GROWTH_SQL = _T + """, d AS (SELECT transaction_date, sum(total_price) AS daily_revenue FROM t
  WHERE transaction_date IS NOT NULL GROUP BY 1),
  w AS (SELECT *, lag(daily_revenue) OVER (ORDER BY transaction_date) AS previous_revenue FROM d)
  SELECT transaction_date, daily_revenue, previous_revenue,
         CASE WHEN previous_revenue <> 0 THEN (daily_revenue - previous_revenue) / previous_revenue END
           AS revenue_growth FROM w"""
DAILY_ORDERS_AND_CUSTOMERS_SQL = _O + """SELECT order_date, count(*) AS order_count,
  count(DISTINCT customer_id) AS distinct_customers FROM o GROUP BY 1"""

TRANSACTION_LINES_ENRICHED_SQL = _TPO + """SELECT t.transaction_id, t.order_id, t.product_id, t.quantity, t.price,
  t.total_price, t.transaction_date, p.category, o.customer_id
  FROM t JOIN p ON t.product_id = p.product_id JOIN o ON t.order_id = o.order_id"""
ORPHAN_TRANSACTION_LINES_SQL = _TPO + """SELECT transaction_id, order_id, product_id, total_price,
  NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = t.order_id) AS missing_order,
  NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = t.product_id) AS missing_product
  FROM t WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = t.order_id)
            OR NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = t.product_id)"""
ORDERS_WITHOUT_TRANSACTIONS_SQL = _TO + """SELECT order_id, count(*) AS order_rows FROM o
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.order_id = o.order_id) GROUP BY order_id"""
REVENUE_RECONCILIATION_SQL = _TPO + """SELECT
  (SELECT sum(total_price) FROM t) AS total_revenue,
  (SELECT sum(t.total_price) FROM t JOIN p ON t.product_id = p.product_id) AS category_revenue,
  (SELECT sum(t.total_price) FROM t JOIN o ON t.order_id = o.order_id) AS customer_revenue,
  (SELECT sum(total_price) FROM t WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = t.product_id))
    AS unknown_product_revenue,
  (SELECT sum(total_price) FROM t WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = t.order_id))
    AS unknown_order_revenue"""
REVENUE_BY_CUSTOMER_ROUNDED_SQL = _TO + """SELECT o.customer_id,
  sum(CAST(round(CAST(t.price AS DECIMAL(18,4)) * CAST(t.quantity AS DECIMAL(18,0)), 2) AS DOUBLE))
    AS customer_revenue
  FROM t JOIN o ON t.order_id = o.order_id GROUP BY o.customer_id"""

ORDERS_LATEST_STATUS_SQL = _O + """SELECT order_id, customer_id, product_id, order_date, status FROM decoded_orders
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, partition DESC, "offset" DESC) = 1"""
ORDER_STATUS_EVENTS_SQL = _O + """SELECT order_id, status, customer_id, product_id, order_date FROM decoded_orders
  WHERE order_id IS NOT NULL AND status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, status
                             ORDER BY ts DESC, partition DESC, "offset" DESC) = 1"""

SCD2_CURRENT_SQL = _P + "SELECT * FROM p"

CORRUPT_MESSAGES_SQL = """WITH raw AS (
  SELECT 'orders' AS table_name, partition, "offset", value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS j
  FROM order_messages
  UNION ALL
  SELECT 'transactions', partition, "offset", value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END
  FROM transaction_messages),
k AS (SELECT *, json_type(j) AS kind FROM raw),
bad AS (
  SELECT *, CASE
    WHEN table_name = 'orders' THEN
         coalesce(json_type(j, '$.order_id') NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(json_type(j, '$.customer_id') NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(json_type(j, '$.product_id') NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(json_type(j, '$.status') NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(json_type(j, '$.order_date') <> 'NULL' AND (json_type(j, '$.order_date') <> 'VARCHAR'
           OR NOT regexp_matches(json_extract_string(j, '$.order_date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR TRY_CAST(substr(json_extract_string(j, '$.order_date'), 1, 10) AS DATE) IS NULL), false)
    ELSE
         coalesce(json_type(j, '$.transaction_id') NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(json_type(j, '$.order_id') NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(json_type(j, '$.product_id') NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(json_type(j, '$.quantity') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
           OR (json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) IS NULL), false)
      OR coalesce(json_type(j, '$.price') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
      OR coalesce(json_type(j, '$.transaction_date') <> 'NULL' AND (json_type(j, '$.transaction_date') <> 'VARCHAR'
           OR NOT regexp_matches(json_extract_string(j, '$.transaction_date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR TRY_CAST(substr(json_extract_string(j, '$.transaction_date'), 1, 10) AS DATE) IS NULL), false)
    END AS bad_field
  FROM k)
SELECT table_name, partition, "offset",
  CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
       WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'not_object'
       WHEN bad_field THEN 'bad_field' END AS reason
FROM bad
WHERE value IS NULL OR octet_length(value) = 0 OR kind IS DISTINCT FROM 'OBJECT' OR bad_field"""

_QUALITY_FRAMES = _with(CUSTOMER_ROWS, PRODUCT_ROWS, ORDER_ROWS, TRANSACTION_ROWS)

DQ_NULL_COUNTS_SQL = _QUALITY_FRAMES + """
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM customer_records
UNION ALL SELECT 'customers', 'name', count(*) FILTER (WHERE name IS NULL) FROM customer_records
UNION ALL SELECT 'customers', 'email', count(*) FILTER (WHERE email IS NULL) FROM customer_records
UNION ALL SELECT 'customers', 'join_date', count(*) FILTER (WHERE join_date IS NULL) FROM customer_records
UNION ALL SELECT 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM product_records
UNION ALL SELECT 'products', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM product_records
UNION ALL SELECT 'products', 'category', count(*) FILTER (WHERE category IS NULL) FROM product_records
UNION ALL SELECT 'products', 'price', count(*) FILTER (WHERE price IS NULL) FROM product_records
UNION ALL SELECT 'orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM decoded_orders
UNION ALL SELECT 'orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM decoded_orders
UNION ALL SELECT 'orders', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM decoded_orders
UNION ALL SELECT 'orders', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM decoded_orders
UNION ALL SELECT 'orders', 'status', count(*) FILTER (WHERE status IS NULL) FROM decoded_orders
UNION ALL SELECT 'transactions', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM decoded_transactions
UNION ALL SELECT 'transactions', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM decoded_transactions
UNION ALL SELECT 'transactions', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM decoded_transactions
UNION ALL SELECT 'transactions', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM decoded_transactions
UNION ALL SELECT 'transactions', 'price', count(*) FILTER (WHERE price IS NULL) FROM decoded_transactions
UNION ALL SELECT 'transactions', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM decoded_transactions"""

DQ_DUPLICATE_KEYS_SQL = _QUALITY_FRAMES + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM (SELECT customer_id FROM customer_records GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys
UNION ALL SELECT 'products', (SELECT count(*) FROM (SELECT product_id FROM product_records GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'orders', (SELECT count(*) FROM (SELECT order_id FROM decoded_orders GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'transactions', (SELECT count(*) FROM (SELECT transaction_id FROM decoded_transactions GROUP BY 1 HAVING count(*) > 1))"""

QUARANTINE_SPLIT_SQL = _QUALITY_FRAMES + """
SELECT 'customers' AS table_name, file_name, line_no, CAST(NULL AS INTEGER) AS partition,
       CAST(NULL AS BIGINT) AS "offset", 'null_key' AS reason FROM customer_records WHERE customer_id IS NULL
UNION ALL SELECT 'products', file_name, line_no, NULL, NULL, 'null_key' FROM product_records WHERE product_id IS NULL
UNION ALL SELECT 'orders', NULL, NULL, partition, "offset", 'null_key' FROM decoded_orders WHERE order_id IS NULL
UNION ALL SELECT 'transactions', NULL, NULL, partition, "offset", 'null_key' FROM decoded_transactions
  WHERE transaction_id IS NULL"""

RESCUED_RECORDS_SQL = _with(CUSTOMER_ROWS, PRODUCT_ROWS) + """
SELECT 'customers' AS table_name, file_name, line_no,
       CASE WHEN wrong_count THEN 'field_count' ELSE 'bad_value' END AS reason
FROM customer_records WHERE wrong_count OR bad_value
UNION ALL
SELECT 'products', file_name, line_no, CASE WHEN wrong_count THEN 'field_count' ELSE 'bad_value' END
FROM product_records WHERE wrong_count OR bad_value"""

SILVER_ORDERS_SQL = _O + "SELECT * FROM o"
SILVER_TRANSACTIONS_SQL = _T + "SELECT * FROM silver_t"
SILVER_CUSTOMERS_SQL = _C + "SELECT * FROM c"

# Each product's last record per landing batch, the batch's landed_at as its clock.
_PRODUCT_BATCHES = _with(PRODUCT_ROWS, """
pb AS (SELECT product_id, product_name, category, price, landed_at AS clock FROM product_records
       WHERE product_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY product_id, landed_at ORDER BY file_name DESC, line_no DESC) = 1)""")

_PRODUCT_VERSIONS = _PRODUCT_BATCHES + """, ch AS (
  SELECT *, row_number() OVER w AS rn, lag(product_name) OVER w AS pn, lag(category) OVER w AS pc,
         lag(price) OVER w AS pp
  FROM pb WINDOW w AS (PARTITION BY product_id ORDER BY clock)),
starts AS (SELECT * FROM ch WHERE rn = 1 OR product_name IS DISTINCT FROM pn
           OR category IS DISTINCT FROM pc OR price IS DISTINCT FROM pp),
v AS (SELECT *, lead(clock) OVER (PARTITION BY product_id ORDER BY clock) AS nxt FROM starts)"""
PRODUCTS_HISTORY_SQL = _PRODUCT_VERSIONS + """
SELECT product_id, product_name, category, price, nxt IS NULL AS is_current,
       coalesce(nxt, clock) AS updated_at FROM v"""

SCD2_EXPIRE_OR_INSERT_SQL = _PRODUCT_BATCHES + """, seq AS (
  SELECT *, row_number() OVER w AS rn, lead(clock) OVER w AS nxt
  FROM pb WINDOW w AS (PARTITION BY product_id ORDER BY clock))
SELECT product_id, product_name, category, price, nxt IS NULL AS is_current,
       coalesce(nxt, clock) AS updated_at FROM seq WHERE rn % 2 = 1"""

STOCK_LEVELS_CURRENT_SQL = f"""WITH sm AS (SELECT partition, "offset", "timestamp" AS ts, {_OBJECT} AS j FROM stock_messages),
s AS (SELECT partition, "offset", ts, {_str('id')}, {_str('value')} FROM sm)
SELECT id AS product_id,
       CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS on_hand,
       value AS raw_value, ts AS as_of
FROM s WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, partition DESC, "offset" DESC) = 1"""

_NULLS = DQ_NULL_COUNTS_SQL[len(_QUALITY_FRAMES):]
_DUPS = DQ_DUPLICATE_KEYS_SQL[len(_QUALITY_FRAMES):]
DQ_REPORT_SQL = _QUALITY_FRAMES + f""", nulls AS ({_NULLS}), dups AS ({_DUPS})
SELECT table_name, 'null_count' AS metric, column_name, null_count AS value FROM nulls
UNION ALL SELECT table_name, 'duplicate_primary_keys', NULL, duplicate_keys FROM dups
UNION ALL SELECT 'customers', 'row_count', NULL, count(*) FROM customer_records
UNION ALL SELECT 'products', 'row_count', NULL, count(*) FROM product_records
UNION ALL SELECT 'orders', 'row_count', NULL, count(*) FROM decoded_orders
UNION ALL SELECT 'transactions', 'row_count', NULL, count(*) FROM decoded_transactions"""

TRANSACTION_ARRIVAL_LAG_SQL = f"""WITH tm AS (SELECT "timestamp" AS ts, {_OBJECT} AS j FROM transaction_messages),
d AS (SELECT ts, {_str('transaction_id')},
             CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) END AS quantity,
             CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
             {_date('transaction_date')}
      FROM tm)
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) - transaction_date AS INTEGER) AS lag_days,
       count(*) AS lines, sum(price * quantity) AS revenue
FROM d WHERE transaction_id IS NOT NULL GROUP BY 1"""

CSV_HEADER_CHECK_SQL = f"""WITH heads AS (
  SELECT 'customers' AS table_name, file_name, {_FIELDS.format('line')} AS h FROM customer_files WHERE line_no = 1
  UNION ALL
  SELECT 'products', file_name, {_FIELDS.format('line')} FROM product_files WHERE line_no = 1),
contract AS (SELECT table_name, list(column_name ORDER BY ordinal) AS cols FROM schema_contracts GROUP BY table_name)
SELECT table_name, file_name,
       array_to_string(list_filter(cols, lambda x: NOT coalesce(list_contains(h, x), false)), ',') AS missing,
       array_to_string(list_filter(h, lambda x: NOT list_contains(cols, x)), ',') AS unexpected,
       h = cols AS same_order,
       len(list_filter(cols, lambda x: NOT coalesce(list_contains(h, x), false))) = 0 AS passes
FROM heads JOIN contract USING (table_name)"""

_INT = "regexp_full_match(v, '[+-]?[0-9]+')"
BRONZE_SCHEMA_INFERENCE_SQL = f"""WITH lines AS (
  SELECT 'customers' AS t, file_name, line_no, line FROM customer_files
  UNION ALL SELECT 'products', file_name, line_no, line FROM product_files),
heads AS (SELECT t, file_name, {_FIELDS.format('line')} AS h FROM lines WHERE line_no = 1),
data AS (SELECT l.t, {_FIELDS.format('l.line')} AS f, hd.h FROM lines l JOIN heads hd USING (t, file_name)
         WHERE l.line_no > 1 AND l.line <> ''),
pairs AS (SELECT t, unnest(h) AS column_name, unnest(f) AS v FROM data),
agg AS (
  SELECT t, column_name, count(v) AS n,
         bool_and(v IS NULL OR ({_INT} AND TRY_CAST(v AS INTEGER) IS NOT NULL)) AS is_int,
         bool_and(v IS NULL OR ({_INT} AND TRY_CAST(v AS BIGINT) IS NOT NULL)) AS is_bigint,
         bool_and(v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+(\\.[0-9]+)?') AND TRY_CAST(v AS DOUBLE) IS NOT NULL))
           AS is_double,
         bool_and(v IS NULL OR (regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(v AS DATE) IS NOT NULL))
           AS is_date,
         bool_and(v IS NULL OR (regexp_full_match(v,
           '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?')
           AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL)) AS is_ts
  FROM pairs WHERE column_name IS NOT NULL GROUP BY 1, 2)
SELECT t AS table_name, column_name,
       CASE WHEN n = 0 THEN 'string' WHEN is_int THEN 'int' WHEN is_bigint THEN 'bigint'
            WHEN is_double THEN 'double' WHEN is_date THEN 'date' WHEN is_ts THEN 'timestamp'
            ELSE 'string' END AS data_type
FROM agg"""

# Decoded orders and transactions carry their contract types, so only the landing tables,
# typed by inference, can show problems.
SCHEMA_VALIDATE_SQL = f"""WITH inferred AS ({BRONZE_SCHEMA_INFERENCE_SQL})
SELECT c.table_name, c.column_name,
       CASE WHEN i.column_name IS NULL THEN 'missing' ELSE 'type' END AS problem,
       c.data_type AS expected, i.data_type AS actual
FROM schema_contracts c
LEFT JOIN inferred i ON i.table_name = c.table_name AND i.column_name = c.column_name
WHERE c.table_name IN ('customers', 'products') AND (i.column_name IS NULL OR i.data_type <> c.data_type)"""

TOPIC_LANDING_SQL = f"""WITH sm AS (SELECT {_OBJECT} AS j FROM stock_messages)
SELECT {_str('id')}, {_str('value')} FROM sm"""

_DATA_LINES = """(SELECT count(*) FROM {0} WHERE line_no > 1 AND line <> '')"""
BRONZE_LOAD_ALL_SQL = f"""SELECT 'customers' AS table_name, 'success' AS status, {_DATA_LINES.format('customer_files')} AS rows_added
UNION ALL SELECT 'products', 'success', {_DATA_LINES.format('product_files')}"""
REGISTER_LAYER_TABLES_SQL = f"""SELECT 'bronze' AS namespace, 'customers' AS table_name, {_DATA_LINES.format('customer_files')} AS row_count
UNION ALL SELECT 'bronze', 'products', {_DATA_LINES.format('product_files')}"""

_NEW_YEAR = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
ORDERS_SCHEMA_EVOLUTION_SQL = f"""WITH om AS (SELECT "timestamp" AS ts, {_OBJECT} AS j FROM order_messages),
d AS (SELECT ts, {_str('order_id')}, {_str('customer_id')}, {_str('product_id')}, {_date('order_date')},
             {_str('status')}, {_str('channel')} FROM om)
SELECT order_id, customer_id, product_id, order_date, status,
       CASE WHEN ts >= {_NEW_YEAR} THEN channel END AS channel
FROM d WHERE order_id IS NOT NULL"""

REVENUE_BY_DAY_INCREMENTAL_SQL = f"""WITH tm AS (SELECT "timestamp" AS ts, {_OBJECT} AS j FROM transaction_messages),
d AS (SELECT ts, {_str('transaction_id')},
             CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) END AS quantity,
             CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
             {_date('transaction_date')}
      FROM tm),
t AS (SELECT ts, transaction_date, price * quantity AS total_price FROM d WHERE transaction_id IS NOT NULL)
SELECT transaction_date, sum(total_price) AS daily_revenue FROM t
WHERE ts < {_NEW_YEAR} AND (transaction_date IS NULL OR transaction_date < DATE '2025-01-01') GROUP BY 1
UNION ALL
SELECT transaction_date, sum(total_price) FROM t WHERE transaction_date >= DATE '2025-01-01' GROUP BY 1"""

# The publish report: every planned mart written, with as many rows as its KPI returns.
_MARTS = ("total_revenue", "revenue_by_product", "revenue_by_category", "revenue_by_day", "revenue_by_customer",
          "revenue_per_order", "average_order_value", "total_customers", "repeat_customers",
          "first_order_per_customer", "total_orders", "orders_by_status", "orders_per_customer",
          "average_items_per_order", "total_quantity_sold", "best_selling_products", "total_transactions",
          "avg_transaction_price", "daily_transaction_volume", "total_products", "avg_product_price",
          "top_categories_by_sales", "product_price_distribution", "monthly_revenue_trend",
          "monthly_active_customers", "new_customers_per_month", "monthly_orders", "daily_revenue_growth",
          "daily_orders_and_customers")
GOLD_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, 'written' AS status, (SELECT count(*) FROM ({globals()[name.upper() + '_SQL']})) AS rows"
    for name in _MARTS)

_NEWEST = 'ORDER BY ts DESC, partition DESC, "offset" DESC'

CUSTOMER_CHANGES_AUDIT_SQL = _C + """, b AS (SELECT * FROM customer_records WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY file_name DESC, line_no DESC) = 1),
steps AS (SELECT *, lag(name) OVER w AS name_0, lag(email) OVER w AS email_0, lag(join_date) OVER w AS date_0,
                 row_number() OVER w AS step
          FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at NULLS FIRST)),
f AS (SELECT customer_id, landed_at, 'name' AS field, name_0 AS old_value, name AS new_value FROM steps WHERE step > 1
      UNION ALL SELECT customer_id, landed_at, 'email', email_0, email FROM steps WHERE step > 1
      UNION ALL SELECT customer_id, landed_at, 'join_date', CAST(date_0 AS VARCHAR), CAST(join_date AS VARCHAR)
      FROM steps WHERE step > 1)
SELECT customer_id, landed_at AS changed_at, field,
       CASE WHEN new_value IS NULL THEN 'blanked' WHEN old_value IS NULL THEN 'filled'
            WHEN lower(old_value) = lower(new_value) THEN 're-cased' ELSE 'changed' END AS change, old_value, new_value
FROM f WHERE old_value IS DISTINCT FROM new_value"""

CUSTOMER_COHORT_RETENTION_SQL = _O + """, m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
k AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS size FROM k GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS customers,
       count(*) / any_value(size) AS retention
FROM m JOIN k USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

NET_REVENUE_BY_MONTH_SQL = _TO + f""", s AS (SELECT order_id, upper(trim(status)) AS status FROM decoded_orders
  WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id {_NEWEST}) = 1),
l AS (SELECT order_id, transaction_date, coalesce(price * quantity, 0) AS revenue,
             row_number() OVER (PARTITION BY transaction_id {_NEWEST}) AS age
      FROM decoded_transactions WHERE transaction_id IS NOT NULL),
x AS (SELECT transaction_date, revenue, CASE WHEN age > 1 THEN 'resent' WHEN status IN ('CANCELLED', 'RETURNED')
             THEN lower(status) ELSE 'net' END AS part FROM l LEFT JOIN s USING (order_id))
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month, sum(revenue),
       coalesce(sum(revenue) FILTER (part = 'resent'), 0), coalesce(sum(revenue) FILTER (part = 'cancelled'), 0),
       coalesce(sum(revenue) FILTER (part = 'returned'), 0), coalesce(sum(revenue) FILTER (part = 'net'), 0)
FROM x GROUP BY 1, 2"""

ORDER_FULFILMENT_TIMES_SQL = _O + """, e AS (SELECT order_id, min(ts) FILTER (upper(trim(status)) = 'PLACED') AS placed,
         min(ts) FILTER (upper(trim(status)) = 'SHIPPED') AS shipped,
         min(ts) FILTER (upper(trim(status)) = 'DELIVERED') AS delivered
  FROM decoded_orders WHERE order_id IS NOT NULL GROUP BY 1),
h AS (SELECT placed, CASE WHEN shipped < placed THEN 0 ELSE (epoch_us(shipped) - epoch_us(placed)) // 3600000000 END AS ship,
             CASE WHEN delivered < placed THEN 0 ELSE (epoch_us(delivered) - epoch_us(placed)) // 3600000000 END AS deliver
      FROM e WHERE placed IS NOT NULL)
SELECT CAST(year(placed) AS INTEGER), CAST(month(placed) AS INTEGER), count(*), count(ship), count(deliver),
       quantile_disc(ship, 0.9), quantile_disc(deliver, 0.9) FROM h GROUP BY 1, 2"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _T + """, b AS (SELECT DISTINCT order_id, product_id FROM silver_t
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS together
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT p.product_id, CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY together DESC, companion_id) AS INTEGER) AS rank,
       companion_id, together, together * (SELECT count(DISTINCT order_id) FROM b) / (n1.n * n2.n) AS lift
FROM pairs p JOIN n n1 ON n1.product_id = p.product_id JOIN n n2 ON n2.product_id = companion_id
QUALIFY rank <= 5"""

STOCK_COVER_SQL = _T + f""", sm AS (SELECT partition, "offset", "timestamp" AS ts, {_OBJECT} AS j FROM stock_messages),
s AS (SELECT partition, "offset", ts, {_str('id')}, {_str('value')} FROM sm),
d AS (SELECT CAST(max(ts) AS DATE) AS today FROM s),
k AS (SELECT id AS product_id, ts AS counted_at, CAST(value AS BIGINT) AS counted FROM s
      WHERE id IS NOT NULL AND regexp_full_match(value, '[0-9]{{1,9}}')
      QUALIFY row_number() OVER (PARTITION BY id {_NEWEST}) = 1),
l AS (SELECT product_id, quantity, transaction_date FROM decoded_transactions WHERE transaction_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_id {_NEWEST}) = 1),
x AS (SELECT k.product_id, counted_at, counted,
             coalesce(sum(quantity) FILTER (transaction_date > CAST(counted_at AS DATE) AND transaction_date <= today), 0) AS since,
             coalesce(sum(quantity) FILTER (transaction_date > today - 28 AND transaction_date <= today), 0) AS month
      FROM k CROSS JOIN d LEFT JOIN l USING (product_id) GROUP BY 1, 2, 3)
SELECT product_id, counted_at, counted, CAST(since AS BIGINT), CAST(counted - since AS BIGINT), CAST(month AS BIGINT),
       CASE WHEN month > 0 THEN greatest(counted - since, 0) * 28 / month END FROM x"""

# Each product version with its start; a line takes the last one that started on or before its date.
STAR_SCHEMA_BUILD_SQL = _with(TRANSACTION_ROWS, ORDER_ROWS, CUSTOMER_ROWS) + "," + _PRODUCT_VERSIONS[len("WITH"):] + f""",
lines AS (SELECT * FROM decoded_transactions WHERE transaction_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY transaction_id {_NEWEST}) = 1),
placed AS (SELECT order_id, customer_id FROM decoded_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id {_NEWEST}) = 1),
offered AS (SELECT l.transaction_id, max_by({{'f': v.clock, 'c': v.category, 'p': v.price}}, v.clock) AS x
            FROM lines l JOIN v ON v.product_id = l.product_id AND CAST(v.clock AT TIME ZONE 'UTC' AS DATE) <= l.transaction_date GROUP BY 1)
SELECT l.transaction_id, l.order_id, (SELECT any_value(c.customer_id) FROM c WHERE c.customer_id = o.customer_id) AS customer_id,
       (SELECT any_value(v.product_id) FROM v WHERE v.product_id = l.product_id) AS product_id,
       x.f AS product_from, l.transaction_date, l.quantity, l.price, x.c AS category, x.p AS list_price
FROM lines l LEFT JOIN placed o ON o.order_id = l.order_id LEFT JOIN offered USING (transaction_id)"""

_CHANGED = """SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS run_month, '{0}' AS mart, count(*) AS new_rows,
       count(DISTINCT coalesce(CAST({1} AS VARCHAR), '')) AS dates_changed, min({1}) AS oldest_date FROM {2} WHERE {3} IS NOT NULL GROUP BY 1"""
DAILY_MARTS_CATCH_UP_SQL = _TO + " UNION ALL ".join([
    _CHANGED.format("revenue_by_day", "transaction_date", "decoded_transactions", "transaction_id"),
    _CHANGED.format("daily_transaction_volume", "transaction_date", "decoded_transactions", "transaction_id"),
    _CHANGED.format("daily_orders_and_customers", "order_date", "decoded_orders", "order_id")])

ACTIVE_CUSTOMERS_ROLLING_SQL = _O + " SELECT d.order_date, " + ", ".join(
    f"(SELECT count(DISTINCT customer_id) FROM o WHERE o.order_date <= d.order_date AND o.order_date > d.order_date - {days}) AS active_{days}d"
    for days in (1, 7, 28)) + " FROM (SELECT DISTINCT order_date FROM o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL) d"

_SAME = "to_json([transaction_id, order_id, product_id, CAST(quantity AS VARCHAR), CAST(price + 0.0 AS VARCHAR), CAST(transaction_date AS VARCHAR)])"
RESENT_TRANSACTIONS_LIVE_SQL = _T + f""", sent AS (SELECT transaction_id, {_SAME} AS content, count(*) AS n FROM silver_t GROUP BY 1, 2)
SELECT DISTINCT transaction_id, 'copy' AS kind FROM sent WHERE n > 1
UNION ALL SELECT transaction_id, 'conflict' FROM sent GROUP BY 1 HAVING count(*) > 1"""

# Every field of every stored order with a value other than JSON null.
ORDERS_LIVE_NEW_FIELDS_SQL = _O + """, stored AS (SELECT d.*, om.j FROM decoded_orders d JOIN om USING (partition, "offset") WHERE order_id IS NOT NULL),
fields AS (SELECT ts, j, unnest(json_keys(j)) AS field FROM stored),
listed AS (SELECT unnest(['order_id', 'customer_id', 'product_id', 'order_date', 'status']) AS field),
held AS (SELECT ts, unnest([{'f': 'order_id', 'v': order_id}, {'f': 'customer_id', 'v': customer_id}, {'f': 'product_id', 'v': product_id},
                            {'f': 'order_date', 'v': CAST(order_date AS VARCHAR)}, {'f': 'status', 'v': status}], recursive := true) FROM stored)
SELECT field, true AS in_contract, count(v) AS stored_values, min(ts) FILTER (v IS NOT NULL) AS first_seen
FROM listed LEFT JOIN held ON f = field GROUP BY 1
UNION ALL SELECT field, false, count(DISTINCT (ts, j)), min(ts) FROM fields
WHERE field NOT IN (SELECT field FROM listed) AND json_type(json_extract(j, '$."' || field || '"')) <> 'NULL' GROUP BY 1"""
