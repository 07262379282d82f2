"""Reference DuckDB SQL for the output of the layer jobs, over views named after the source exports."""

from cartlake.functions.sql import finite_or_null, parse_timestamp, total


def facts(orders: str = "shop_orders", payments: str = "order_payments") -> str:
    return f"""(
        SELECT o.order_id, o.customer_id, i.product_id, i.price, p.product_category_name, c.customer_city,
               c.customer_state, paid.payment_value, {parse_timestamp("o.order_purchase_timestamp")} AS order_date
        FROM {orders} o
        JOIN order_items i ON i.order_id = o.order_id
        JOIN products p ON p.product_id = i.product_id
        JOIN customers c ON c.customer_id = o.customer_id
        JOIN (SELECT order_id, sum(payment_value) AS payment_value FROM {payments} GROUP BY 1) paid
            ON paid.order_id = o.order_id
    )"""


def _payments_before_sql(cutoff: str) -> str:
    return f"(SELECT * FROM order_payments WHERE loaded_at IS NULL OR loaded_at < TIMESTAMP '{cutoff}')"


UNIQUE_ORDERS = f"""(
    SELECT order_id, min(customer_id) AS customer_id, min(order_status) AS order_status,
           min({parse_timestamp("order_purchase_timestamp")}) AS order_date, min({parse_timestamp("shipped_at")}) AS shipped_at,
           min({parse_timestamp("delivered_at")}) AS delivered_at, min({parse_timestamp("promised_date")}) AS promised_date
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1
)"""

UNIQUE_CUSTOMERS = """(
    SELECT customer_id, min(customer_zip_prefix) AS zip_prefix, min(customer_state) AS customer_state
    FROM customers WHERE customer_id IS NOT NULL GROUP BY 1
)"""

UNIQUE_SELLERS = """(
    SELECT seller_id, min(seller_zip_prefix) AS zip_prefix, min(seller_state) AS seller_state
    FROM sellers WHERE seller_id IS NOT NULL GROUP BY 1
)"""

VALID_CHANGES = """(
    SELECT DISTINCT * FROM order_changes
    WHERE order_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
)"""

WINNING_CHANGES = f"""(
    SELECT * FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

LAND_RAW_FILES = r"""
SELECT 'bronze/' || file_name AS object_name, regexp_extract(file_name, '([^/]*)\.csv$', 1) AS table_name,
       upload_id, strlen(content) AS n_bytes, sha256(content) AS sha256
FROM csv_uploads
WHERE regexp_matches(file_name, '(^|/)(orders|order_items|products|customers|payments)\.csv$')
QUALIFY upload_id = max(upload_id) OVER (PARTITION BY file_name)
"""

BRONZE_DOCUMENT_SCAN = """
SELECT 'orders' AS table_name, order_id, customer_id, order_purchase_timestamp FROM shop_orders
UNION ALL BY NAME SELECT 'order_items' AS table_name, order_id, product_id, price FROM order_items
UNION ALL BY NAME SELECT 'products' AS table_name, product_id, product_category_name FROM products
UNION ALL BY NAME SELECT 'customers' AS table_name, customer_id, customer_city, customer_state FROM customers
UNION ALL BY NAME SELECT 'payments' AS table_name, order_id, payment_value FROM order_payments
"""

PAYMENTS_PER_ORDER = """
SELECT order_id, sum(payment_value) AS payment_value, count(*) AS n_payments FROM order_payments GROUP BY 1
"""

ORDER_TIMESTAMP_PARSE = f"""
SELECT order_id, order_purchase_timestamp, {parse_timestamp("order_purchase_timestamp")} AS order_date FROM shop_orders
"""

SILVER_FACT_ORDERS = f"SELECT * FROM {facts()}"

SILVER_ORDER_SUMMARY = f"""
WITH bought AS (
    SELECT order_id, count(*) AS n_items, count(DISTINCT product_id) AS n_products,
           {total("price")} AS item_value, {total("freight_value")} AS freight_value
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1
), paid AS (
    SELECT order_id, count(*) AS n_payments, {total("payment_value")} AS paid_value
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM order_payments) GROUP BY 1
)
SELECT order_id, customer_id, order_date, customer_state, coalesce(n_items, 0) AS n_items,
       coalesce(n_products, 0) AS n_products, coalesce(item_value, 0) AS item_value,
       coalesce(freight_value, 0) AS freight_value, coalesce(n_payments, 0) AS n_payments,
       coalesce(paid_value, 0) AS paid_value
FROM {UNIQUE_ORDERS}
LEFT JOIN {UNIQUE_CUSTOMERS} USING (customer_id)
LEFT JOIN bought USING (order_id)
LEFT JOIN paid USING (order_id)
"""

GOLD_REVENUE_BY_STATE = f"SELECT customer_state, sum(payment_value) AS total_revenue FROM {facts()} GROUP BY 1"

GOLD_READ_BACK = f"{GOLD_REVENUE_BY_STATE} ORDER BY total_revenue DESC NULLS LAST, customer_state NULLS LAST LIMIT 5"

ORDERS_UPSERT = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp
FROM shop_orders ANTI JOIN {WINNING_CHANGES} USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_status, order_purchase_timestamp
FROM {WINNING_CHANGES} WHERE change_type = 'upsert'
"""

ORDER_STATUS_HISTORY = f"""
WITH instants AS (
    SELECT * FROM {VALID_CHANGES} QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id, changed_at)
), turns AS (
    SELECT * FROM instants
    WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at)
    QUALIFY change_type = 'delete' OR lag(change_type) OVER timeline IS DISTINCT FROM 'upsert'
        OR lag(order_status) OVER timeline IS DISTINCT FROM order_status
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS valid_to FROM turns
)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY changed_at)::INT AS version, order_status,
       changed_at AS valid_from, valid_to
FROM periods WHERE change_type = 'upsert'
"""

SILVER_INCREMENTAL_MERGE = f"SELECT * FROM {facts(orders=f'({ORDERS_UPSERT})')}"

GOLD_LATE_PAYMENT_MERGE = f"""
WITH early AS (
    SELECT customer_state, sum(payment_value) AS revenue_before
    FROM {facts(payments=_payments_before_sql("2024-12-01"))} GROUP BY 1
)
SELECT gold.customer_state, revenue_before, total_revenue
FROM ({GOLD_REVENUE_BY_STATE}) gold LEFT JOIN early ON early.customer_state IS NOT DISTINCT FROM gold.customer_state
"""

SILVER_MONTH_BACKFILL = f"""
WITH builds AS (
    SELECT *, coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month
    FROM (
        SELECT *, false AS rebuilt FROM {facts(payments=_payments_before_sql("2024-11-05"))}
        UNION ALL SELECT *, true FROM {facts()}
    )
)
SELECT order_month, count(*) AS fact_rows, count(DISTINCT order_id) AS n_orders,
       {total("payment_value")} AS payment_total
FROM builds WHERE rebuilt = (order_month IN ('2024-11', '2024-12')) GROUP BY 1
"""

_LEFT_AFTER_ERASURE = f"""
WITH expired AS (
    SELECT customer_id FROM main.shop_orders GROUP BY 1 HAVING max({parse_timestamp("order_purchase_timestamp")}) < '2024-01-01'
), shop_orders AS (FROM main.shop_orders ANTI JOIN expired USING (customer_id)),
customers AS (FROM main.customers ANTI JOIN expired USING (customer_id)),
gone AS (SELECT order_id FROM main.shop_orders EXCEPT SELECT order_id FROM shop_orders),
order_items AS (FROM main.order_items ANTI JOIN gone USING (order_id)),
order_payments AS (FROM main.order_payments ANTI JOIN gone USING (order_id)),
order_reviews AS (FROM main.order_reviews ANTI JOIN gone USING (order_id))
"""

_INVENTORY = " UNION ALL ".join(
    f"SELECT '{table_name}' AS table_name, count(*) AS n_rows, sum({finite_or_null(amount_expr)}) AS amount FROM {relation}"
    for table_name, relation, amount_expr in [
        *(
            (name, name, "NULL::DOUBLE")
            for name in ("shop_orders", "products", "customers", "order_reviews")
        ),
        ("order_items", "order_items", "price"),
        ("order_payments", "order_payments", "payment_value"),
        ("fact_orders", facts(), "payment_value"),
        ("revenue_by_state", f"({GOLD_REVENUE_BY_STATE})", "total_revenue"),
    ]
)

INACTIVE_CUSTOMER_ERASURE = f"""
SELECT table_name, whole.n_rows AS rows_before, rest.n_rows AS rows_after, rest.amount AS amount_after
FROM ({_INVENTORY}) whole JOIN ({_LEFT_AFTER_ERASURE} {_INVENTORY}) rest USING (table_name)
"""

# Sales facts joined to their dimensions. Surrogate keys are omitted because their values are arbitrary.
SALES_WITH_MEMBERS = f"""
SELECT i.order_id, item_number, price, order_date::DATE AS order_day, c.customer_id, customer_state,
       p.product_id, product_category_name, s.seller_id, seller_state
FROM order_items i
LEFT JOIN {UNIQUE_ORDERS} o ON o.order_id = i.order_id
LEFT JOIN {UNIQUE_CUSTOMERS} c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT product_id, min(product_category_name) AS product_category_name FROM products GROUP BY 1) p
    ON p.product_id = i.product_id
LEFT JOIN {UNIQUE_SELLERS} s ON s.seller_id = i.seller_id
"""
