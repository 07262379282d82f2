"""Reference DuckDB SQL for the data quality jobs, written against views named after the exports."""

from cartlake.functions.sql import to_cents, truncate_to_month, parse_timestamp, total
from cartlake.plans.sql import SILVER_INCREMENTAL_MERGE, facts
from cartlake.sources.catalog import SOURCES
from cartlake.sources.exports import SCHEMAS

EXPLORE_RAW_MERGE = """
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, i.product_id, i.price, p.product_category_name,
       c.customer_city, c.customer_state, paid.payment_value
FROM shop_orders o
JOIN order_items i ON i.order_id IS NOT DISTINCT FROM o.order_id
JOIN products p ON p.product_id IS NOT DISTINCT FROM i.product_id
JOIN customers c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
JOIN order_payments paid ON paid.order_id IS NOT DISTINCT FROM o.order_id
"""

EXPLORE_TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows,
               (SELECT count(*)::INT FROM (DESCRIBE SELECT * FROM {relation})) AS n_cols
        FROM {relation}"""
    for name, relation in [
        *((s.export, s.export) for s in SOURCES),
        ("merged", f"({EXPLORE_RAW_MERGE})"),
    ]
)


def _column_profile_sql(
    table: str, number: int, field: str, declared: tuple[str, ...]
) -> str:
    name, data_type = field.removesuffix("_ntz").split()
    is_missing = (
        f"({name} IS NULL OR isnan({name}))"
        if data_type == "double"
        else f"({name} IS NULL)"
    )
    return f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, {number} AS column_number, '{data_type}' AS data_type,
               {name in declared} AS declared, count(*) AS n_rows, count(*) FILTER ({is_missing}) AS n_missing,
               count(DISTINCT {name}) FILTER (NOT {is_missing}) AS n_distinct
        FROM {table}"""


EXPLORE_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(source.export, position, field, source.columns)
    for source in SOURCES
    for position, field in enumerate(SCHEMAS[source.export].split(", "), start=1)
)

PREVIEW_ORDERS = """
SELECT order_id, customer_id, order_purchase_timestamp FROM shop_orders ORDER BY ALL NULLS LAST LIMIT 5
"""

PREVIEW_RAW_MERGE = f"{EXPLORE_RAW_MERGE} ORDER BY ALL NULLS LAST LIMIT 5"

DUPLICATE_KEY_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_id, {sequence_col or "NULL::INT"} AS key_number,
               count(*) AS n_rows, count(DISTINCT whole_row) AS n_versions
        FROM {table} whole_row WHERE {key} IS NOT NULL AND {sequence_col or key} IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1"""
    for table, key, sequence_col in [
        ("shop_orders", "order_id", None),
        ("products", "product_id", None),
        ("customers", "customer_id", None),
        ("order_items", "order_id", "item_number"),
        ("order_payments", "order_id", "payment_number"),
    ]
)

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{from_table}' AS from_table, '{to_table}' AS to_table, count(*) AS n_rows,
               count(*) - count(f.{key}) AS null_keys,
               count(f.{key}) FILTER (t.{key} IS NULL) AS orphan_rows,
               count(DISTINCT f.{key}) FILTER (t.{key} IS NULL) AS orphan_keys
        FROM {from_table} f LEFT JOIN (SELECT DISTINCT {key} FROM {to_table}) t ON t.{key} = f.{key}"""
    for left, right, key in [
        ("shop_orders", "order_items", "order_id"),
        ("shop_orders", "order_payments", "order_id"),
        ("shop_orders", "customers", "customer_id"),
        ("order_items", "products", "product_id"),
    ]
    for from_table, to_table in [(left, right), (right, left)]
)

SILVER_DROPPED_ITEMS = """
SELECT order_id, item_number, product_id, price, CASE
    WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'no_order'
    WHEN NOT EXISTS (FROM products p WHERE p.product_id = i.product_id) THEN 'no_product'
    WHEN NOT EXISTS (FROM shop_orders o JOIN customers USING (customer_id) WHERE o.order_id = i.order_id)
        THEN 'no_customer'
    WHEN NOT EXISTS (FROM order_payments paid WHERE paid.order_id = i.order_id) THEN 'no_payment'
END AS reason
FROM order_items i WHERE reason IS NOT NULL
"""

_SILVER_JOINS = {
    "order_items": "(SELECT *, row_number() OVER () AS item FROM order_items)",
    "shop_orders": "JOIN shop_orders USING (order_id)",
    "products": "JOIN products USING (product_id)",
    "customers": "JOIN customers USING (customer_id)",
    "order_payments": "SEMI JOIN order_payments USING (order_id)",
}

SILVER_JOIN_FUNNEL = " UNION ALL ".join(
    f"""SELECT {step} AS step_number, '{table}' AS table_name, count(*) AS n_rows,
               (SELECT count(*) FROM order_items) - count(DISTINCT item) AS lost_items,
               count(*) - count(DISTINCT item) AS extra_rows
        FROM {" ".join(list(_SILVER_JOINS.values())[: step + 1])}"""
    for step, table in enumerate(_SILVER_JOINS)
)

REVENUE_MISSING_AS_NAN = f"""
WITH paid AS (
    SELECT order_id, bool_or(payment_value IS NULL OR isnan(payment_value)) AS affected,
           sum(payment_value) FILTER (NOT isnan(payment_value)) AS present
    FROM order_payments GROUP BY 1
)
SELECT customer_state, count(*) AS fact_rows, count(*) FILTER (affected) AS affected_rows,
       sum(present) AS revenue_skipping, if(bool_or(affected), 'NaN'::DOUBLE, sum(present)) AS revenue_nan
FROM {facts()} JOIN paid USING (order_id) GROUP BY 1
"""

REVENUE_FANOUT_AUDIT = f"""
WITH numbered AS (
    SELECT *, if(row_number() OVER (PARTITION BY customer_state, order_id) = 1, payment_value, NULL) AS once
    FROM {facts()}
)
SELECT customer_state, count(*) AS fact_rows, count(DISTINCT order_id) AS n_orders,
       {total("payment_value")} AS repeated_revenue, {total("once")} AS order_revenue,
       CASE WHEN abs(order_revenue) > 0.005 THEN repeated_revenue / order_revenue END AS inflation
FROM numbered GROUP BY 1
"""

PAYMENT_RECONCILIATION = f"""
WITH due AS (
    SELECT order_id, sum({to_cents("price")} + {to_cents("freight_value")})::BIGINT AS due_cents FROM order_items GROUP BY 1
), paid AS (
    SELECT order_id, sum({to_cents("payment_value")})::BIGINT AS paid_cents FROM order_payments GROUP BY 1
)
SELECT order_id, due_cents, paid_cents, CASE
    WHEN due_cents IS NULL THEN 'no_items'
    WHEN paid_cents IS NULL THEN 'no_payment'
    WHEN paid_cents > due_cents + 1 THEN 'overpaid'
    WHEN paid_cents < due_cents - 1 THEN 'underpaid'
END AS status
FROM due FULL JOIN paid USING (order_id) WHERE order_id IS NOT NULL AND status IS NOT NULL
"""

ORDER_TIMELINE_VIOLATIONS = f"""
WITH timed AS (
    SELECT order_id, coalesce(lower(trim(order_status, ' ')) = 'delivered', false) AS says_delivered,
           {parse_timestamp("order_purchase_timestamp")} AS purchased, {parse_timestamp("shipped_at")} AS shipped,
           {parse_timestamp("delivered_at")} AS delivered
    FROM shop_orders WHERE order_id IS NOT NULL
), violations AS (
    SELECT order_id, 'no_purchase_time' AS violation FROM timed WHERE purchased IS NULL
    UNION ALL SELECT order_id, 'shipped_before_purchase' FROM timed WHERE shipped < purchased
    UNION ALL SELECT order_id, 'delivered_before_shipped' FROM timed WHERE delivered < shipped
    UNION ALL SELECT order_id, 'delivered_without_time' FROM timed WHERE says_delivered AND delivered IS NULL
    UNION ALL SELECT order_id, 'time_without_delivered' FROM timed WHERE NOT says_delivered AND delivered IS NOT NULL
)
SELECT order_id, violation, count(*) AS n_rows FROM violations GROUP BY ALL
"""

PRICE_OUTLIERS = """
WITH priced AS (
    SELECT * FROM order_items WHERE product_id IS NOT NULL AND isfinite(price)
), medians AS (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM priced WHERE price > 0 GROUP BY 1 HAVING count(*) >= 5
)
SELECT order_id, item_number, product_id, price, median_price, if(price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id) WHERE price > 5 * median_price OR 5 * price < median_price
"""

CITY_NAME_STANDARDIZATION = r"""
WITH spellings AS (
    SELECT customer_state, customer_city, count(*) AS n_rows,
           trim(regexp_replace(lower(strip_accents(customer_city)), '[[:space:]]+', ' ', 'g'), ' ') AS city_key
    FROM customers GROUP BY 1, 2
)
SELECT customer_state, customer_city, city_key,
       first(customer_city) OVER (PARTITION BY customer_state, city_key ORDER BY n_rows DESC, customer_city)
           AS standard_city,
       n_rows
FROM spellings WHERE city_key <> ''
"""

CITY_MISSPELLINGS = f"""
WITH cities AS (
    SELECT customer_state, city_key, sum(n_rows)::BIGINT AS n_rows FROM ({CITY_NAME_STANDARDIZATION}) GROUP BY 1, 2
)
SELECT rare.*, common.city_key AS likely_key, common.n_rows AS likely_rows
FROM cities rare JOIN cities common ON common.customer_state IS NOT DISTINCT FROM rare.customer_state
WHERE common.n_rows >= 5 * rare.n_rows AND levenshtein(common.city_key, rare.city_key) = 1
QUALIFY row_number() OVER (PARTITION BY rare.customer_state, rare.city_key ORDER BY likely_rows DESC, likely_key) = 1
"""

PAYMENT_ARRIVAL_LAGS = f"""
WITH firsts AS (
    SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_loaded FROM order_payments
    WHERE paid_at IS NOT NULL AND loaded_at IS NOT NULL GROUP BY ALL
), lags AS (
    SELECT {truncate_to_month("paid_at")} AS paid_month, (first_loaded::DATE - paid_at::DATE)::INT AS lag_days,
           count(*) AS n_payments, {total("payment_value")} AS paid_value
    FROM firsts GROUP BY 1, 2
)
SELECT *, sum(n_payments) OVER (PARTITION BY paid_month ORDER BY lag_days)
          / sum(n_payments) OVER (PARTITION BY paid_month) AS arrived_share
FROM lags
"""

ORDER_VOLUME_ALERTS = f"""
WITH dated AS (
    SELECT ({parse_timestamp("order_purchase_timestamp")})::DATE AS order_day, 1 AS one FROM shop_orders
), calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day FROM dated
), daily AS (
    SELECT order_day, count(one) AS n_rows FROM calendar LEFT JOIN dated USING (order_day) GROUP BY 1
), compared AS (
    SELECT d.order_day, d.n_rows, median(earlier.n_rows) AS usual_rows
    FROM daily d JOIN daily earlier ON d.order_day - earlier.order_day IN (7, 14, 21, 28)
    GROUP BY 1, 2 HAVING count(*) = 4
)
SELECT *, if(n_rows > usual_rows, 'spike', 'drop') AS alert FROM compared
WHERE (n_rows > 1.5 * usual_rows OR usual_rows > 1.5 * n_rows) AND abs(n_rows - usual_rows) > 3 * sqrt(usual_rows + 1)
"""

SILVER_CHANGE_PREVIEW = f"""
WITH earlier AS (SELECT * REPLACE (round(payment_value, 6) AS payment_value) FROM {facts()}),
later AS (SELECT * REPLACE (round(payment_value, 6) AS payment_value) FROM ({SILVER_INCREMENTAL_MERGE})),
differing AS (
    SELECT DISTINCT order_id, (SELECT count(*) FROM earlier WHERE order_id = d.order_id) AS rows_before,
           (SELECT count(*) FROM later WHERE order_id = d.order_id) AS rows_after
    FROM ((FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier)) d
)
SELECT order_id, CASE WHEN rows_before = 0 THEN 'entered' WHEN rows_after = 0 THEN 'left' ELSE 'changed' END AS change,
       rows_before, rows_after
FROM differing
"""
