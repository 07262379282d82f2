"""DuckDB reference queries for the expected output of the streaming jobs once all exports are processed."""

from cartlake.functions.sql import parse_timestamp, total
from cartlake.plans.sql import VALID_CHANGES, WINNING_CHANGES

HOURLY_PAYMENTS = f"""
SELECT date_trunc('hour', paid_at) AS hour_start, lower(trim(payment_type, ' ')) AS payment_type,
       count(*) AS n_payments, {total("payment_value")} AS paid_value
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM order_payments WHERE paid_at IS NOT NULL) GROUP BY 1, 2
"""

ORDER_PAYMENT_MATCH = f"""
WITH placed AS (
    SELECT DISTINCT order_id, {parse_timestamp("order_purchase_timestamp")} AS order_date
    FROM shop_orders WHERE order_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT placed.order_id, order_date, min(paid_at) AS first_paid_at, if(count(paid_at) > 0, 'paid', 'unpaid') AS status
FROM placed LEFT JOIN (FROM order_payments WHERE isfinite(payment_value) AND payment_value > 0) paid
    ON paid.order_id = placed.order_id AND paid_at BETWEEN order_date AND order_date + INTERVAL 72 HOURS
GROUP BY 1, 2
"""

ORDER_STATE = f"""
SELECT order_id, change_id, customer_id, order_status, changed_at FROM {WINNING_CHANGES} WHERE change_type = 'upsert'
"""

STALLED_ORDERS = f"""
SELECT change_id, order_id, order_status, changed_at + INTERVAL 120 HOURS AS deadline,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS resumed_at
FROM {VALID_CHANGES}
QUALIFY change_type = 'upsert' AND order_status IN ('created', 'approved', 'shipped')
    AND deadline < max(changed_at) OVER () AND (resumed_at IS NULL OR resumed_at > deadline)
"""

CUSTOMER_SESSIONS = f"""
WITH purchases AS (
    SELECT DISTINCT order_id, customer_id, {parse_timestamp("order_purchase_timestamp")} AS order_date
    FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
), marked AS (
    SELECT *, order_date > lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) + INTERVAL 30 MINUTES
        AS opens
    FROM purchases
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY order_date) AS session_number FROM marked
)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end, count(*) AS n_orders
FROM numbered GROUP BY customer_id, session_number
"""
