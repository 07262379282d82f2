"""Reference implementations of the reports in DuckDB SQL, over views named after the source exports.

These queries use naive approaches, such as all-pairs comparisons, and are only intended for small test tables.
"""

from cartlake.functions.sql import (
    to_cents,
    days_between,
    finite_or_null,
    haversine_km,
    truncate_to_month,
    parse_timestamp,
    total,
)
from cartlake.plans.sql import (
    ORDER_STATUS_HISTORY,
    UNIQUE_CUSTOMERS,
    UNIQUE_ORDERS,
    UNIQUE_SELLERS,
    facts,
)

PAYMENT_ALLOCATION = f"""
WITH priced AS (
    SELECT *, if(isfinite(price) AND price > 0, price, 0) AS by_price FROM {facts()}
), weighed AS (
    SELECT *, if(max(by_price) OVER (PARTITION BY order_id) = 0, 1, by_price) AS weight FROM priced
)
SELECT order_id, product_id, count(*) AS units, sum(weight) / sum(sum(weight)) OVER (PARTITION BY order_id) AS share,
       share * max({finite_or_null("payment_value")}) AS allocated_payment
FROM weighed GROUP BY 1, 2
"""

REVENUE_BY_CATEGORY = f"""
SELECT product_category_name,
       (SELECT min(product_category_name_english) FROM category_translation t
        WHERE t.product_category_name = f.product_category_name) AS category_english,
       count(*) AS units, count(DISTINCT order_id) AS n_orders, {total("price")} AS item_revenue,
       item_revenue / nullif(sum(item_revenue) OVER (), 0) AS revenue_share
FROM {facts()} f GROUP BY 1
"""

REVENUE_GEO_ROLLUP = f"""
WITH leveled AS (
    SELECT geo_level, if(geo_level = 'total', NULL, customer_state) AS customer_state,
           if(geo_level = 'city', customer_city, NULL) AS customer_city, order_id, customer_id, payment_value
    FROM (SELECT *, unnest(['city', 'state', 'total']) AS geo_level FROM {facts()})
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY geo_level, customer_state, customer_city, order_id) AS nth FROM leveled
)
SELECT geo_level, customer_state, customer_city, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_id) AS n_customers, {total("if(nth = 1, payment_value, NULL)")} AS revenue
FROM numbered GROUP BY ALL
"""

MONTHLY_STATE_GROWTH = f"""
WITH dated AS (
    SELECT customer_state, {truncate_to_month("order_date")} AS order_month, order_id, max(payment_value) AS paid
    FROM {facts()} WHERE order_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT customer_state,
           unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM dated GROUP BY 1
), months AS (
    SELECT c.customer_state, c.order_month, count(order_id) AS n_orders, {total("paid")} AS revenue
    FROM calendar c
    LEFT JOIN dated d ON d.customer_state IS NOT DISTINCT FROM c.customer_state AND d.order_month = c.order_month
    GROUP BY 1, 2
)
SELECT *,
       revenue / lag(CASE WHEN abs(revenue) > 0.005 THEN revenue END) OVER timeline AS month_ratio,
       revenue / lag(CASE WHEN abs(revenue) > 0.005 THEN revenue END, 12) OVER timeline AS year_ratio,
       sum(revenue) OVER timeline AS running_revenue
FROM months WINDOW timeline AS (PARTITION BY customer_state ORDER BY order_month)
"""

DAILY_REVENUE_TRAILING = f"""
WITH daily AS (
    SELECT product_category_name, order_date::DATE AS order_day, count(*) AS units, {total("price")} AS item_revenue
    FROM {facts()} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *,
       sum(item_revenue) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(item_revenue) OVER (timeline RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d
FROM daily WINDOW timeline AS (PARTITION BY product_category_name ORDER BY order_day)
"""

PAYMENT_TYPE_MIX = f"""
SELECT {truncate_to_month("paid_at")} AS paid_month, count(*) AS n_payments,
       {total("if(kind = 'card', payment_value, 0)")} AS card_value,
       {total("if(kind = 'bank_slip', payment_value, 0)")} AS bank_slip_value,
       {total("if(kind = 'transfer', payment_value, 0)")} AS transfer_value,
       {total("if(kind = 'voucher', payment_value, 0)")} AS voucher_value,
       {total("if(kind IN ('card', 'bank_slip', 'transfer', 'voucher'), 0, payment_value)")} AS other_value,
       avg(installments) FILTER (kind = 'card' AND installments >= 1) AS mean_installments
FROM (SELECT *, lower(trim(payment_type, ' ')) AS kind FROM order_payments) GROUP BY 1
"""

ORDER_VALUE_PERCENTILES = f"""
SELECT customer_state, count(*) AS n_orders, avg(paid) AS mean_value, quantile_cont(paid, 0.25) AS p25,
       quantile_cont(paid, 0.5) AS p50, quantile_cont(paid, 0.75) AS p75, quantile_cont(paid, 0.99) AS p99
FROM (SELECT customer_state, order_id, max(payment_value) AS paid FROM {facts()} GROUP BY ALL)
WHERE isfinite(paid) GROUP BY 1
"""

TOP_PRODUCTS_BY_STATE = f"""
SELECT customer_state,
       row_number() OVER (PARTITION BY customer_state ORDER BY count(*) DESC, product_id)::INT AS sales_rank,
       product_id, count(*) AS units, {total("price")} AS item_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_state) AS unit_share
FROM {facts()} GROUP BY customer_state, product_id QUALIFY sales_rank <= 10
"""

PRODUCT_ABC_CLASSES = f"""
WITH revenues AS (
    SELECT product_id, sum({to_cents("price")})::BIGINT AS revenue_cents
    FROM order_items WHERE product_id IS NOT NULL GROUP BY 1 HAVING revenue_cents > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(revenue_cents) OVER ranking - revenue_cents AS earlier,
           sum(revenue_cents) OVER () AS overall
    FROM revenues WINDOW ranking AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, revenue_rank, (earlier + revenue_cents) / overall AS cumulative_share,
       CASE WHEN 100 * earlier < 80 * overall THEN 'A' WHEN 100 * earlier < 95 * overall THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
"""

CATEGORY_PRICE_INDEX = f"""
WITH means AS (
    SELECT product_category_name, product_id, {truncate_to_month("order_date")} AS order_month, avg(price) AS price
    FROM {facts()} WHERE order_date IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL
), ratios AS (
    SELECT m.product_category_name, m.order_month, count(*) AS n_products, geomean(m.price / b.price) AS price_ratio
    FROM means m JOIN means b
        ON b.product_category_name IS NOT DISTINCT FROM m.product_category_name AND b.product_id = m.product_id
        AND b.order_month + INTERVAL 1 MONTH = m.order_month
    GROUP BY 1, 2
)
SELECT *, 100 * product(price_ratio) OVER (PARTITION BY product_category_name ORDER BY order_month) AS price_index
FROM ratios
"""

_LINKS = """
members AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), links AS (
    SELECT a.product_id AS a, b.product_id AS b, count(*) AS n_both
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2
)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_LINKS}, popularity AS (SELECT product_id, count(*) AS n FROM members GROUP BY 1)
SELECT a AS product_a, b AS product_b, n_both, of_a.n AS n_a, of_b.n AS n_b, n_both / n_a AS confidence_ab,
       n_both / n_b AS confidence_ba, n_both * (SELECT count(DISTINCT order_id) FROM members) / (n_a * n_b) AS lift
FROM links JOIN popularity of_a ON of_a.product_id = a JOIN popularity of_b ON of_b.product_id = b
WHERE a < b
"""

# Find connected components by propagating labels along `links` from each of `nodes` with no smaller neighbor.
_COMPONENTS = """
reached (node, origin) AS (
    SELECT node, node FROM nodes WHERE NOT EXISTS (FROM links WHERE a = node AND b < a)
    UNION SELECT b, origin FROM reached JOIN links ON a = node WHERE b > origin
), components AS (
    SELECT node, min(origin) AS component FROM reached GROUP BY 1
)"""

COPURCHASE_GROUPS = f"""
WITH RECURSIVE {_LINKS}, nodes AS (SELECT DISTINCT product_id AS node FROM members), {_COMPONENTS}
SELECT node AS product_id, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size,
       (SELECT count(*) FROM links WHERE a = node) AS n_links
FROM components
"""

FREQUENT_CATEGORY_SETS = """
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category
    FROM order_items
    JOIN (SELECT product_id, min(product_category_name) AS category FROM products GROUP BY 1) USING (product_id)
    WHERE order_id IS NOT NULL AND category IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT order_id) AS n FROM members
), held (order_id, names) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM members
    UNION ALL
    SELECT order_id, list_append(names, category) FROM held JOIN members USING (order_id)
    WHERE len(names) = 0 OR category > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, category) >= (SELECT greatest(5, n * 0.002) FROM baskets)
)
SELECT array_to_string(names, '|') AS categories, len(names)::INT AS set_size, count(*) AS n_orders,
       count(*) / (SELECT n FROM baskets) AS support
FROM held WHERE len(names) > 0 GROUP BY names
"""

CUSTOMER_RFM_SCORES = f"""
WITH dated AS (
    SELECT customer_id, order_id, max(order_date)::DATE AS day, max(payment_value) AS paid
    FROM {facts()} WHERE order_date IS NOT NULL GROUP BY ALL
), profiles AS (
    SELECT customer_id, (max(max(day)) OVER () - max(day))::INT AS recency_days, count(*) AS frequency,
           sum({to_cents("paid")})::BIGINT AS monetary_cents
    FROM dated GROUP BY 1
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM profiles
"""

COHORT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT customer_id, {truncate_to_month(parse_timestamp("order_purchase_timestamp"))} AS active_month
    FROM shop_orders WHERE customer_id IS NOT NULL AND active_month IS NOT NULL
), members AS (
    SELECT customer_id, min(active_month) AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM active GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (customer_id) GROUP BY cohort_month, months_since, cohort_size
"""

REPEAT_PURCHASE_GAPS = f"""
SELECT order_id, customer_id, order_date, row_number() OVER history AS order_number,
       lag(order_id) OVER history AS previous_order_id,
       {days_between("lag(order_date) OVER history", "order_date")} AS gap_days
FROM {UNIQUE_ORDERS} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

REVIEW_SCORE_BY_DELAY = f"""
WITH scores AS (
    SELECT order_id, first(review_score ORDER BY {parse_timestamp("reviewed_at")} DESC NULLS LAST, review_score) AS score
    FROM order_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY 1
)
SELECT least(greatest(delivered_at::DATE - promised_date::DATE, -14), 14)::INT AS delay_days, count(*) AS n_orders,
       avg(score) AS mean_score, count(*) FILTER (score <= 2) / count(*) AS negative_share
FROM {UNIQUE_ORDERS} JOIN scores USING (order_id)
WHERE delivered_at IS NOT NULL AND promised_date IS NOT NULL GROUP BY 1
"""

REVIEW_TERMS = r"""
WITH worded AS (
    SELECT review_score <= 2 AS negative,
           list_distinct(regexp_extract_all(lower(nfc_normalize(review_text)), '\p{L}+')) AS terms
    FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score IN (1, 2, 4, 5) AND len(terms) > 0
)
SELECT term, count(*) FILTER (negative) AS n_negative, count(*) FILTER (NOT negative) AS n_positive,
       ((n_negative + 1) / (SELECT count(*) + 2 FROM worded WHERE negative))
           / ((n_positive + 1) / (SELECT count(*) + 2 FROM worded WHERE NOT negative)) AS negative_ratio
FROM (SELECT negative, unnest(terms) AS term FROM worded) GROUP BY 1 HAVING count(*) >= 5
"""

SELLER_SCORECARD = f"""
WITH sales AS (
    SELECT seller_id, count(*) AS units, {total("price")} AS item_revenue, count(DISTINCT order_id) AS n_orders,
           avg((shipped_at > {parse_timestamp("ship_by")})::INT) AS late_share
    FROM order_items LEFT JOIN {UNIQUE_ORDERS} USING (order_id) WHERE seller_id IS NOT NULL GROUP BY 1
), scores AS (
    SELECT order_id, avg(review_score) AS score
    FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score BETWEEN 1 AND 5 GROUP BY 1
), ratings AS (
    SELECT seller_id, avg(score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM order_items) JOIN scores USING (order_id) GROUP BY 1
)
SELECT seller_id, seller_state, units, item_revenue, n_orders, late_share, mean_score
FROM sales LEFT JOIN ratings USING (seller_id) LEFT JOIN {UNIQUE_SELLERS} USING (seller_id)
"""

DELIVERY_PERFORMANCE = f"""
WITH delivered AS (
    SELECT *, {days_between("order_date", "delivered_at")} AS duration
    FROM {UNIQUE_ORDERS} LEFT JOIN {UNIQUE_CUSTOMERS} USING (customer_id) WHERE delivered_at >= order_date
)
SELECT customer_state, {truncate_to_month("order_date")} AS order_month, count(*) AS n_delivered, avg(duration) AS mean_days,
       list_sort(list(duration))[(9 * count(*) + 9) // 10] AS p90_days,
       avg((delivered_at::DATE > promised_date::DATE)::INT) AS late_share
FROM delivered GROUP BY 1, 2
"""

OPEN_ORDER_BACKLOG = f"""
WITH live AS (
    SELECT *, max(order_date::DATE) OVER () AS last_day
    FROM {UNIQUE_ORDERS} LEFT JOIN {UNIQUE_CUSTOMERS} USING (customer_id)
    WHERE order_date IS NOT NULL AND coalesce(lower(trim(order_status, ' ')), '') NOT IN ('canceled', 'unavailable')
), open_days AS (
    SELECT customer_state, promised_date,
           unnest(generate_series(order_date::DATE, least(delivered_at::DATE - 1, last_day), INTERVAL 1 DAY))::DATE
               AS report_day
    FROM live
)
SELECT customer_state, report_day, count(*) AS open_orders,
       count(*) FILTER (promised_date::DATE < report_day) AS overdue_orders
FROM open_days GROUP BY 1, 2
"""

ZIP_CENTERS = """
SELECT zip_prefix, median(latitude) AS latitude, median(longitude) AS longitude, count(*) AS n_points
FROM (
    SELECT DISTINCT * FROM geolocation
    WHERE zip_prefix IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND (latitude <> 0 OR longitude <> 0)
)
GROUP BY 1
"""

_AREAS = f"""
centers AS ({ZIP_CENTERS}), areas AS (
    SELECT zip_prefix, latitude, longitude, count(*) AS n_customers
    FROM {UNIQUE_CUSTOMERS} JOIN centers USING (zip_prefix) GROUP BY ALL
)"""

SHIPPING_LANES = f"""
WITH centers AS ({ZIP_CENTERS}), routed AS (
    SELECT seller_state, customer_state, freight_value, {haversine_km("origin", "destination")} AS km
    FROM order_items
    JOIN {UNIQUE_ORDERS} USING (order_id)
    JOIN {UNIQUE_CUSTOMERS} c USING (customer_id)
    JOIN {UNIQUE_SELLERS} s USING (seller_id)
    LEFT JOIN centers origin ON origin.zip_prefix = s.zip_prefix
    LEFT JOIN centers destination ON destination.zip_prefix = c.zip_prefix
)
SELECT seller_state, customer_state, count(*) AS units, count(km) AS located_units, avg(km) AS mean_km,
       avg({finite_or_null("freight_value")}) AS mean_freight
FROM routed GROUP BY 1, 2
"""

SELLERS_NEAR_CUSTOMERS = f"""
WITH {_AREAS}, distances AS (
    SELECT areas.zip_prefix, n_customers, seller_id, {haversine_km("areas", "s")} AS km
    FROM areas LEFT JOIN (FROM {UNIQUE_SELLERS} JOIN centers USING (zip_prefix)) s ON true
)
SELECT zip_prefix, n_customers, count(*) FILTER (km <= 50) AS sellers_within_50km,
       min({{'km': km, 'id': seller_id}}).id AS nearest_seller_id, min(km) AS nearest_km
FROM distances GROUP BY 1, 2
"""

DELIVERY_ZONES = f"""
WITH RECURSIVE {_AREAS}, nodes AS (SELECT zip_prefix AS node FROM areas), links AS (
    SELECT here.zip_prefix AS a, there.zip_prefix AS b
    FROM areas here JOIN areas there ON {haversine_km("here", "there")} <= 15
), {_COMPONENTS}
SELECT zip_prefix, component AS zone_id, count(*) OVER (PARTITION BY component) AS zone_prefixes,
       sum(n_customers) OVER (PARTITION BY component)::BIGINT AS zone_customers
FROM areas JOIN components ON node = zip_prefix
"""


def _next_site_sql(number: int) -> str:
    return f"""
    costs_{number} AS (
        SELECT site, sum(n_customers * least(km, served_km)) / sum(n_customers) AS mean_km
        FROM distances LEFT JOIN (
            SELECT area, min(km) AS served_km FROM distances SEMI JOIN sites_{number - 1} USING (site) GROUP BY 1
        ) USING (area)
        WHERE site NOT IN (SELECT site FROM sites_{number - 1}) GROUP BY 1
    ), sites_{number} AS MATERIALIZED (
        FROM sites_{number - 1} UNION ALL (
            SELECT {number}, site, mean_km FROM costs_{number}
            QUALIFY mean_km <= min(mean_km) OVER () + 1e-6 ORDER BY site LIMIT 1
        )
    )"""


WAREHOUSE_SITES = f"""
WITH {_AREAS}, distances AS MATERIALIZED (
    SELECT areas.zip_prefix AS area, n_customers, s.zip_prefix AS site, {haversine_km("areas", "s")} AS km
    FROM areas, (FROM centers SEMI JOIN {UNIQUE_SELLERS} USING (zip_prefix)) s
), sites_0 AS (
    SELECT 0 AS site_number, '' AS site, 0e0 AS mean_km WHERE false
), {", ".join(_next_site_sql(number) for number in range(1, 6))}
SELECT site_number, site AS zip_prefix, mean_km FROM sites_5
"""

ORDER_STATUS_DURATIONS = f"""
SELECT order_status, count(*) AS n_periods, avg(stay) AS mean_hours,
       list_sort(list(stay))[(count(*) + 1) // 2] AS p50_hours,
       list_sort(list(stay))[(9 * count(*) + 9) // 10] AS p90_hours
FROM (SELECT *, {days_between("valid_from", "valid_to")} * 24 AS stay FROM ({ORDER_STATUS_HISTORY}))
WHERE stay IS NOT NULL GROUP BY 1
"""

COHORT_LIFETIME_VALUE = f"""
WITH placed AS (
    SELECT customer_id, order_id, min({truncate_to_month("order_date")}) AS order_month, max(payment_value) AS paid
    FROM {facts()} WHERE order_date IS NOT NULL GROUP BY 1, 2
), members AS (
    SELECT customer_id, min(order_month) AS cohort_month, count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM placed GROUP BY 1
), spending AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since, cohort_size,
           {total("paid")} AS revenue
    FROM placed JOIN members USING (customer_id) GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS value_per_customer
FROM spending
"""

SELLER_CONCENTRATION = f"""
WITH sales AS (
    SELECT product_category_name, seller_id, sum({to_cents("price")}) AS cents
    FROM order_items
    LEFT JOIN (SELECT product_id, min(product_category_name) AS product_category_name FROM products GROUP BY 1)
        USING (product_id)
    WHERE seller_id IS NOT NULL GROUP BY 1, 2 HAVING cents > 0
), shares AS (
    SELECT *, cents / sum(cents) OVER (PARTITION BY product_category_name) AS share FROM sales
)
SELECT product_category_name, count(*) AS n_sellers, sum(cents)::BIGINT AS revenue_cents,
       first(seller_id ORDER BY cents DESC, seller_id) AS top_seller_id, max(share) AS top_share,
       sum(share * share) AS herfindahl
FROM shares GROUP BY 1
"""
