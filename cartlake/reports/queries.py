"""Entry points that run each report against a directory of source exports.

Fact-based reports build their fact rows on the fly here. To use the persisted silver table instead, pass
``Lake.silver.read()`` to the underlying report functions.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import entities
from cartlake.plans.changes import build_status_history
from cartlake.plans.silver import fact_orders, build_order_facts
from cartlake.reports import (
    baskets,
    customers,
    delivery,
    geography,
    products,
    revenue,
    reviews,
    sketches,
)
from cartlake.session import tuned
from cartlake.sinks.scratch import new_scratch_path
from cartlake.sinks.table import Table
from cartlake.sources.exports import read_sources, read_table, read_tables


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_orders(read_sources(spark, data_dir))


def _load_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_order_facts(read_sources(spark, data_dir))


@tuned
def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payment across its products so revenue can be summed without double counting."""
    return revenue.allocate_payments(_load_facts(spark, data_dir))


@tuned
def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units, orders and item revenue per category, with its English name."""
    return revenue.by_category(
        _load_facts(spark, data_dir),
        read_table(spark, data_dir, "category_translation"),
    )


@tuned
def revenue_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, orders and buyers by city, by state and overall, counting each order once."""
    return revenue.geo_rollup(_load_order_facts(spark, data_dir))


@tuned
def monthly_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per state with month-over-month and year-over-year ratios and a running total."""
    return revenue.monthly_growth(_load_order_facts(spark, data_dir))


@tuned
def daily_revenue_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily item revenue per category with trailing 7-day and 28-day totals."""
    return revenue.daily_rolling_revenue(_load_facts(spark, data_dir))


@tuned
def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly payment totals by payment type."""
    return revenue.payment_mix(read_table(spark, data_dir, "order_payments"))


@tuned
def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact percentiles of order value per state."""
    return revenue.order_value_percentiles(_load_order_facts(spark, data_dir))


@tuned
def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-selling products in each state."""
    return products.top_by_state(_load_facts(spark, data_dir))


@tuned
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative share."""
    return products.abc_classes(read_table(spark, data_dir, "order_items"))


@tuned
def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly like-for-like price index per category."""
    return products.price_index(_load_facts(spark, data_dir))


@tuned
def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each category's revenue across sellers."""
    return products.seller_concentration(
        *read_tables(spark, data_dir, "order_items", "products")
    )


@tuned
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with confidence and lift."""
    return baskets.copurchase_pairs(read_table(spark, data_dir, "order_items"))


@tuned
def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into the connected components of the graph of repeated co-purchases."""
    return baskets.copurchase_components(read_table(spark, data_dir, "order_items"))


@tuned
def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph."""
    return baskets.product_pagerank(read_table(spark, data_dir, "order_items"))


@tuned
def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of categories bought in the same order, with no limit on itemset size."""
    return baskets.frequent_category_sets(
        *read_tables(spark, data_dir, "order_items", "products")
    )


@tuned
def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return customers.rfm_scores(_load_order_facts(spark, data_dir))


@tuned
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of new buyers by months since first order."""
    return customers.cohort_retention(read_table(spark, data_dir, "shop_orders"))


@tuned
def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative revenue per buyer for each monthly cohort by months since first order."""
    return customers.cohort_value(_load_order_facts(spark, data_dir))


@tuned
def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each buyer's orders chronologically and compute the time since the previous order."""
    return customers.purchase_gaps(read_table(spark, data_dir, "shop_orders"))


@tuned
def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by delivery delay relative to the promised date."""
    return reviews.score_by_delay(
        *read_tables(spark, data_dir, "shop_orders", "order_reviews")
    )


@tuned
def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that distinguish negative reviews from positive ones."""
    return reviews.sentiment_terms(read_table(spark, data_dir, "order_reviews"))


@tuned
def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, late shipment rate and mean review score per seller."""
    tables = read_tables(
        spark, data_dir, "order_items", "shop_orders", "order_reviews", "sellers"
    )
    return reviews.seller_scorecard(*tables)


@tuned
def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery time and late delivery rate by customer state and purchase month."""
    return delivery.performance(
        *read_tables(spark, data_dir, "shop_orders", "customers")
    )


@tuned
def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per state and day."""
    return delivery.daily_backlog(
        *read_tables(spark, data_dir, "shop_orders", "customers")
    )


@tuned
def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long orders stay in each status to identify fulfillment bottlenecks."""
    return delivery.status_durations(
        build_status_history(read_table(spark, data_dir, "order_changes"))
    )


@tuned
def zip_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate noisy geolocation points into one outlier-resistant center per zip prefix."""
    return entities.compute_zip_centers(read_table(spark, data_dir, "geolocation"))


@tuned
def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, distance and freight for each shipping lane from seller state to customer state."""
    tables = read_tables(
        spark,
        data_dir,
        "order_items",
        "shop_orders",
        "customers",
        "sellers",
        "geolocation",
    )
    return geography.shipping_lanes(*tables)


@tuned
def sellers_near_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest seller and count the sellers within 50 km of each customer zip prefix."""
    return geography.sellers_near_customers(
        *read_tables(spark, data_dir, "customers", "sellers", "geolocation")
    )


@tuned
def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighboring customer zip prefixes into contiguous delivery zones."""
    return geography.delivery_zones(
        *read_tables(spark, data_dir, "customers", "geolocation")
    )


@tuned
def warehouse_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select five seller locations as warehouses to minimize mean customer distance to the nearest one."""
    return geography.select_warehouse_sites(
        *read_tables(spark, data_dir, "customers", "sellers", "geolocation")
    )


@tuned
def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Persist a buyer sketch per category and month, then estimate distinct buyers at each rollup level."""
    sketch_table = Table(
        spark, f"{root or new_scratch_path(spark, 'lake')}/gold/buyer_sketches"
    )
    sketch_table.overwrite(sketches.build_buyer_sketches(_load_facts(spark, data_dir)))
    return sketches.estimate_distinct_buyers(sketch_table.read())


@tuned
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper price quantiles per category."""
    return sketches.price_quantiles(
        *read_tables(spark, data_dir, "order_items", "products")
    )


@tuned
def approx_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products and sellers (heavy hitters) in the order items, using bounded memory."""
    return sketches.find_hot_keys(
        read_table(spark, data_dir, "order_items"), ["product_id", "seller_id"]
    )
