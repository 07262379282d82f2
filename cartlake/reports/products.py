"""Product sales and pricing reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    desc,
    exp,
    expr,
    first,
    lag,
    lit,
    row_number,
    struct,
)

from cartlake.functions.amounts import cents, positive_or_null, total
from cartlake.functions.times import truncate_to_month
from cartlake.operators.joins import lookup_join
from cartlake.operators.ordering import ordered_scan
from cartlake.plans.entities import deduplicate_by_key


def top_by_state(facts: DataFrame, n_products: int = 10) -> DataFrame:
    """Return the top products by units sold in each state, with their share of the state's units.

    The state subtotal row is ranked with the products and always sorts first. Spark applies the rank limit in
    each task before the shuffle, so even the largest state sends only a few rows per task to its window partition.
    """
    grouping_sets = [["customer_state", "product_id"], ["customer_state"]]
    sales = facts.groupingSets(grouping_sets, "customer_state", "product_id").agg(
        count("*").alias("units"), total("price").alias("item_revenue")
    )
    rank_window = Window.partitionBy("customer_state").orderBy(
        desc("units"), asc_nulls_first("product_id")
    )
    top_sales = sales.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= n_products + 1
    )
    with_shares = top_sales.withColumn(
        "unit_share", col("units") / first("units").over(rank_window)
    )
    return with_shares.filter("place > 1").selectExpr(
        "customer_state",
        "place - 1 AS sales_rank",
        "product_id",
        "units",
        "item_revenue",
        "unit_share",
    )


def abc_classes(items: DataFrame) -> DataFrame:
    """Rank products by revenue and classify them: A until cumulative revenue reaches 80%, B until 95%, then C."""
    valid_items = items.filter("product_id IS NOT NULL")
    product_revenue = valid_items.groupBy("product_id").agg(
        F.sum(cents("price")).alias("revenue_cents")
    )
    ranked_products = ordered_scan(
        product_revenue.filter("revenue_cents > 0"),
        [],
        [-col("revenue_cents"), "product_id"],
        running={"revenue_rank": lit(1), "so_far": "revenue_cents"},
        totals={"overall": "revenue_cents"},
    )
    abc_class_expr = """CASE
        WHEN so_far - revenue_cents < 0.80 * overall THEN 'A'
        WHEN so_far - revenue_cents < 0.95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class"""
    return ranked_products.selectExpr(
        "product_id",
        "revenue_cents",
        "revenue_rank",
        "so_far / overall AS cumulative_share",
        abc_class_expr,
    )


def price_index(facts: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index per category, comparing only products sold in two consecutive months."""
    valid_facts = facts.filter(
        col("order_date").isNotNull() & positive_or_null("price").isNotNull()
    )
    avg_prices = valid_facts.groupBy(
        "product_category_name",
        "product_id",
        truncate_to_month("order_date").alias("order_month"),
    ).agg(avg("price").alias("price"))
    product_window = Window.partitionBy("product_category_name", "product_id").orderBy(
        "order_month"
    )
    with_previous = avg_prices.withColumn(
        "before", lag(struct("order_month", "price")).over(product_window)
    )
    consecutive_months = with_previous.filter(
        "add_months(before.order_month, 1) = order_month"
    )
    monthly_ratios = consecutive_months.groupBy(
        "product_category_name", "order_month"
    ).agg(
        count("*").alias("n_products"),
        expr("avg(ln(price / before.price)) AS log_ratio"),
    )
    log_index = F.sum("log_ratio").over(
        Window.partitionBy("product_category_name").orderBy("order_month")
    )
    with_index = monthly_ratios.withColumns(
        {"price_ratio": exp("log_ratio"), "price_index": 100 * exp(log_index)}
    )
    return with_index.drop("log_ratio")


def seller_concentration(items: DataFrame, products: DataFrame) -> DataFrame:
    """Measure the concentration of each category's revenue across sellers.

    ``herfindahl`` is the sum of squared seller shares: 1 for a single seller and 1/n for n sellers with equal shares.
    """
    enriched_items = lookup_join(
        items.filter("seller_id IS NOT NULL"),
        deduplicate_by_key(products, "product_id"),
        "product_id",
    )
    seller_revenue = enriched_items.groupBy("product_category_name", "seller_id").agg(
        F.sum(cents("price")).alias("cents")
    )
    return (
        seller_revenue.filter("cents > 0")
        .groupBy("product_category_name")
        .agg(
            expr("count(*) AS n_sellers"),
            expr("sum(cents) AS revenue_cents"),
            expr("min(struct(-cents, seller_id)).seller_id AS top_seller_id"),
            expr("max(cents) / sum(cents) AS top_share"),
            expr("sum(pow(cents, 2)) / pow(sum(cents), 2) AS herfindahl"),
        )
    )
