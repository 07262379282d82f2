"""Silver layer: the item-level fact table and the order-level summary."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, substring

from cartlake.functions import alias_columns
from cartlake.functions.amounts import total
from cartlake.functions.times import truncate_to_day, parse_time
from cartlake.operators.joins import lookup_join, union_all
from cartlake.plans.entities import (
    deduplicate_by_key,
    deduplicate_orders,
    deduplicate_payments,
)
from cartlake.sources.catalog import CUSTOMERS, ITEMS, PRODUCTS, SourceTables

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "price",
    "product_category_name",
    "customer_city",
    "customer_state",
    "payment_value",
    "order_date",
)


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Sum and count the payments of each order. The sum ignores nulls but propagates NaN."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"), count("*").alias("n_payments")
    )


def fill_missing_payments_with_nan(payments: DataFrame) -> DataFrame:
    """Replace null amounts with NaN, as loaders without null support do, so missing values propagate to totals."""
    return payments.withColumn(
        "payment_value", coalesce("payment_value", lit(math.nan))
    )


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add ``order_date``, the parsed purchase timestamp, which is null if parsing fails."""
    return orders.withColumn("order_date", parse_time("order_purchase_timestamp"))


def build_order_context(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the order-level attributes shared by an order's items: date, customer address and payment total."""
    order_dates = with_order_date(orders).select(
        "order_id", "customer_id", "order_date"
    )
    paid_orders = lookup_join(
        order_dates,
        aggregate_payments_by_order(payments).drop("n_payments"),
        "order_id",
        "inner",
    )
    return paid_orders.join(customers.select(*CUSTOMERS.columns), "customer_id")


def enrich_items(
    items: DataFrame, products: DataFrame, order_context: DataFrame
) -> DataFrame:
    """Build fact rows by joining items to products and to the output of ``build_order_context``.

    Items are joined to products, and orders to payments and customers, while the rows are still narrow. The wide
    row is only produced by the last join, so it is never shuffled.
    """
    items_with_category = items.select(*ITEMS.columns).join(
        products.select(*PRODUCTS.columns), "product_id"
    )
    return items_with_category.join(order_context, "order_id").select(*FACT_COLUMNS)


def fact_orders(tables: SourceTables) -> DataFrame:
    """Return one row per order item that has an order, a product, a customer and at least one payment.

    ``payment_value`` is the order total, repeated on each item. Null join keys never match, and the inputs are not
    deduplicated, so duplicate keys cause fan-out. An unparseable purchase timestamp gives a null ``order_date``.
    """
    order_context = build_order_context(
        tables.orders, tables.customers, tables.payments
    )
    return enrich_items(tables.items, tables.products, order_context)


def filter_by_order_ids(tables: SourceTables, order_ids: DataFrame) -> SourceTables:
    """Filter the tables to the given orders before any join, so incremental updates process only affected rows."""
    table_names = ("orders", "items", "payments")
    filtered = {
        name: lookup_join(getattr(tables, name), order_ids, "order_id", "left_semi")
        for name in table_names
    }
    return tables._replace(**filtered)


def build_order_facts(tables: SourceTables) -> DataFrame:
    """Build the fact table without item columns; ``fact_rows`` is the number of fact rows each row represents.

    Order-level reports can use this instead of the fact table. Items are counted before the shuffle, in the same
    aggregation as payments, so the only item-level join is the one to products.
    """
    item_rows = _join_items_to_products(tables).selectExpr(
        "order_id", "true AS is_item"
    )
    payment_rows = tables.payments.selectExpr(
        "order_id", "false AS is_item", "payment_value"
    )
    totals = (
        union_all([item_rows, payment_rows])
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").alias("payment_value"),
            count_if("is_item").alias("fact_rows"),
            expr("bool_or(is_item) AND bool_or(NOT is_item) AS has_both"),
        )
    )
    order_dates = with_order_date(tables.orders).select(
        "order_id", "customer_id", "order_date"
    )
    orders_with_customers = order_dates.join(
        tables.customers.select(*CUSTOMERS.columns), "customer_id"
    )
    return lookup_join(
        orders_with_customers,
        totals.filter("has_both").drop("has_both"),
        "order_id",
        "inner",
    )


def count_fact_rows_per_order(tables: SourceTables) -> DataFrame:
    """Count ``fact_rows`` per order and ``customer_state`` without building them, assuming each order is paid."""
    item_counts = (
        _join_items_to_products(tables)
        .groupBy("order_id")
        .agg(count("*").alias("units"))
    )
    customer_states = tables.customers.select("customer_id", "customer_state")
    orders_with_state = tables.orders.select("order_id", "customer_id").join(
        customer_states, "customer_id"
    )
    orders_with_counts = lookup_join(
        orders_with_state, item_counts, "order_id", "inner"
    )
    return orders_with_counts.groupBy("order_id", "customer_state").agg(
        F.sum("units").alias("fact_rows")
    )


def _join_items_to_products(tables: SourceTables) -> DataFrame:
    return tables.items.select("order_id", "product_id").join(
        tables.products.select("product_id"), "product_id"
    )


def fact_rows(facts: DataFrame) -> Column:
    """Return the number of fact rows each row represents: 1, unless it comes from ``build_order_facts``."""
    return col("fact_rows") if "fact_rows" in facts.columns else lit(1)


def aggregate_to_order_grain(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate facts to one row per order and group, with its ``payment_value`` and ``fact_rows``."""
    return facts.groupBy(*group_cols, "order_id").agg(
        F.max("payment_value").alias("payment_value"),
        F.sum(fact_rows(facts)).alias("fact_rows"),
    )


def build_monthly_facts(
    tables: SourceTables, months: Sequence[str] | None = None
) -> DataFrame:
    """Build fact rows with the partition column ``order_month``: ``yyyy-MM``, or ``unknown`` for a null date.

    If ``months`` is given, orders are filtered to those months before the joins. The rebalance hint keeps output
    files reasonably sized: a small month gets one file, and a large month is split across tasks.
    """
    month = coalesce(
        substring(truncate_to_day("order_date").cast("string"), 1, 7), lit("unknown")
    )
    if months is not None:
        tables = tables._replace(
            orders=with_order_date(tables.orders).filter(month.isin(list(months)))
        )
    return (
        fact_orders(tables)
        .withColumn("order_month", month)
        .hint("rebalance", "order_month")
    )


def build_order_summary(tables: SourceTables) -> DataFrame:
    """Return exactly one row per order, even without items, payments or a customer. Duplicate rows count once."""
    item_totals = (
        tables.items.distinct()
        .groupBy("order_id", "product_id")
        .agg(
            count("*").alias("units"),
            total("price").alias("price"),
            total("freight_value").alias("freight"),
        )
    )
    payment_rows = deduplicate_payments(tables.payments).selectExpr(
        "order_id", "payment_value", "true AS is_payment"
    )
    measures = {
        "n_items": F.sum("units"),
        "n_products": count("product_id"),
        "item_value": F.sum("price"),
        "freight_value": F.sum("freight"),
        "n_payments": count("is_payment"),
        "paid_value": total("payment_value"),
    }
    order_totals = (
        union_all([item_totals, payment_rows])
        .groupBy("order_id")
        .agg(*alias_columns(measures))
    )
    orders = lookup_join(
        deduplicate_orders(tables.orders),
        deduplicate_by_key(tables.customers, "customer_id"),
        "customer_id",
    )
    summary = orders.join(order_totals, "order_id", "left").fillna(0, list(measures))
    return summary.select(
        "order_id", "customer_id", "order_date", "customer_state", *measures
    )
