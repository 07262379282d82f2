"""Sampled extracts of the source tables that preserve referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from cartlake.operators.joins import lookup_join, union_all
from cartlake.operators.ordering import ordered_scan
from cartlake.plans.entities import deduplicate_by_key
from cartlake.sinks.scratch import materialize
from cartlake.sinks.table import Table
from cartlake.sources.catalog import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Source,
    SourceTables,
)


def sample_customers(
    customers: DataFrame, sample_every: int = 10, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of customer IDs, stratified by state.

    Each state contributes exactly ``ceil(n / sample_every)`` of its ``n`` customers, those with the lowest ID hashes.
    """
    customer_states = deduplicate_by_key(
        customers.select("customer_id", "customer_state"), "customer_id"
    )
    hashed = customer_states.withColumn("draw", xxhash64(lit(seed), "customer_id"))
    ranked = ordered_scan(
        hashed,
        ["customer_state"],
        ["draw", "customer_id"],
        running={"rank": lit(1)},
        totals={"size": lit(1)},
    )
    return ranked.filter((col("rank") - 1) * sample_every < col("size")).select(
        "customer_id"
    )


def write_extract(
    tables: SourceTables, customer_ids: DataFrame, root: str
) -> SourceTables:
    """Write all rows related to the given customers to five tables, and return the tables as read back."""

    def write_subset(
        source: Source, df: DataFrame, keys_df: DataFrame, join_key: str
    ) -> DataFrame:
        table = Table(df.sparkSession, f"{root}/{source.export}")
        table.overwrite(
            lookup_join(
                df, keys_df.select(join_key).distinct(), join_key, "left_semi"
            ).select(*df.columns)
        )
        return table.read()

    customers = write_subset(
        CUSTOMERS, tables.customers, materialize(customer_ids), "customer_id"
    )
    orders = write_subset(ORDERS, tables.orders, customers, "customer_id")
    items = write_subset(ITEMS, tables.items, orders, "order_id")
    products = write_subset(PRODUCTS, tables.products, items, "product_id")
    payments = write_subset(PAYMENTS, tables.payments, orders, "order_id")
    return SourceTables(orders, items, products, customers, payments)


def count_rows_per_customer(tables: SourceTables) -> DataFrame:
    """Count the order, item and payment rows for each customer."""
    detail_rows = union_all(
        [
            tables.items.selectExpr("order_id", "1 AS item"),
            tables.payments.selectExpr("order_id", "1 AS payment"),
        ]
    )
    detail_counts = detail_rows.groupBy("order_id").agg(
        count("item").alias("item_rows"), count("payment").alias("payment_rows")
    )
    order_counts = tables.orders.groupBy("customer_id", "order_id").agg(
        count("*").alias("order_rows")
    )
    count_cols = ["order_rows", "item_rows", "payment_rows"]
    customer_counts = (
        lookup_join(order_counts, detail_counts, "order_id")
        .groupBy("customer_id")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    customers = deduplicate_by_key(
        tables.customers.select("customer_id", "customer_state"), "customer_id"
    )
    return customers.join(customer_counts, "customer_id", "left").fillna(0, count_cols)
