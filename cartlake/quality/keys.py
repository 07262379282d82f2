"""Key uniqueness and referential integrity checks on the source tables, and their impact on the silver joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline_outer

from cartlake.operators.joins import lookup_join, union_all
from cartlake.sources.catalog import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SOURCES,
    Source,
    SourceTables,
)

# Maps each join key to its base table and the tables related to it by that key.
RELATIONSHIPS = {
    "order_id": (ORDERS, [ITEMS, PAYMENTS]),
    "customer_id": (ORDERS, [CUSTOMERS]),
    "product_id": (ITEMS, [PRODUCTS]),
}


def find_duplicate_keys(tables: SourceTables) -> DataFrame:
    """Return the duplicate keys in each table. ``n_versions`` is 1 if the rows are exact duplicates."""
    return union_all(
        _find_table_duplicates(source, df) for source, df in zip(SOURCES, tables)
    )


def _find_table_duplicates(source: Source, df: DataFrame) -> DataFrame:
    versions = (
        df.dropna(subset=source.key)
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    key_counts = versions.groupBy(*source.key).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_versions")
    )
    key_id, key_number = (*source.key, "int(NULL)")[:2]
    return key_counts.filter("n_rows > 1").selectExpr(
        f"'{source.export}' AS table_name",
        f"{key_id} AS key_id",
        f"{key_number} AS key_number",
        "n_rows",
        "n_versions",
    )


def count_orphans(tables: SourceTables) -> DataFrame:
    """Count the rows whose join key is null or missing from the other table, for each relationship and direction.

    To avoid joins, tables that share a key are unioned and counted per key value in a single aggregation.
    """
    df_by_source = dict(zip(SOURCES, tables))
    reports = []
    for join_key, (base, related_sources) in RELATIONSHIPS.items():
        sources = [base, *related_sources]
        tagged = union_all(
            df_by_source[source].selectExpr(
                f"{join_key} AS id", f"1 AS {source.export}"
            )
            for source in sources
        )
        counts = tagged.groupBy("id").agg(
            *(count(source.export).alias(source.export) for source in sources)
        )
        directions = [
            pair
            for related in related_sources
            for pair in ((base, related), (related, base))
        ]
        struct_exprs = ", ".join(
            _orphan_counts_sql(origin.export, target.export)
            for origin, target in directions
        )
        reports.append(
            counts.selectExpr(f"array({struct_exprs}) AS entries").select(
                inline_outer("entries")
            )
        )
    return union_all(reports)


def _orphan_counts_sql(from_table: str, to_table: str) -> str:
    is_orphan = f"id IS NOT NULL AND {from_table} > 0 AND {to_table} = 0"
    return f"""struct(
        '{from_table}' AS from_table,
        '{to_table}' AS to_table,
        coalesce(sum({from_table}), 0) AS n_rows,
        coalesce(sum({from_table}) FILTER (WHERE id IS NULL), 0) AS null_keys,
        coalesce(sum({from_table}) FILTER (WHERE {is_orphan}), 0) AS orphan_rows,
        count_if({is_orphan}) AS orphan_keys
    )"""


def _count_item_matches(tables: SourceTables) -> DataFrame:
    """Return each item with its number of matching rows in each silver join, or null if there is no match.

    ``n_customers`` counts matching (order row, customer row) pairs.
    """
    customer_counts = tables.customers.groupBy("customer_id").agg(
        count("*").alias("n_customers")
    )
    product_counts = tables.products.groupBy("product_id").agg(
        count("*").alias("n_products")
    )
    order_rows = lookup_join(tables.orders, customer_counts, "customer_id").selectExpr(
        "order_id", "1 AS n_orders", "n_customers"
    )
    payment_rows = tables.payments.selectExpr("order_id", "1 AS n_payments")
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_orders", "n_customers", "n_payments")
    )
    order_counts = (
        union_all([order_rows, payment_rows]).groupBy("order_id").agg(*sum_exprs)
    )
    return lookup_join(
        lookup_join(tables.items, product_counts, "product_id"),
        order_counts,
        "order_id",
    )


def find_dropped_items(tables: SourceTables) -> DataFrame:
    """Return the items that produce no fact row, each with the first join that drops it."""
    reason_expr = """CASE
        WHEN n_orders IS NULL THEN 'no_order'
        WHEN n_products IS NULL THEN 'no_product'
        WHEN n_customers IS NULL THEN 'no_customer'
        WHEN n_payments IS NULL THEN 'no_payment'
    END AS reason"""
    flagged = _count_item_matches(tables).selectExpr(
        "order_id", "item_number", "product_id", "price", reason_expr
    )
    return flagged.filter("reason IS NOT NULL")


def compute_join_funnel(tables: SourceTables) -> DataFrame:
    """Report the row count, dropped items and extra rows from duplicate keys after each silver join."""
    rows_per_item = {
        ITEMS.export: "1L",
        ORDERS.export: "n_orders",
        PRODUCTS.export: "n_orders * n_products",
        CUSTOMERS.export: "n_customers * n_products",
        PAYMENTS.export: "IF(n_payments > 0, n_customers * n_products, NULL)",
    }
    struct_exprs = ", ".join(
        f"""struct(
            {step_number} AS step_number,
            '{table_name}' AS table_name,
            coalesce(sum(units * {fanout_expr}), 0) AS n_rows,
            coalesce(sum(units) FILTER (WHERE {fanout_expr} IS NULL), 0) AS lost_items,
            coalesce(sum(units * ({fanout_expr} - 1)), 0) AS extra_rows
        )"""
        for step_number, (table_name, fanout_expr) in enumerate(rows_per_item.items())
    )
    item_counts = tables.items.groupBy("order_id", "product_id").agg(
        count("*").alias("units")
    )
    match_counts = _count_item_matches(tables._replace(items=item_counts))
    return match_counts.selectExpr(f"array({struct_exprs}) AS entries").select(
        inline_outer("entries")
    )
