"""Data quality checks for CSV headers, amounts and timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, when

from cartlake.functions import csv_text
from cartlake.functions.amounts import (
    cents,
    is_finite,
    money_ratio,
    positive_or_null,
    total,
)
from cartlake.functions.text import normalize_label
from cartlake.operators.joins import lookup_join, union_all
from cartlake.operators.quantiles import nearest_rank, rank_distinct_values
from cartlake.plans.bronze import get_declared_columns
from cartlake.plans.entities import parse_order_timestamps
from cartlake.plans.silver import (
    count_fact_rows_per_order,
    fill_missing_payments_with_nan,
    aggregate_to_order_grain,
)
from cartlake.sources.catalog import SourceTables
from cartlake.sources.uploads import get_latest_uploads

TIMELINE_RULES = {
    "no_purchase_time": "order_date IS NULL",
    "shipped_before_purchase": "shipped_at < order_date",
    "delivered_before_shipped": "delivered_at < shipped_at",
    "delivered_without_time": "status = 'delivered' AND delivered_at IS NULL",
    "time_without_delivered": "status IS DISTINCT FROM 'delivered' AND delivered_at IS NOT NULL",
}


def detect_header_drift(uploads: DataFrame) -> DataFrame:
    """Compare the header of each file's latest upload with the declared schema, listing missing and extra columns."""
    headers = get_latest_uploads(
        uploads.withColumn("content", csv_text.extract_header("content"))
    )
    header_columns = when(col("content") == "", array()).otherwise(
        csv_text.cells("content")
    )
    comparison = headers.withColumns(
        {"header": header_columns, "declared": get_declared_columns()}
    )
    return comparison.selectExpr(
        "file_name",
        "table_name",
        "size(header) AS n_columns",
        "array_join(sort_array(array_except(declared, header)), ',') AS missing_columns",
        "array_join(sort_array(array_except(header, declared)), ',') AS extra_columns",
        "size(array_except(declared, header)) = 0 AS conforms",
    )


def missing_payment_impact(tables: SourceTables) -> DataFrame:
    """Compare gold revenue per state when missing payments are skipped and when they propagate as NaN."""
    payment_totals = (
        fill_missing_payments_with_nan(tables.payments)
        .groupBy("order_id")
        .agg(
            expr("sum(payment_value) AS spoiled"),
            expr("sum(nanvl(payment_value, NULL)) AS skipping"),
            expr("bool_or(isnan(payment_value)) AS affected"),
        )
    )
    return (
        lookup_join(
            count_fact_rows_per_order(tables), payment_totals, "order_id", "inner"
        )
        .groupBy("customer_state")
        .agg(
            expr("sum(fact_rows) AS fact_rows"),
            expr("sum(IF(affected, fact_rows, 0)) AS affected_rows"),
            expr("sum(skipping * fact_rows) AS revenue_skipping"),
            expr("sum(spoiled * fact_rows) AS revenue_nan"),
        )
    )


def revenue_fanout(facts: DataFrame) -> DataFrame:
    """Compare revenue per state with order payments counted once per item, as in gold, and once per order."""
    state_totals = (
        aggregate_to_order_grain(facts, "customer_state")
        .groupBy("customer_state")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            count("*").alias("n_orders"),
            total(col("payment_value") * col("fact_rows")).alias("repeated_revenue"),
            total("payment_value").alias("order_revenue"),
        )
    )
    return state_totals.withColumn(
        "inflation", money_ratio("repeated_revenue", "order_revenue")
    )


def reconcile_payments(
    items: DataFrame, payments: DataFrame, tolerance_cents: int = 1
) -> DataFrame:
    """Return orders whose payments differ from item prices plus freight. Duplicates count, to expose double loads."""
    amounts_due = items.select(
        "order_id", (cents("price") + cents("freight_value")).alias("due_cents")
    )
    amounts_paid = payments.select(
        "order_id", cents("payment_value").alias("paid_cents")
    )
    entries = union_all([amounts_due, amounts_paid]).filter("order_id IS NOT NULL")
    order_totals = entries.groupBy("order_id").agg(
        *(F.sum(name).alias(name) for name in ("due_cents", "paid_cents"))
    )
    status_expr = f"""CASE
        WHEN due_cents IS NULL THEN 'no_items'
        WHEN paid_cents IS NULL THEN 'no_payment'
        WHEN paid_cents - due_cents > {tolerance_cents} THEN 'overpaid'
        WHEN due_cents - paid_cents > {tolerance_cents} THEN 'underpaid'
    END AS status"""
    return order_totals.selectExpr("*", status_expr).filter("status IS NOT NULL")


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Count the rows that violate ``TIMELINE_RULES``, per order and rule."""
    parsed = parse_order_timestamps(orders.filter("order_id IS NOT NULL")).withColumn(
        "status", normalize_label("order_status")
    )
    rule_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in TIMELINE_RULES.items()
    )
    violations = parsed.selectExpr(
        "order_id", f"explode(array({rule_exprs})) AS violation"
    ).filter("violation IS NOT NULL")
    return violations.groupBy("order_id", "violation").agg(count("*").alias("n_rows"))


def find_price_outliers(
    items: DataFrame, factor: float = 5.0, min_prices: int = 5
) -> DataFrame:
    """Return items priced more than ``factor`` times above or below their product's (lower) median positive price."""
    valid_items = items.filter(col("product_id").isNotNull() & is_finite("price"))
    ranked = rank_distinct_values(
        valid_items.select("product_id", positive_or_null("price").alias("price")),
        ["product_id"],
        "price",
    )
    eligible_prices = ranked.filter(col("group_size") >= min_prices)
    medians = eligible_prices.groupBy("product_id").agg(
        nearest_rank(50).alias("median_price")
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    items_with_median = lookup_join(valid_items, medians, "product_id", "inner")
    flagged = items_with_median.select(
        "order_id",
        "item_number",
        "product_id",
        price,
        median,
        direction.alias("direction"),
    )
    return flagged.filter("direction IS NOT NULL")
