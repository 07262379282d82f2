"""Revenue reports. ``facts`` is the silver fact table; sums ignore null and non-finite amounts.

Window functions run on daily or monthly aggregates, so partition sizes are bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lead,
    lit,
    months_between,
    try_divide,
    unix_date,
    when,
)

from cartlake.functions.amounts import (
    finite_or_null,
    money_ratio,
    positive_or_null,
    total,
)
from cartlake.functions.text import normalize_label
from cartlake.functions.times import truncate_to_day, truncate_to_month
from cartlake.operators.joins import lookup_join
from cartlake.operators.quantiles import interpolated, mean_value, rank_distinct_values
from cartlake.plans.entities import deduplicate_by_key
from cartlake.plans.silver import aggregate_to_order_grain
from cartlake.sinks.scratch import materialize

PAYMENT_TYPES = ("card", "bank_slip", "transfer", "voucher")


def allocate_payments(facts: DataFrame) -> DataFrame:
    """Allocate each order's payment across its products pro rata by price, or by units if no price is positive."""
    order_lines = facts.groupBy("order_id", "product_id").agg(
        count("*").alias("units"),
        total(positive_or_null("price")).alias("weight"),
        F.max(finite_or_null("payment_value")).alias("paid"),
    )
    order_lines = materialize(order_lines)
    order_totals = order_lines.groupBy("order_id").agg(
        F.sum("units").alias("order_units"), F.sum("weight").alias("order_weight")
    )
    share = expr("IF(order_weight > 0, weight / order_weight, units / order_units)")
    with_shares = lookup_join(
        order_lines, order_totals, "order_id", "inner"
    ).withColumn("share", share)
    return with_shares.selectExpr(
        "order_id", "product_id", "units", "share", "share * paid AS allocated_payment"
    )


def by_category(facts: DataFrame, translations: DataFrame) -> DataFrame:
    """Return units, orders, item revenue and revenue share per category, with its English name."""
    category_totals = facts.groupBy("product_category_name").agg(
        count("*").alias("units"),
        count_distinct("order_id").alias("n_orders"),
        total("price").alias("item_revenue"),
    )
    category_totals = materialize(category_totals)
    total_revenue = category_totals.agg(F.sum("item_revenue")).scalar()
    return category_totals.join(
        deduplicate_by_key(translations, "product_category_name"),
        "product_category_name",
        "left",
    ).select(
        "product_category_name",
        col("product_category_name_english").alias("category_english"),
        "units",
        "n_orders",
        "item_revenue",
        try_divide("item_revenue", total_revenue).alias("revenue_share"),
    )


def geo_rollup(facts: DataFrame) -> DataFrame:
    """Roll up orders, customers and paid revenue by city, by state and overall, counting each order once per group.

    The first aggregation deduplicates orders and customers within each group at every rollup level, and the
    second counts them.
    """
    rollup_levels = [["customer_state", "customer_city"], ["customer_state"], []]
    grouping_sets = [
        [*level, id_col]
        for level in rollup_levels
        for id_col in ("order_id", "customer_id")
    ]
    geo_level_expr = """CASE grouping(customer_state) + grouping(customer_city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total'
    END AS geo_level"""
    distinct_ids = facts.groupingSets(
        grouping_sets, "customer_state", "customer_city", "order_id", "customer_id"
    ).agg(expr(geo_level_expr), F.max("payment_value").alias("paid"))
    return distinct_ids.groupBy("geo_level", "customer_state", "customer_city").agg(
        count("order_id").alias("n_orders"),
        count("customer_id").alias("n_customers"),
        total(expr("IF(order_id IS NULL, NULL, paid)")).alias("revenue"),
    )


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Return gap-filled monthly revenue per state with month-over-month and year-over-year ratios."""
    dated_facts = facts.filter("order_date IS NOT NULL").withColumn(
        "order_month", truncate_to_month("order_date")
    )
    group_keys = ["customer_state", "order_month"]
    monthly_revenue = (
        aggregate_to_order_grain(dated_facts, *group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("n_orders"), total("payment_value").alias("revenue"))
    )
    state_window = Window.partitionBy("customer_state").orderBy("order_month")
    months_to_next = months_between(
        lead("order_month").over(state_window), "order_month"
    ).cast("int")
    with_spans = monthly_revenue.withColumn("span", coalesce(months_to_next, lit(1)))
    gap_filled = with_spans.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS later"
    ).selectExpr(
        "customer_state",
        "add_months(order_month, later) AS order_month",
        "IF(later = 0, n_orders, 0) AS n_orders",
        "IF(later = 0, revenue, 0) AS revenue",
    )
    return gap_filled.withColumns(
        {
            "month_ratio": money_ratio("revenue", lag("revenue").over(state_window)),
            "year_ratio": money_ratio("revenue", lag("revenue", 12).over(state_window)),
            "running_revenue": F.sum("revenue").over(state_window),
        }
    )


def daily_rolling_revenue(facts: DataFrame) -> DataFrame:
    """Return item revenue per category for each day with sales, with rolling totals over 7 and 28 calendar days."""
    dated_facts = facts.filter("order_date IS NOT NULL")
    daily_revenue = dated_facts.groupBy(
        "product_category_name", truncate_to_day("order_date").alias("order_day")
    ).agg(count("*").alias("units"), total("price").alias("item_revenue"))
    category_window = Window.partitionBy("product_category_name").orderBy("day_number")
    rolling_sums = {
        f"revenue_{n}d": F.sum("item_revenue").over(
            category_window.rangeBetween(1 - n, 0)
        )
        for n in (7, 28)
    }
    return (
        daily_revenue.withColumn("day_number", unix_date("order_day"))
        .withColumns(rolling_sums)
        .drop("day_number")
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Pivot monthly payment totals by type and compute the mean number of installments for card payments."""
    payment_type = col("kind")
    payment_value = col("payment_value")
    normalized_type = normalize_label("payment_type")
    classified_payments = payments.withColumn(
        "kind",
        when(normalized_type.isin(*PAYMENT_TYPES), normalized_type).otherwise("other"),
    )
    return classified_payments.groupBy(
        truncate_to_month("paid_at").alias("paid_month")
    ).agg(
        count("*").alias("n_payments"),
        *(
            total(when(payment_type == name, payment_value)).alias(f"{name}_value")
            for name in (*PAYMENT_TYPES, "other")
        ),
        expr(
            "avg(installments) FILTER (WHERE kind = 'card' AND installments >= 1) AS mean_installments"
        ),
    )


def order_value_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the mean, exact quartiles and exact 99th percentile of order value per state."""
    orders = aggregate_to_order_grain(facts, "customer_state").withColumn(
        "paid", finite_or_null("payment_value")
    )
    return (
        rank_distinct_values(orders, ["customer_state"], "paid")
        .groupBy("customer_state")
        .agg(
            F.sum("copies").alias("n_orders"),
            mean_value().alias("mean_value"),
            *(
                interpolated(percentile).alias(f"p{percentile}")
                for percentile in (25, 50, 75, 99)
            ),
        )
    )
