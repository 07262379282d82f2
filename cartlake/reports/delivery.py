"""Reports on delivery performance, order backlog and time spent in each status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from cartlake.functions.text import normalize_label
from cartlake.functions.times import truncate_to_day, days_between, truncate_to_month
from cartlake.operators.joins import lookup_join
from cartlake.operators.quantiles import mean_value, nearest_rank, rank_distinct_values
from cartlake.plans.entities import deduplicate_by_key, deduplicate_orders
from cartlake.sinks.scratch import materialize


def build_deliveries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per order with delivery metrics and, where matched, the customer's columns.

    ``actual_days`` is the time from purchase to delivery, or null if unknown or negative. ``is_late`` is true
    when the delivery date is after the promised date.
    """
    delivery_days = days_between("order_date", "delivered_at")
    metrics = {
        "actual_days": when(delivery_days >= 0, delivery_days),
        "is_late": truncate_to_day("delivered_at") > truncate_to_day("promised_date"),
    }
    return lookup_join(
        deduplicate_orders(orders).withColumns(metrics),
        deduplicate_by_key(customers, "customer_id"),
        "customer_id",
    )


def performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the mean and exact p90 delivery time and the late delivery rate per state and purchase month."""
    group_keys = ["customer_state", "order_month"]
    deliveries = build_deliveries(orders, customers).withColumn(
        "order_month", truncate_to_month("order_date")
    )
    ranked = rank_distinct_values(
        deliveries,
        group_keys,
        "actual_days",
        count("is_late").alias("promised"),
        count_if("is_late").alias("late"),
    )
    return ranked.groupBy(*group_keys).agg(
        F.sum("copies").alias("n_delivered"),
        mean_value().alias("mean_days"),
        nearest_rank(90).alias("p90_days"),
        try_divide(F.sum("late"), F.sum("promised")).alias("late_share"),
    )


def daily_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count open (placed but undelivered) and overdue orders per state and day.

    To avoid exploding each order into one row per open day, it emits a +1 delta when it opens or becomes overdue
    and a -1 delta on delivery. The deltas are aggregated by day, and their running sum gives the backlog.
    """
    is_canceled = coalesce(
        normalize_label("order_status").isin("canceled", "unavailable"), lit(False)
    )
    intervals = (
        build_deliveries(orders, customers)
        .filter(col("order_date").isNotNull() & ~is_canceled)
        .selectExpr(
            "customer_state",
            "date(order_date) AS opens",
            "IF(promised_date IS NULL, NULL, greatest(date(order_date), date(promised_date) + 1)) AS falls_due",
            "IF(delivered_at IS NULL, NULL, greatest(date(order_date), date(delivered_at))) AS closes",
        )
    )
    deltas = intervals.selectExpr(
        "customer_state",
        """stack(
            3,
            opens, 1, 0,
            IF(closes <= falls_due, NULL, falls_due), 0, 1,
            closes, -1, IF(falls_due < closes, -1, 0)
        ) AS (day, opened, overdue)""",
    )
    daily_deltas = (
        deltas.filter("day IS NOT NULL")
        .groupBy("customer_state", "day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("overdue").alias("overdue"),
            expr("max(opened) = 1 AS has_purchase"),
        )
    )
    daily_deltas = materialize(daily_deltas)
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = daily_deltas.select(
        "customer_state",
        "day",
        lead("day").over(state_window).alias("next_day"),
        F.sum("opened").over(state_window).alias("open_orders"),
        F.sum("overdue").over(state_window).alias("overdue_orders"),
    )
    last_purchase_day = daily_deltas.filter("has_purchase").agg(F.max("day")).scalar()
    backlog_ranges = running_totals.withColumn(
        "until", least(date_sub("next_day", 1), last_purchase_day)
    )
    return backlog_ranges.filter("open_orders > 0 AND day <= until").selectExpr(
        "customer_state",
        "explode(sequence(day, until)) AS report_day",
        "open_orders",
        "overdue_orders",
    )


def status_durations(history: DataFrame) -> DataFrame:
    """Summarize the hours orders spend in each status, using closed periods from ``changes.build_status_history``."""
    durations = history.withColumn("hours", days_between("valid_from", "valid_to") * 24)
    return (
        rank_distinct_values(durations, ["order_status"], "hours")
        .groupBy("order_status")
        .agg(
            F.sum("copies").alias("n_periods"),
            mean_value().alias("mean_hours"),
            nearest_rank(50).alias("p50_hours"),
            nearest_rank(90).alias("p90_hours"),
        )
    )
