"""Rank orders by anomaly score to prioritize manual review."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from cartlake.functions.amounts import finite_or_null, total
from cartlake.functions.times import truncate_to_day
from cartlake.operators.joins import lookup_join, union_all
from cartlake.operators.ordering import ordered_scan
from cartlake.plans.entities import deduplicate_orders, deduplicate_payments
from cartlake.sinks.scratch import materialize

# Each signal has a baseline of zero; higher values are more suspicious.
SIGNALS = {
    "many_items": "n_items",
    "high_value": "due",
    "costly_item": "top_price",
    "free_items": "n_free",
    "many_payments": "n_payments",
    "overpaid": "paid - due",
    "underpaid": "due - paid",
    "refunded": "refunded",
    "burst_of_orders": "orders_that_day",
    "above_usual_spend": "try_divide(due * (buyer_orders - 1), buyer_spend - due)",
    "unknown_buyer": "int(is_known IS NULL)",
}

_BINS_PER_DOUBLING = 4


def score_suspicious_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each order's anomaly ``score``, one-based ``suspicion_rank`` and top signal as ``main_reason``.

    A signal's surprisal is the negative log of the fraction of orders with at least that value, and the score is
    the sum of the surprisals (empirical tail probabilities; Li et al., 2022). The method needs no feature scaling
    and no labels.
    """
    bin_exprs = (
        f"int({_BINS_PER_DOUBLING} * log2(1 + least(greatest({signal}, 0), 1e300))) AS {name}"
        for name, signal in SIGNALS.items()
    )
    profiles = _build_order_profiles(orders, items, payments, customers)
    binned = materialize(profiles.selectExpr("order_id", "customer_id", *bin_exprs))
    reasons_sql = ", ".join(
        f"struct({name} AS surprise, '{name}' AS signal)" for name in SIGNALS
    )
    scored = binned.withColumns(_compute_surprisals(binned)).selectExpr(
        "order_id",
        "customer_id",
        f"{' + '.join(SIGNALS)} AS score",
        f"greatest({reasons_sql}).signal AS main_reason",
    )
    return ordered_scan(
        scored, [], [-col("score"), "order_id"], running={"suspicion_rank": lit(1)}
    )


def _compute_surprisals(binned: DataFrame) -> dict[str, Column]:
    """Return an expression per signal that maps a row's bin to its surprisal.

    Bins are logarithmic, so each collected histogram has at most a few thousand entries.
    """
    counts = (
        binned.unpivot([], list(SIGNALS), "signal", "bin")
        .groupBy("signal", "bin")
        .count()
        .collect()
    )
    surprisals = {}
    for name in SIGNALS:
        histogram = {
            bin_index: count for signal, bin_index, count in counts if signal == name
        } or {0: 1}
        tail_counts = np.bincount(list(histogram), list(histogram.values()))[
            ::-1
        ].cumsum()[::-1]
        literals_sql = ", ".join(
            f"{surprisal}D" for surprisal in np.log(tail_counts[0] / tail_counts)
        )
        surprisals[name] = expr(f"array({literals_sql})[{name}]")
    return surprisals


def _build_order_profiles(
    orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per order with basket, payment and customer history aggregates."""
    item_rows = items.distinct().selectExpr(
        "order_id", "price", "freight_value", "1 AS item"
    )
    payment_rows = deduplicate_payments(payments).selectExpr(
        "order_id", "payment_value", "1 AS payment"
    )
    order_totals = (
        union_all([item_rows, payment_rows])
        .groupBy("order_id")
        .agg(
            F.count("item").alias("n_items"),
            count_if(col("price") <= 0).alias("n_free"),
            F.max(finite_or_null("price")).alias("top_price"),
            (total("price") + total("freight_value")).alias("due"),
            F.count("payment").alias("n_payments"),
            total("payment_value").alias("paid"),
            total(expr("IF(payment_value < 0, -payment_value, 0)")).alias("refunded"),
        )
    )
    deduped_orders = deduplicate_orders(orders).select(
        "order_id", "customer_id", truncate_to_day("order_date").alias("day")
    )
    profiles = materialize(deduped_orders.join(order_totals, "order_id", "left"))

    daily_counts = profiles.groupBy("customer_id", "day").agg(
        F.count("*").alias("orders_that_day")
    )
    known_customers = customers.selectExpr("customer_id", "true AS is_known")
    customer_stats = (
        union_all([profiles.select("customer_id", "due"), known_customers])
        .groupBy("customer_id")
        .agg(
            F.count("due").alias("buyer_orders"),
            F.sum("due").alias("buyer_spend"),
            F.max("is_known").alias("is_known"),
        )
    )
    return lookup_join(
        lookup_join(profiles, daily_counts, ["customer_id", "day"]),
        customer_stats,
        "customer_id",
    )
