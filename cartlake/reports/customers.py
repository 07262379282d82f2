"""Customer reports: RFM scoring, cohort analysis and time between purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    first,
    lit,
    months_between,
)

from cartlake.functions.amounts import cents, total
from cartlake.functions.times import (
    truncate_to_day,
    days_between,
    truncate_to_month,
    parse_time,
)
from cartlake.operators.ordering import ordered_scan
from cartlake.operators.quantiles import nearest_rank, rank_distinct_values
from cartlake.plans.entities import deduplicate_orders
from cartlake.sinks.scratch import materialize


def rfm_metrics(facts: DataFrame) -> DataFrame:
    """Compute each customer's recency in days, order count and total spend in cents.

    Recency is measured from the customer's last order to the latest order across all customers.
    """
    orders = (
        facts.filter("order_date IS NOT NULL")
        .groupBy("customer_id", "order_id")
        .agg(
            F.max(truncate_to_day("order_date")).alias("day"),
            F.max("payment_value").alias("paid"),
        )
    )
    profiles = orders.groupBy("customer_id").agg(
        F.max("day").alias("day"),
        count("*").alias("frequency"),
        F.sum(cents("paid")).alias("monetary_cents"),
    )
    profiles = materialize(profiles)
    recency = datediff(profiles.agg(F.max("day")).scalar(), "day")
    return profiles.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary_cents"
    )


def rfm_scores(facts: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by quintile, where 5 is best.

    Each score is 1 plus the number of quintile boundaries strictly exceeded. Only the twelve boundaries are
    needed for scoring, which avoids sorting the customers.
    """
    profiles = rfm_metrics(facts)
    metric_exprs = {
        "r_score": "-bigint(recency_days)",
        "f_score": "frequency",
        "m_score": "monetary_cents",
    }
    stack_args = ", ".join(
        f"'{score}', {metric}" for score, metric in metric_exprs.items()
    )
    ranked = rank_distinct_values(
        profiles.selectExpr(f"stack(3, {stack_args}) AS (score, value)"),
        ["score"],
        "value",
    )
    quintiles = dict(
        ranked.groupBy("score")
        .agg(array(*map(nearest_rank, (20, 40, 60, 80))))
        .collect()
    )
    scores = {
        score: sum(
            ((expr(metric) > bound).cast("int") for bound in quintiles.get(score, [])),
            lit(1),
        )
        for score, metric in metric_exprs.items()
    }
    return profiles.withColumns(scores)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by first purchase month."""
    purchases = orders.select(
        "customer_id",
        truncate_to_month(parse_time("order_purchase_timestamp")).alias("month"),
    )
    # The collected set is bounded by the number of calendar months, regardless of a customer's order count.
    histories = (
        purchases.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(collect_set("month").alias("months"), F.min("month").alias("cohort_month"))
    )
    active_months = histories.select("cohort_month", explode("months").alias("month"))
    active_counts = active_months.groupBy("cohort_month", "month").agg(
        count("*").alias("active_customers")
    )
    with_cohort_size = active_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_cohort_size.selectExpr(
        "cohort_month",
        "int(months_between(month, cohort_month)) AS months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
    )


def cohort_value(facts: DataFrame) -> DataFrame:
    """Compute monthly revenue and cumulative revenue per customer for cohorts defined by first purchase month."""
    orders = (
        facts.filter("order_date IS NOT NULL")
        .groupBy("customer_id", "order_id")
        .agg(
            F.min(truncate_to_month("order_date")).alias("month"),
            F.max("payment_value").alias("paid"),
        )
    )
    # Pre-aggregate by month to bound the window partition size, regardless of a customer's order count.
    monthly_spend = orders.groupBy("customer_id", "month").agg(
        total("paid").alias("paid")
    )
    cohorts = monthly_spend.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_revenue = cohorts.groupBy("cohort_month", "month").agg(
        count("*").alias("active"), F.sum("paid").alias("paid")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    cohort_size = first("active").over(cohort_window)
    return cohort_revenue.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        col("paid").alias("revenue"),
        (F.sum("paid").over(cohort_window) / cohort_size).alias("value_per_customer"),
    )


def purchase_gaps(orders: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically and compute the days since the previous order."""
    purchases = deduplicate_orders(
        orders.select("order_id", "customer_id", "order_purchase_timestamp")
    ).dropna()
    sort_cols = ["order_date", "order_id"]
    numbered = ordered_scan(
        purchases,
        ["customer_id"],
        sort_cols,
        running={"order_number": lit(1)},
        neighbors=sort_cols,
    )
    return numbered.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_number",
        col("previous.order_id").alias("previous_order_id"),
        days_between("previous.order_date", "order_date").alias("gap_days"),
    )
