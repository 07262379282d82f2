"""Top-down forecast of daily orders per state.

Most states have too few orders to estimate their own seasonality. Weekly seasonality and trend are therefore fitted
on the total across states, which is then allocated by each state's recent share of orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    date_add,
    datediff,
    expr,
    lit,
    percentile,
    try_divide,
)

from cartlake.functions.times import truncate_to_day
from cartlake.reports.delivery import build_deliveries
from cartlake.sinks.scratch import materialize

HALF_LIFE_DAYS = 180

_DECAY_WEIGHT_SQL = f"pow(0.5, -day / {HALF_LIFE_DAYS})"


def forecast_orders(
    orders: DataFrame, customers: DataFrame, start_date: str, n_days: int = 28
) -> DataFrame:
    """Return ``predicted_orders`` and ``actual_orders`` for ``n_days`` from ``start_date``, trained on earlier days.

    The prediction is the median of a Poisson distribution, which minimizes the expected absolute error.
    """
    start = lit(start_date).cast("date")
    day_offset = datediff(truncate_to_day("order_date"), start)
    order_days = build_deliveries(orders, customers).select(
        "customer_state", day_offset.alias("day")
    )
    daily_counts = materialize(
        order_days.dropna()
        .groupBy("customer_state", "day")
        .agg(count("*").alias("orders"))
    )
    history = daily_counts.filter("day < 0")

    weighted_orders = expr(f"sum(orders * {_DECAY_WEIGHT_SQL})")
    state_totals = history.groupBy("customer_state").agg(
        weighted_orders.alias("recent")
    )
    horizon = state_totals.select(
        "customer_state",
        try_divide("recent", history.agg(weighted_orders).scalar()).alias("share"),
        expr(f"explode(sequence(0, {n_days - 1})) AS day"),
    )
    with_trend = horizon.selectExpr("*", "pmod(day, 7) AS weekday").join(
        _fit_weekday_trends(history), "weekday", "left"
    )
    expected = with_trend.selectExpr(
        "customer_state", "day", "greatest(share * (level + slope * day), 0.01) AS mean"
    )
    return expected.join(daily_counts, ["customer_state", "day"], "left").select(
        "customer_state",
        date_add(start, "day").alias("forecast_day"),
        coalesce("orders", lit(0)).alias("actual_orders"),
        expr(
            "double(greatest(floor(mean + 1 / 3 - 0.02 / mean), 0)) AS predicted_orders"
        ),
    )


def _fit_weekday_trends(history: DataFrame) -> DataFrame:
    """Fit a weighted least-squares trend to each weekday's totals, clipping spikes caused by short promotions."""
    calendar = history.selectExpr("min(day) AS first").selectExpr(
        "explode(sequence(first, -1)) AS day", "0L AS orders"
    )
    totals = (
        history.select("day", "orders")
        .union(calendar)
        .groupBy("day")
        .agg(F.sum("orders").alias("orders"))
    )
    weekday_window = Window.partitionBy("weekday").orderBy("day").rowsBetween(-2, 2)
    rolling_median = percentile("orders", 0.5).over(weekday_window)
    observations = totals.withColumn("weekday", expr("pmod(day, 7)")).withColumn(
        "usual", rolling_median
    )
    terms = {"x": "day", "y": "y", "xx": "pow(day, 2)", "xy": "day * y"}
    moments = (
        observations.selectExpr(
            "weekday",
            "day",
            "least(orders, usual + 3 * sqrt(usual + 1)) AS y",
            f"{_DECAY_WEIGHT_SQL} AS weight",
        )
        .groupBy("weekday")
        .agg(
            *(
                expr(f"sum(weight * {term}) / sum(weight) AS mean_{name}")
                for name, term in terms.items()
            )
        )
    )
    # A ridge term of one week squared shrinks the slope toward zero when a weekday has only one or two observations.
    with_slope = moments.selectExpr(
        "*",
        "(mean_xy - mean_x * mean_y) / (mean_xx - mean_x * mean_x + 7 * 7) AS slope",
    )
    return with_slope.selectExpr("weekday", "mean_y - slope * mean_x AS level", "slope")
