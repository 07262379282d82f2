"""Load monitoring: late-arriving data, volume anomalies and changes introduced by a refresh."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lit,
    percentile,
    sequence,
    weekday,
    when,
)

from cartlake.functions.amounts import total
from cartlake.functions.times import truncate_to_day, truncate_to_month, parse_time
from cartlake.sinks.scratch import materialize


def compute_arrival_lags(payments: DataFrame) -> DataFrame:
    """Aggregate payments by month and ``lag_days``, the calendar days between payment and first load.

    ``arrived_share`` is the cumulative fraction of the month's payments loaded within that lag. Use it to decide
    how long to wait before reporting a month, and to size the backfill lookback window.
    """
    timestamped = payments.dropna(subset=["paid_at", "loaded_at"])
    first_loads = timestamped.groupBy(*timestamped.drop("loaded_at").columns).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    lag_days = datediff(truncate_to_day("loaded_at"), truncate_to_day("paid_at"))
    lag_totals = first_loads.groupBy(
        truncate_to_month("paid_at").alias("paid_month"), lag_days.alias("lag_days")
    ).agg(count("*").alias("n_payments"), total("payment_value").alias("paid_value"))
    month_window = Window.partitionBy("paid_month")
    cumulative_count = F.sum("n_payments").over(month_window.orderBy("lag_days"))
    return lag_totals.withColumn(
        "arrived_share", cumulative_count / F.sum("n_payments").over(month_window)
    )


def detect_volume_anomalies(
    orders: DataFrame,
    as_of: str | None = None,
    n_weeks: int = 4,
    min_ratio: float = 1.5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Flag days whose order row count spikes (a sale or duplicate load) or drops (an outage or missed load).

    The baseline is the median for the same weekday over the previous ``n_weeks``. To limit false positives at both
    high and low volumes, a day must deviate by more than a factor of ``min_ratio`` and by more than ``z_threshold``
    Poisson standard deviations. The date range ends at ``as_of``, the last day expected to be loaded. If omitted,
    it ends at the last day with rows, so an ongoing outage is not detected.
    """
    order_days = orders.select(
        truncate_to_day(parse_time("order_purchase_timestamp")).alias("order_day")
    )
    observed_counts = materialize(
        order_days.groupBy("order_day").agg(count("*").alias("n_rows"))
    ).dropna()
    last_day = F.max("order_day")
    if as_of:
        last_day = truncate_to_day(lit(as_of))
        observed_counts = observed_counts.filter(col("order_day") <= last_day)
    date_range = observed_counts.select(
        sequence(F.min("order_day"), last_day).alias("days")
    )
    date_spine = date_range.selectExpr("explode(days) AS order_day", "0L AS n_rows")
    daily_counts = (
        observed_counts.union(date_spine)
        .groupBy("order_day")
        .agg(F.sum("n_rows").alias("n_rows"))
    )

    lookback_window = (
        Window.partitionBy("weekday").orderBy("order_day").rowsBetween(-n_weeks, -1)
    )
    baseline = when(
        count("*").over(lookback_window) == n_weeks,
        percentile("n_rows", 0.5).over(lookback_window),
    )
    with_baseline = daily_counts.withColumn("weekday", weekday("order_day")).withColumn(
        "usual_rows", baseline
    )
    anomalies = with_baseline.filter(
        f"greatest(n_rows, usual_rows) > {min_ratio} * least(n_rows, usual_rows)"
        f" AND abs(n_rows - usual_rows) > {z_threshold} * sqrt(usual_rows + 1)"
    )
    return anomalies.selectExpr(
        "order_day",
        "n_rows",
        "usual_rows",
        "IF(n_rows > usual_rows, 'spike', 'drop') AS alert",
    )


def find_changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two silver snapshots and label each order whose fact rows differ as ``entered``, ``left`` or ``changed``.

    Payment totals are compared to six decimal places, since recomputed sums can differ by floating-point error.
    """
    combined = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    row_counts = (
        combined.withColumn("payment_value", expr("rint(payment_value * 1e6)"))
        .groupBy(*before.columns)
        .agg(
            expr("count_if(NOT is_after) AS n_before"),
            expr("count_if(is_after) AS n_after"),
        )
    )
    order_diffs = row_counts.groupBy("order_id").agg(
        F.sum("n_before").alias("rows_before"),
        F.sum("n_after").alias("rows_after"),
        expr("bool_or(n_before != n_after) AS differs"),
    )
    change_expr = "CASE WHEN rows_before = 0 THEN 'entered' WHEN rows_after = 0 THEN 'left' ELSE 'changed' END AS change"
    return order_diffs.filter("differs").selectExpr(
        "order_id", change_expr, "rows_before", "rows_after"
    )
