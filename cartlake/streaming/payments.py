"""Streaming jobs for payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    when,
)

from cartlake.functions.amounts import positive_or_null, total
from cartlake.functions.text import normalize_label
from cartlake.functions.times import (
    truncate_to_hour,
    parse_time,
    seconds_between,
    time_bucket,
)
from cartlake.operators.joins import lookup_join
from cartlake.plans.entities import deduplicate_payments
from cartlake.session import with_defaults
from cartlake.sinks.scratch import SHUFFLE_CLEANUP_CONF, workspace
from cartlake.sinks.table import Batch, Table
from cartlake.sources.catalog import ORDERS, PAYMENTS
from cartlake.streaming.job import StreamJob
from cartlake.streaming.touched import build_slot_key_filter

PAYMENT_TERM_SECONDS = 72 * 3600


class HourlyPayments(StreamJob):
    """Aggregates deduplicated payments by hour and type. Late payments count toward the hour they were paid in."""

    name = "hourly_payments"
    inputs = {PAYMENTS.export: ("*",)}
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.totals = Table(spark, f"{root}/gold/hourly_payments")

    def events(self, payments: DataFrame) -> DataFrame:
        # The state store compares keys bytewise, so normalize signed zeros and NaNs.
        normalized = payments.withColumn(
            "payment_value", expr("nanvl(payment_value + 0D, double('NaN'))")
        )
        return (
            deduplicate_payments(normalized.filter("paid_at IS NOT NULL"))
            .groupBy(
                truncate_to_hour("paid_at").alias("hour_start"),
                normalize_label("payment_type").alias("payment_type"),
            )
            .agg(
                count("*").alias("n_payments"),
                total("payment_value").alias("paid_value"),
            )
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.totals.replace_keys(batch_df, ["hour_start", "payment_type"])

    def result(self) -> DataFrame:
        return self.totals.read()

    def updated_tables(self) -> list[Table]:
        return [self.totals]


class PaymentMatch(StreamJob):
    """Matches a stream of orders with a stream of payments; either side may arrive arbitrarily late.

    A stream-stream join cannot emit unpaid orders without a watermark, and produces a cross product per order id.
    Both streams are therefore appended to one timeline table, split into time buckets (``slot``) of one payment term.
    Each batch recomputes matches only for the (order, slot) pairs it adds events to.
    """

    name = "payment_match"
    inputs = {
        ORDERS.export: ORDERS.columns,
        PAYMENTS.export: (*PAYMENTS.columns, "paid_at"),
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.matches = Table(spark, f"{root}/silver/payment_matches")
        self._timeline = Table(
            spark, f"{self._home}/timeline", sort_by=["slot", "order_id"]
        )

    def events(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        """Union orders and payments, replicating each payment to the previous slot, which may contain its purchase."""
        slot = time_bucket("at", PAYMENT_TERM_SECONDS)
        order_events = orders.select(
            "order_id",
            parse_time("order_purchase_timestamp").alias("at"),
            expr("false AS paid"),
        )
        positive_payments = payments.filter(
            positive_or_null("payment_value").isNotNull()
        )
        payment_events = positive_payments.selectExpr(
            "order_id", "paid_at AS at", "true AS paid"
        )
        slots = when(col("paid"), array(slot - 1, slot)).otherwise(array(slot))
        return (
            order_events.union(payment_events)
            .dropna()
            .withColumn("slot", explode(slots))
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._timeline.append(batch_df.distinct(), batch)
        affected_events = self._timeline.last_appended()
        history = self._timeline.appended_earlier()
        with workspace(self._spark) as materialize, with_defaults(
            self._spark, SHUFFLE_CLEANUP_CONF
        ):
            if history is not None:
                slot_keys = materialize(
                    affected_events.select("order_id", "slot").distinct()
                )
                pruned_history = history.filter(
                    build_slot_key_filter(slot_keys, "order_id")
                )
                affected_events = affected_events.unionByName(
                    lookup_join(
                        pruned_history, slot_keys, ["order_id", "slot"], "left_semi"
                    )
                )
            self.matches.replace_keys(
                match_first_payments(affected_events),
                ["order_id", "order_date"],
                batch=batch,
            )

    def result(self) -> DataFrame:
        return self.matches.read()

    def updated_tables(self) -> list[Table]:
        return [self.matches, self._timeline]


def match_first_payments(timeline: DataFrame) -> DataFrame:
    """Return the first payment within the payment term, if any, for each distinct order id and purchase time.

    One branch searches the minute of the purchase and another the first payment of each later minute, which spreads
    a skewed order id across tasks. Both branches reuse one shuffle, so the timeline is scanned once.
    """
    key_cols = ["order_id", "slot"]
    # Keep the minute non-nullable, or the join would add a null filter to only one branch and prevent exchange reuse.
    minute = coalesce(time_bucket("at", 60), lit(0))
    partitioned = (
        timeline.filter("at IS NOT NULL")
        .withColumn("minute", minute)
        .repartition(*key_cols, "minute")
    )

    paid_at = expr("IF(paid, at, NULL)")
    placed_at = expr("IF(paid, NULL, at)")
    minute_window_desc = Window.partitionBy(*key_cols, "minute").orderBy(
        desc("at"), desc("paid")
    )
    windowed = partitioned.select(
        "*",
        F.min(paid_at).over(minute_window_desc).alias("soon"),
        count(placed_at).over(minute_window_desc).alias("n_placed"),
        lag(placed_at)
        .over(minute_window_desc)
        .eqNullSafe(col("at"))
        .alias("is_repeat"),
        lead("at").over(minute_window_desc).isNull().alias("opens_minute"),
    )
    same_minute_matches = windowed.filter("NOT paid AND NOT is_repeat").select(
        *key_cols, "minute", "at", "soon"
    )

    later_minutes_window = (
        Window.partitionBy(*key_cols)
        .orderBy(desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_per_minute = windowed.filter("opens_minute").withColumn(
        "later", F.min("soon").over(later_minutes_window)
    )
    later_minute_matches = first_per_minute.filter("n_placed > 0").select(
        *key_cols, "minute", "later"
    )

    purchases = same_minute_matches.join(
        later_minute_matches, [*key_cols, "minute"]
    ).withColumn("next", coalesce("soon", "later"))
    is_within_term = seconds_between("at", "next") <= PAYMENT_TERM_SECONDS
    return purchases.select(
        "order_id",
        col("at").alias("order_date"),
        when(is_within_term, col("next")).alias("first_paid_at"),
        when(is_within_term, "paid").otherwise("unpaid").alias("status"),
    )
