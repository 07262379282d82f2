"""Streaming jobs for orders and order changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from cartlake.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    time_bucket,
    utc_literal,
)
from cartlake.operators.joins import lookup_join, union_all
from cartlake.plans.changes import filter_valid_changes, get_latest_changes
from cartlake.plans.silver import with_order_date
from cartlake.sinks.scratch import workspace
from cartlake.sinks.table import Batch, Table
from cartlake.sources.catalog import ORDERS
from cartlake.streaming.job import StreamJob
from cartlake.streaming.touched import build_slot_key_filter

OPEN_STATUSES = ("created", "approved", "shipped")
STALL_TIMEOUT_SECONDS = 120 * 3600
SESSION_GAP_SECONDS = 30 * 60


class OrderState(StreamJob):
    """Maintains the current state of every changed order from an out-of-order CDC stream.

    The state store keeps each order's latest change, including deletes, so a stale upsert cannot restore a deleted order.
    """

    name = "order_state"
    inputs = {"order_changes": ("*",)}
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.states = Table(spark, f"{root}/current/order_states")

    def events(self, changes: DataFrame) -> DataFrame:
        state_cols = (
            "order_id",
            "change_id",
            "customer_id",
            "order_status",
            "changed_at",
        )
        return get_latest_changes(changes).selectExpr(
            *state_cols, "change_type = 'delete' AS is_delete"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.states.merge(batch_df, ["order_id"], "is_delete")

    def result(self) -> DataFrame:
        return self.states.read()

    def updated_tables(self) -> list[Table]:
        return [self.states]


class StalledOrders(StreamJob):
    """Raises alerts for open orders that had no change for five days.

    The clock is the maximum event time seen; event-time timeouts would need a watermark, which drops late changes.
    Each batch re-evaluates the orders it contains, retracting alerts that a late change invalidates, as well as
    inactive orders whose deadline expires as the clock advances.

    Changes are aggregated per order and five-day time bucket (``slot``), as only the first timestamp and last change
    matter. The state store holds these and, under the null slot, each order's list of slots, which indexes its history.
    """

    name = "stalled_orders"
    inputs = {
        "order_changes": (
            "change_id",
            "order_id",
            "change_type",
            "order_status",
            "changed_at",
        )
    }
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.alerts = Table(spark, f"{root}/gold/stalled_orders")
        self._history = Table(
            spark, f"{self._home}/history", sort_by=["slot", "order_id"]
        )
        self._clock = Table(spark, f"{self._home}/clock")

    def events(self, changes: DataFrame) -> DataFrame:
        can_stall = f"change_type = 'upsert' AND order_status IN {OPEN_STATUSES}"
        deadline = f"IF({can_stall}, changed_at + INTERVAL {STALL_TIMEOUT_SECONDS} SECONDS, NULL) AS deadline"
        event_slot = time_bucket("changed_at", STALL_TIMEOUT_SECONDS)
        keyed_changes = filter_valid_changes(changes).withColumn(
            "slot", explode(array(event_slot, lit(None)))
        )
        return keyed_changes.groupBy("order_id", "slot").agg(
            F.min("changed_at").alias("first_at"),
            expr(
                f"max(struct(changed_at, change_id, order_status, {deadline})) AS last"
            ),
            collect_set(event_slot).alias("slots"),
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with workspace(self._spark) as materialize:
            updates = materialize(batch_df)
            self._history.append(
                updates.filter("slot IS NOT NULL").drop("slots"), batch
            )
            previous_time, current_time = self._advance_clock(updates, batch)

            history = self._history.read()
            in_expiring_slots = col("slot").between(
                time_bucket(previous_time, STALL_TIMEOUT_SECONDS) - 1,
                time_bucket(current_time, STALL_TIMEOUT_SECONDS) - 1,
            )
            expired = history.filter(
                in_expiring_slots
                & col("last.deadline").between(previous_time, current_time)
            )
            # If an earlier batch delivered a successor to an expired change, it is in the same slot or the next.
            slot_keys = expired.selectExpr(
                "order_id", "explode(array(slot, slot + 1)) AS slot"
            )
            slot_keys = materialize(
                slot_keys.union(updates.select("order_id", explode("slots"))).distinct()
            )
            affected_history = lookup_join(
                history.filter(build_slot_key_filter(slot_keys, "order_id")),
                slot_keys,
                ["order_id", "slot"],
                "left_semi",
            )
            self.alerts.replace_keys(
                _build_stall_alerts(affected_history, current_time),
                ["order_id", "slot"],
                clear=slot_keys,
                batch=batch,
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("slot")

    def updated_tables(self) -> list[Table]:
        return [self.alerts, self._history]

    def _advance_clock(self, updates: DataFrame, batch: Batch) -> list[Column]:
        """Update the stored maximum event time and return its values before and after the batch."""
        times = updates.selectExpr(
            "CAST(NULL AS timestamp_ntz) AS before", "last.changed_at AS now"
        )
        if self._clock.exists():
            times = times.union(self._clock.read().select("now", "now"))
        self._clock.overwrite(
            times.selectExpr("max(before) AS before", "max(now) AS now"), batch
        )
        return [
            utc_literal(time)
            for time in self._clock.read()
            .selectExpr("string(before)", "string(now)")
            .first()
        ]


def _build_stall_alerts(history: DataFrame, current_time: Column) -> DataFrame:
    slot_summaries = history.groupBy("order_id", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last").alias("last")
    )
    resumed_at = (
        lead("first_at")
        .over(Window.partitionBy("order_id").orderBy("slot"))
        .alias("resumed_at")
    )
    candidates = slot_summaries.select(
        "last.change_id",
        "order_id",
        "last.order_status",
        "last.deadline",
        resumed_at,
        "slot",
    )
    return candidates.filter(col("deadline") < coalesce("resumed_at", current_time))


class CustomerSessions(StreamJob):
    """Groups each customer's orders into sessions with a 30-minute inactivity gap.

    Without a watermark, ``session_window`` would re-emit all sessions in every batch. Instead, new orders are merged
    as intervals with nearby stored sessions, so a late order can extend or merge sessions. A session is stored once
    per day it covers (``slot``), so a batch reads only the days around its own orders.
    """

    name = "customer_sessions"
    inputs = {ORDERS.export: ORDERS.columns}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.sessions = Table(
            spark, f"{root}/silver/customer_sessions", sort_by=["slot", "customer_id"]
        )

    def events(self, orders: DataFrame) -> DataFrame:
        return (
            with_order_date(orders)
            .select("order_id", "customer_id", "order_date")
            .dropna()
            .dropDuplicates()
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with workspace(self._spark) as materialize:
            bound_exprs = ("order_date AS session_start", "order_date AS session_end")
            intervals = materialize(
                batch_df.selectExpr("customer_id", *bound_exprs, "1L AS n_orders")
            )
            nearby_sessions = intervals.limit(0)
            if self.sessions.exists():
                slot_keys = materialize(
                    _explode_by_day(intervals, SESSION_GAP_SECONDS)
                    .select("customer_id", "slot")
                    .distinct()
                )
                stored_sessions = self.sessions.read(
                    keys=build_slot_key_filter(slot_keys, "customer_id")
                )
                nearby_sessions = materialize(
                    lookup_join(
                        stored_sessions, slot_keys, ["customer_id", "slot"], "left_semi"
                    )
                    .drop("slot")
                    .distinct()
                )
            merged_sessions = _explode_by_day(
                merge_sessions(union_all([intervals, nearby_sessions]))
            )
            self.sessions.replace_keys(
                merged_sessions,
                ["customer_id", "slot", "session_start"],
                _explode_by_day(nearby_sessions),
                batch,
            )

    def result(self) -> DataFrame:
        return self.sessions.read(
            keys=col("slot") == time_bucket("session_start", SECONDS_PER_DAY)
        ).drop("slot")

    def updated_tables(self) -> list[Table]:
        return [self.sessions]


def _explode_by_day(intervals: DataFrame, margin_seconds: int = 0) -> DataFrame:
    margin = expr(f"INTERVAL {margin_seconds} SECONDS")
    day_bounds = (
        time_bucket(time, SECONDS_PER_DAY)
        for time in (col("session_start") - margin, col("session_end") + margin)
    )
    return intervals.withColumn("slot", explode(sequence(*day_bounds)))


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each customer's intervals that overlap or are at most one session gap apart.

    Intervals that start in the same 30-minute bucket always share a session, so they are pre-aggregated. This limits
    the window to 48 rows per customer and day, even for a hot key with a third of all orders.
    """
    session_aggs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_orders").alias("n_orders"),
    )
    pre_aggregated = intervals.groupBy(
        "customer_id", time_bucket("session_start", SESSION_GAP_SECONDS).alias("slot")
    ).agg(*session_aggs)
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    previous_max_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = pre_aggregated.withColumn(
        "opens",
        seconds_between(previous_max_end, "session_start") > SESSION_GAP_SECONDS,
    )
    sessionized = flagged.withColumn("session", count_if("opens").over(customer_window))
    return (
        sessionized.groupBy("customer_id", "session").agg(*session_aggs).drop("session")
    )
