"""Entry points that backfill the streaming jobs from a directory of exports.

Each table is replayed in batches, ordered by arrival time where available. The job stops after every batch
and resumes from its checkpoint for the next. The result is read from the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import tuned
from cartlake.sinks.scratch import new_scratch_path
from cartlake.sources.exports import read_sources
from cartlake.streaming.layers import BronzeIngest, GoldRevenue, SilverAppend
from cartlake.streaming.orders import CustomerSessions, OrderState, StalledOrders
from cartlake.streaming.payments import HourlyPayments, PaymentMatch


@tuned
def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files into bronze as they arrive. A re-uploaded file replaces its earlier records."""
    return BronzeIngest(spark, new_scratch_path(spark, "lake")).backfill(data_dir)


@tuned
def stream_silver_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order items as they arrive and append them to silver exactly once."""
    return SilverAppend(
        spark, new_scratch_path(spark, "lake"), read_sources(spark, data_dir)
    ).backfill(data_dir)


@tuned
def stream_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gold revenue per state as payments arrive."""
    return GoldRevenue(
        spark, new_scratch_path(spark, "lake"), read_sources(spark, data_dir)
    ).backfill(data_dir)


@tuned
def stream_hourly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by hour and type from a stream with duplicate and late rows."""
    return HourlyPayments(spark, new_scratch_path(spark, "lake")).backfill(data_dir)


@tuned
def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the order stream with the payment stream and report which orders were paid within 72 hours."""
    return PaymentMatch(spark, new_scratch_path(spark, "lake")).backfill(data_dir)


@tuned
def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of every changed order from an out-of-order CDC stream."""
    return OrderState(spark, new_scratch_path(spark, "lake")).backfill(data_dir)


@tuned
def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when an open order has no change for five days."""
    return StalledOrders(spark, new_scratch_path(spark, "lake")).backfill(data_dir)


@tuned
def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's orders into shopping sessions as they arrive."""
    return CustomerSessions(spark, new_scratch_path(spark, "lake")).backfill(data_dir)
