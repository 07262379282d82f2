"""Streaming jobs that incrementally update the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.gold import add_payments_to_totals
from cartlake.plans.lake import DataLake
from cartlake.plans.silver import (
    enrich_items,
    count_fact_rows_per_order,
    build_order_context,
)
from cartlake.session import with_defaults
from cartlake.sinks.scratch import SORTED_BUCKETS_CONF, materialize_bucketed
from cartlake.sinks.table import Batch, Table
from cartlake.sources.catalog import ITEMS, PAYMENTS, PRODUCTS, SourceTables
from cartlake.streaming.job import StreamJob
from cartlake.streaming.touched import filter_by_batch_keys


class BronzeIngest(StreamJob):
    """Ingests a stream of uploads. A file's records are replaced only by a later upload with the same file name."""

    name = "bronze_ingest"
    inputs = {"csv_uploads": ("upload_id", "file_name", "content")}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.bronze = DataLake(spark, root).bronze

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.bronze.ingest(batch_df)

    def result(self) -> DataFrame:
        return self.bronze.load_report()

    def updated_tables(self) -> list[Table]:
        return [self.bronze.stored]


class SilverAppend(StreamJob):
    """Appends fact rows for a stream of order items. The static tables are joined and bucketed once, not per batch."""

    name = "silver_append"
    inputs = {ITEMS.export: ITEMS.columns}

    def __init__(self, spark: SparkSession, root: str, sources: SourceTables):
        super().__init__(spark, root)
        self.silver = Table(spark, f"{root}/current/fact_orders")
        self._products = materialize_bucketed(
            sources.products.select(*PRODUCTS.columns),
            "product_id",
            sources.products.count(),
        )
        context = build_order_context(
            sources.orders, sources.customers, sources.payments
        )
        self._context = materialize_bucketed(
            context, "order_id", sources.orders.count()
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        products = filter_by_batch_keys(self._products, batch_df, "product_id")
        context = filter_by_batch_keys(self._context, batch_df, "order_id")
        self.silver.append(enrich_items(batch_df, products, context), batch)

    def result(self) -> DataFrame:
        return self.silver.read()

    def updated_tables(self) -> list[Table]:
        return [self.silver]


class GoldRevenue(StreamJob):
    """Adds streamed payments to the revenue per state. A batch's per-order totals are shuffled to the order buckets."""

    name = "gold_revenue"
    inputs = {PAYMENTS.export: PAYMENTS.columns}

    def __init__(self, spark: SparkSession, root: str, sources: SourceTables):
        super().__init__(spark, root)
        self.gold = DataLake(spark, root).gold
        self._order_rows = materialize_bucketed(
            count_fact_rows_per_order(sources), "order_id", sources.orders.count()
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        order_row_counts = filter_by_batch_keys(
            self._order_rows, batch_df, "order_id", keep_buckets=True
        )
        with with_defaults(order_row_counts.sparkSession, SORTED_BUCKETS_CONF):
            add_payments_to_totals(self.gold, batch_df, order_row_counts, batch)

    def result(self) -> DataFrame:
        return self.gold.read()
