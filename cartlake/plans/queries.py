"""Jobs that build the medallion layers from a folder of exports.

Jobs that write tables do so under ``root``, or in the shared scratch folder if none is given, and return the data
read back from there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from cartlake.functions.amounts import total
from cartlake.operators.batches import arrived_before, split_into_batches
from cartlake.operators.joins import lookup_join, union_all
from cartlake.plans import changes, erasure, gold, silver
from cartlake.plans.lake import DataLake
from cartlake.plans.raw import describe_objects
from cartlake.plans.star import SalesStarSchema
from cartlake.session import tuned
from cartlake.sinks.scratch import materialize, new_scratch_path
from cartlake.sinks.table import Batch, Table
from cartlake.sources.documents import DocumentStore
from cartlake.sources.exports import (
    read_sources,
    read_sources_with_all_columns,
    read_table,
    read_tables,
)


def _root(spark: SparkSession, root: str | None) -> str:
    return root or new_scratch_path(spark, "lake")


def _build_lake_with_raw(
    spark: SparkSession, data_dir: str, root: str | None
) -> DataLake:
    lake = DataLake(spark, _root(spark, root))
    lake.ingest_datalake(read_table(spark, data_dir, "csv_uploads"))
    return lake


def _build_lake_with_silver(
    spark: SparkSession, data_dir: str, root: str | None
) -> DataLake:
    """Create a lake and build its silver table directly from the five exports, in place of bronze."""
    lake = DataLake(spark, _root(spark, root))
    lake.silver.overwrite(silver.fact_orders(read_sources(spark, data_dir)))
    return lake


@tuned
def land_raw_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land the latest upload of every source file and list the stored objects with size and checksum."""
    return describe_objects(_build_lake_with_raw(spark, data_dir, root).raw)


@tuned
def bronze_full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reload the five bronze tables from the landed files and return all their records."""
    lake = _build_lake_with_raw(spark, data_dir, root)
    lake.ingest_bronze()
    return lake.bronze.tables().stacked()


@tuned
def bronze_rejected_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load bronze and list the quarantined records with their location and reason, so they can be fixed upstream."""
    lake = _build_lake_with_raw(spark, data_dir, root)
    lake.ingest_bronze()
    return lake.bronze.rejected().drop("cells")


@tuned
def bronze_document_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the source tables as schemaless documents and read them back with the declared schemas."""
    store = DocumentStore(spark, f"{_root(spark, root)}/documents")
    store.replace(read_sources_with_all_columns(spark, data_dir))
    return store.scan().stacked()


@tuned
def payments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per order, including orders that are excluded from silver."""
    return silver.aggregate_payments_by_order(
        read_table(spark, data_dir, "order_payments")
    )


@tuned
def order_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw purchase timestamp string and its parsed value."""
    orders = read_table(spark, data_dir, "shop_orders")
    return silver.with_order_date(orders.select("order_id", "order_purchase_timestamp"))


@tuned
def silver_fact_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the silver fact table: each item joined to its order, product, customer and payment total."""
    return _build_lake_with_silver(spark, data_dir, root).silver.read()


@tuned
def silver_order_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the silver order summary with exactly one row per order, keeping orders that have no join match."""
    summary_table = Table(spark, f"{_root(spark, root)}/silver/order_summary")
    summary_table.overwrite(silver.build_order_summary(read_sources(spark, data_dir)))
    return summary_table.read()


@tuned
def gold_revenue_by_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build silver, aggregate revenue by customer state and publish the totals in a single commit."""
    lake = _build_lake_with_silver(spark, data_dir, root)
    lake.aggregate_gold()
    return lake.gold.read()


@tuned
def gold_read_back(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish gold, then read it as a downstream consumer would and return the top five states by revenue."""
    lake = _build_lake_with_silver(spark, data_dir, root)
    lake.aggregate_gold()
    return gold.validate_and_get_top_states(Table(spark, lake.gold.path))


@tuned
def gold_star_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish a sales star schema and return its facts joined to the customer, product and seller dimensions."""
    star_schema = SalesStarSchema(spark, f"{_root(spark, root)}/gold")
    star_schema.load(
        *read_tables(
            spark,
            data_dir,
            "order_items",
            "shop_orders",
            "customers",
            "products",
            "sellers",
        )
    )
    dim_columns = (
        "customer_id",
        "customer_state",
        "product_id",
        "product_category_name",
        "seller_id",
        "seller_state",
    )
    return star_schema.joined().select(*star_schema.facts.read().columns, *dim_columns)


@tuned
def medallion_end_to_end(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run landing, bronze, silver and gold, from uploaded CSV files to revenue per state."""
    lake = DataLake(spark, _root(spark, root))
    lake.run(read_table(spark, data_dir, "csv_uploads"))
    return lake.gold.read()


@tuned
def medallion_rerun_replaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on each file's first upload, then rerun in place on all uploads to compare the results."""
    uploads = read_table(spark, data_dir, "csv_uploads")
    first_upload_ids = uploads.groupBy("file_name").agg(
        F.min("upload_id").alias("upload_id")
    )
    lake = DataLake(spark, new_scratch_path(spark, "lake"))
    results = []
    for run_number, run_uploads in enumerate(
        [uploads.join(first_upload_ids, "upload_id", "left_semi"), uploads], start=1
    ):
        lake.run(run_uploads)
        row_counts = (
            lake.silver.read()
            .groupBy("customer_state")
            .agg(count("*").alias("fact_rows"))
        )
        state_totals = lookup_join(
            lake.gold.read(), row_counts, "customer_state", match_nulls=True
        )
        results.append(
            materialize(state_totals.withColumn("run_number", lit(run_number)))
        )
    return union_all(results).select(
        "run_number", "customer_state", "fact_rows", "total_revenue"
    )


@tuned
def orders_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Load the exported orders, then merge the change log into them in batches, in arrival order."""
    orders_table = changes.OrdersTable(
        Table(spark, f"{_root(spark, root)}/current/orders")
    )
    orders_table.load(read_table(spark, data_dir, "shop_orders"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "order_changes"), n_batches, "received_at"
    ):
        orders_table.merge(batch)
    return orders_table.current().select(*changes.ORDER_COLUMNS)


@tuned
def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of order statuses from the change log."""
    return changes.build_status_history(read_table(spark, data_dir, "order_changes"))


@tuned
def silver_incremental_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build silver, then apply the change log incrementally by rebuilding only the changed orders."""
    root = _root(spark, root)
    fact_table = Table(spark, f"{root}/current/fact_orders")
    fact_table.overwrite(silver.fact_orders(read_sources(spark, data_dir)))
    orders_table = changes.OrdersTable(Table(spark, f"{root}/current/orders"))
    changes.merge_into_silver(
        fact_table,
        orders_table,
        read_sources(spark, data_dir),
        read_table(spark, data_dir, "order_changes"),
    )
    return fact_table.read()


@tuned
def gold_late_payment_merge(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-12-01"
) -> DataFrame:
    """Publish gold as of a cutoff, merge late-arriving payments, and return revenue per state before and after."""
    tables = read_sources(spark, data_dir)
    is_on_time = arrived_before("loaded_at", cutoff)
    gold_table = Table(spark, new_scratch_path(spark, "revenue_by_state"))
    tables_at_cutoff = tables._replace(payments=tables.payments.filter(is_on_time))
    gold_table.overwrite(
        gold.revenue_by_state(silver.build_order_facts(tables_at_cutoff))
    )
    totals_before = gold_table.read().withColumnRenamed(
        "total_revenue", "revenue_before"
    )
    gold.merge_late_payments(
        gold_table,
        tables,
        tables.payments.filter(~is_on_time),
        Batch("late_payments", 0),
    )
    comparison = lookup_join(
        gold_table.read(), totals_before, "customer_state", match_nulls=True
    )
    return comparison.select("customer_state", "revenue_before", "total_revenue")


@tuned
def silver_month_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: str = "2024-11-05",
    months: Sequence[str] = ("2024-11", "2024-12"),
) -> DataFrame:
    """Write monthly silver partitions as of a cutoff, backfill ``months`` from all payments, and summarize by month."""
    tables = read_sources(spark, data_dir)
    tables_at_cutoff = tables._replace(
        payments=tables.payments.filter(arrived_before("loaded_at", cutoff))
    )
    monthly_table = Table(
        spark,
        f"{_root(spark, root)}/silver/fact_orders_by_month",
        partition_by="order_month",
    )
    monthly_table.overwrite(silver.build_monthly_facts(tables_at_cutoff))
    monthly_table.replace_partitions(silver.build_monthly_facts(tables, months), months)
    return (
        monthly_table.read()
        .groupBy("order_month")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("order_id").alias("n_orders"),
            total("payment_value").alias("payment_total"),
        )
    )


@tuned
def inactive_customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Load all layers, erase customers with no purchase since a cutoff, and report what remains in each table."""
    layers = erasure.ErasableLayers(spark, new_scratch_path(spark, "lake"))
    layers.load(
        {name: read_table(spark, data_dir, name) for name in erasure.BRONZE_TABLES}
    )
    counts_before = materialize(
        layers.inventory().selectExpr("table_name", "n_rows AS rows_before")
    )
    layers.erase(
        erasure.find_inactive_customers(layers.bronze["shop_orders"].read(), cutoff)
    )
    return counts_before.join(
        layers.inventory().toDF("table_name", "rows_after", "amount_after"),
        "table_name",
    )
