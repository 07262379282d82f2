"""Entry points for the exploration and data quality jobs, which run on a directory of exports."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.changes import get_facts_before_and_after
from cartlake.plans.silver import build_order_facts
from cartlake.quality import (
    audits,
    column_types,
    explore,
    keys,
    monitoring,
    sampling,
    spelling,
)
from cartlake.session import tuned
from cartlake.sinks.scratch import new_scratch_path
from cartlake.sinks.table import Table
from cartlake.sources.catalog import ORDERS
from cartlake.sources.exports import (
    read_sources,
    read_sources_with_all_columns,
    read_table,
    read_tables,
)
from cartlake.sources.uploads import get_latest_uploads


@tuned
def explore_raw_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five raw source tables with null-safe equality, without aggregating payments."""
    return explore.join_raw_tables(read_sources(spark, data_dir))


@tuned
def explore_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the source tables and of their raw join."""
    return explore.get_table_shapes(read_sources_with_all_columns(spark, data_dir))


@tuned
def explore_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: data type, whether silver reads it, and missing and distinct value counts."""
    return explore.profile_columns(read_sources_with_all_columns(spark, data_dir))


@tuned
def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of orders, with the columns the silver job reads."""
    return explore.preview(
        read_table(spark, data_dir, ORDERS.export).select(*ORDERS.columns)
    )


@tuned
def preview_raw_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the raw join."""
    return explore.preview_raw_join(read_sources(spark, data_dir))


@tuned
def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header of each file's latest upload against its table's declared columns."""
    return audits.detect_header_drift(read_table(spark, data_dir, "csv_uploads"))


@tuned
def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the uploaded files, and count the values that force type widening."""
    return column_types.infer_types(
        get_latest_uploads(read_table(spark, data_dir, "csv_uploads"))
    )


@tuned
def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that cause join fan-out in silver or inflate payment totals."""
    return keys.find_duplicate_keys(read_sources_with_all_columns(spark, data_dir))


@tuned
def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the source tables by counting orphans in both directions."""
    return keys.count_orphans(read_sources(spark, data_dir))


@tuned
def silver_dropped_items(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the items dropped by silver's inner joins, recording the reason for each."""
    quarantine = Table(
        spark, f"{root or new_scratch_path(spark, 'lake')}/quarantine/dropped_items"
    )
    quarantine.overwrite(keys.find_dropped_items(read_sources(spark, data_dir)))
    return quarantine.read()


@tuned
def silver_join_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative counts of dropped items and fan-out rows after each of silver's four joins."""
    return keys.compute_join_funnel(read_sources(spark, data_dir))


@tuned
def revenue_missing_as_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which state revenue totals become NaN when missing payments are loaded as NaN."""
    return audits.missing_payment_impact(read_sources(spark, data_dir))


@tuned
def revenue_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per state how much gold revenue is inflated by repeating an order's payment on each item."""
    return audits.revenue_fanout(build_order_facts(read_sources(spark, data_dir)))


@tuned
def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose payment total does not match the amount due."""
    return audits.reconcile_payments(
        *read_tables(spark, data_dir, "order_items", "order_payments")
    )


@tuned
def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with inconsistent timestamps or status."""
    return audits.find_timeline_violations(read_table(spark, data_dir, "shop_orders"))


@tuned
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag item prices far from the product's median price, such as amounts entered in cents."""
    return audits.find_price_outliers(read_table(spark, data_dir, "order_items"))


@tuned
def city_name_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants to a canonical city name, so that reports group each city together."""
    return spelling.standardize_cities(read_table(spark, data_dir, "customers"))


@tuned
def city_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare city names at edit distance 1 from a common name, which standardization does not merge."""
    return spelling.find_misspelled_cities(read_table(spark, data_dir, "customers"))


@tuned
def payment_arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days it takes for each month's payments to be fully loaded."""
    return monitoring.compute_arrival_lags(
        read_table(spark, data_dir, "order_payments")
    )


@tuned
def order_volume_alerts(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """List days whose order row count is far above or below the baseline for that weekday."""
    return monitoring.detect_volume_anomalies(
        read_table(spark, data_dir, "shop_orders"), as_of
    )


@tuned
def silver_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that merging the change log would insert, delete or update in silver."""
    before, after = get_facts_before_and_after(
        read_sources(spark, data_dir), read_table(spark, data_dir, "order_changes")
    )
    return monitoring.find_changed_orders(before, after)


@tuned
def sample_linked_extract(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of each state's customers with related rows, and count rows per customer."""
    tables = read_sources(spark, data_dir)
    sampled_ids = sampling.sample_customers(tables.customers)
    extract = sampling.write_extract(
        tables, sampled_ids, f"{root or new_scratch_path(spark, 'lake')}/extract"
    )
    return sampling.count_rows_per_customer(extract)
