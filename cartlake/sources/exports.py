"""Readers for marketplace exports: a directory with one Parquet file or dataset, ``<name>.parquet``, per table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import run_concurrently
from cartlake.sources.catalog import SOURCES, SourceTables

SCHEMAS = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "shipped_at string, delivered_at string, promised_date string"
    ),
    "order_items": (
        "order_id string, item_number int, product_id string, seller_id string, ship_by string, "
        "price double, freight_value double"
    ),
    "order_payments": (
        "order_id string, payment_number int, payment_type string, installments int, payment_value double, "
        "paid_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "products": (
        "product_id string, product_category_name string, "
        "weight_g double, length_cm double, height_cm double, width_cm double"
    ),
    "customers": "customer_id string, customer_zip_prefix string, customer_city string, customer_state string",
    "sellers": "seller_id string, seller_zip_prefix string, seller_city string, seller_state string",
    "order_reviews": "review_id string, order_id string, review_score int, review_text string, reviewed_at string",
    "geolocation": "zip_prefix string, latitude double, longitude double",
    "category_translation": "product_category_name string, product_category_name_english string",
    "order_changes": (
        "change_id bigint, order_id string, change_type string, customer_id string, order_status string, "
        "order_purchase_timestamp string, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "csv_uploads": "upload_id bigint, file_name string, uploaded_at timestamp_ntz, content string",
}

# The arrival timestamp column of each export that has one.
ARRIVAL_TIME_COLUMNS = {
    "csv_uploads": "uploaded_at",
    "order_payments": "loaded_at",
    "order_changes": "received_at",
}


def export_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(export_path(data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an export directory as a file stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(export_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_sources(spark: SparkSession, data_dir: str) -> SourceTables:
    """Read the five source tables."""
    return SourceTables(
        *(read_table(spark, data_dir, source.export) for source in SOURCES)
    )


def read_sources_with_all_columns(spark: SparkSession, data_dir: str) -> SourceTables:
    """Read the five source tables with inferred schemas, for jobs that need every column in the files."""
    read_actions = [
        partial(spark.read.parquet, export_path(data_dir, source.export))
        for source in SOURCES
    ]
    return SourceTables(*run_concurrently(spark, read_actions))
