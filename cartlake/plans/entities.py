"""Clean and deduplicate source data to one row per order, customer, seller, product, payment or zip prefix.

The source does not enforce primary keys. When rows with the same id conflict, each column takes its minimum
non-null value, so the result does not depend on row order or the number of duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from cartlake.functions.geo import to_cartesian
from cartlake.functions.times import parse_time
from cartlake.operators.quantiles import interpolated, rank_rows
from cartlake.sinks.scratch import materialize


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key. Spark prunes the aggregates of columns that are unused downstream."""
    min_aggs = (F.min(column).alias(column) for column in df.columns if column != key)
    return df.filter(col(key).isNotNull()).groupBy(key).agg(*min_aggs)


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse the timestamp strings of orders and rename the purchase timestamp to ``order_date``."""
    renamed = orders.withColumnRenamed("order_purchase_timestamp", "order_date")
    timestamp_columns = [
        name
        for name in ("order_date", "shipped_at", "delivered_at", "promised_date")
        if name in renamed.columns
    ]
    return renamed.withColumns({name: parse_time(name) for name in timestamp_columns})


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order, parsing timestamps before they are compared."""
    return deduplicate_by_key(parse_order_timestamps(orders), "order_id")


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Drop resent payments, which are duplicates in every column except possibly ``loaded_at``."""
    return payments.drop("loaded_at").distinct()


def compute_zip_centers(geolocation: DataFrame) -> DataFrame:
    """Return the median ``latitude`` and ``longitude`` of each zip prefix's ``n_points`` distinct valid points.

    Unlike the mean, the median is robust to swapped coordinates and flipped signs. (0, 0) is treated as unknown.
    """
    valid_points = geolocation.select("zip_prefix", "latitude", "longitude").filter(
        "zip_prefix IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
        " AND NOT (latitude = 0 AND longitude = 0)"
    )
    coordinates = valid_points.distinct().selectExpr(
        "zip_prefix",
        "stack(2, 0, latitude, longitude, 1, longitude, latitude) AS (axis, value, other)",
    )
    ranked = rank_rows(coordinates, ["zip_prefix", "axis"], "other")
    medians = ranked.groupBy("zip_prefix", "axis", "group_size").agg(
        interpolated(50).alias("median")
    )
    return medians.groupBy("zip_prefix").agg(
        min_by("median", "axis").alias("latitude"),
        max_by("median", "axis").alias("longitude"),
        F.max("group_size").alias("n_points"),
    )


def materialize_zip_positions(geolocation: DataFrame) -> DataFrame:
    """Return the Cartesian ``position`` of each ``zip_prefix``, materialized for reuse across joins."""
    centers = compute_zip_centers(geolocation)
    return materialize(
        centers.select(
            "zip_prefix", to_cartesian("latitude", "longitude").alias("position")
        )
    )
