"""Predict delivery outcomes at purchase time. Models train on orders before the cutoff and score those from it on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, expr, log1p, sqrt, when

from cartlake.functions.amounts import positive_or_null
from cartlake.functions.geo import distance_km
from cartlake.functions.times import days_between, utc_literal
from cartlake.models.linear import fit_logistic_regression, fit_ridge_regression
from cartlake.operators.joins import lookup_join
from cartlake.plans.entities import deduplicate_by_key, materialize_zip_positions
from cartlake.reports.delivery import build_deliveries
from cartlake.reports.geography import geocode_parties
from cartlake.sinks.scratch import materialize
from cartlake.sources.catalog import SourceTables

FEATURES = (
    "log_promised_days",
    "root_km",
    "crosses_states",
    "seller_delay",
    "state_delay",
    "log_weight",
    "on_saturday",
)

# Pseudo-count that smooths target encodings toward the global mean, so a few slow orders don't penalize a new seller.
_PRIOR_ORDERS = 3


def predict_delivery_days(
    tables: SourceTables, sellers: DataFrame, geolocation: DataFrame, cutoff: str
) -> DataFrame:
    """Return ``predicted_days`` and ``actual_days`` for each order placed on or after the cutoff.

    Fitting on the log scale approximates the median, which is robust to outliers such as lost parcels.
    """
    in_training = col("actual_days").isNotNull() & (
        col("delivered_at") < utc_literal(cutoff)
    )
    orders = build_order_features(tables, sellers, geolocation, in_training)
    prediction = expm1(
        fit_ridge_regression(
            orders.filter("in_training"), log1p("actual_days"), FEATURES
        )
    )
    test_orders = orders.filter(col("order_date") >= utc_literal(cutoff))
    return test_orders.select(
        "order_id", "actual_days", prediction.alias("predicted_days")
    )


def predict_lateness(
    tables: SourceTables, sellers: DataFrame, geolocation: DataFrame, cutoff: str
) -> DataFrame:
    """Return ``p_late``, the probability of missing the promised delivery date, and the observed ``is_late``."""
    in_training = (
        col("is_late").isNotNull()
        & (col("order_date") < utc_literal(cutoff))
        & (col("delivered_at") < utc_literal(cutoff))
    )
    orders = build_order_features(tables, sellers, geolocation, in_training)
    p_late = fit_logistic_regression(
        orders.filter("in_training"), col("is_late"), FEATURES
    )
    return orders.filter(col("order_date") >= utc_literal(cutoff)).select(
        "order_id", "is_late", p_late.alias("p_late")
    )


def build_order_features(
    tables: SourceTables,
    sellers: DataFrame,
    geolocation: DataFrame,
    in_training: Column,
) -> DataFrame:
    """Return one row per order with its labels and ``FEATURES``.

    Multi-seller orders use the maximum distance and delay, since the farthest and slowest sellers determine arrival.
    """
    zip_positions = materialize_zip_positions(geolocation)
    destinations = zip_positions.toDF("customer_zip_prefix", "customer_position")
    handling_days = days_between("order_date", "shipped_at")
    log_promised_days = log1p(days_between("order_date", "promised_date"))
    orders = lookup_join(
        build_deliveries(tables.orders, tables.customers),
        destinations,
        "customer_zip_prefix",
    ).select(
        "order_id",
        "order_date",
        "actual_days",
        "is_late",
        "customer_state",
        "customer_position",
        in_training.alias("in_training"),
        when(in_training & (handling_days >= 0), log1p(handling_days)).alias(
            "handling"
        ),
        when(in_training, log1p("actual_days") - log_promised_days).alias("overrun"),
        log_promised_days.alias("log_promised_days"),
        expr("double(weekday(order_date) = 5) AS on_saturday"),
    )
    orders = materialize(orders)

    items_with_weight = lookup_join(
        tables.items, deduplicate_by_key(tables.products, "product_id"), "product_id"
    )
    parcels = items_with_weight.groupBy("order_id", "seller_id").agg(
        F.sum(positive_or_null("weight_g")).alias("weight")
    )
    geocoded_parcels = lookup_join(
        parcels, geocode_parties(sellers, "seller", zip_positions), "seller_id"
    )
    parcels = geocoded_parcels.join(orders, "order_id").select(
        "order_id",
        "seller_id",
        "weight",
        "handling",
        distance_km("seller_position", "customer_position").alias("km"),
        expr("double(seller_state != customer_state) AS crosses_states"),
    )
    parcels = _with_target_encoding(
        materialize(parcels), "seller_id", "handling", "seller_delay"
    )
    parcel_features = parcels.groupBy("order_id").agg(
        sqrt(F.max("km")).alias("root_km"),
        F.max("crosses_states").alias("crosses_states"),
        F.max("seller_delay").alias("seller_delay"),
        log1p(F.sum("weight")).alias("log_weight"),
    )
    orders = _with_target_encoding(orders, "customer_state", "overrun", "state_delay")
    order_features = orders.join(parcel_features, "order_id", "left")
    return materialize(
        order_features.select(
            "order_id", "order_date", "actual_days", "is_late", "in_training", *FEATURES
        )
    )


def _with_target_encoding(
    df: DataFrame, key_col: str, target_col: str, output_col: str
) -> DataFrame:
    """Add a smoothed leave-one-out target encoding of ``key_col``, centered on the global mean of ``target_col``.

    ``target_col`` must be null outside the training set.
    """
    centered = df.withColumn(
        "excess", col(target_col) - df.agg(avg(target_col)).scalar()
    )
    key_stats = centered.groupBy(key_col).agg(
        F.sum("excess").alias("summed"), count("excess").alias("counted")
    )
    encoding_sql = f"(summed - coalesce(excess, 0)) / (counted - int(excess IS NOT NULL) + {_PRIOR_ORDERS})"
    return lookup_join(centered, key_stats, key_col).select(
        *df.columns, expr(encoding_sql).alias(output_col)
    )
