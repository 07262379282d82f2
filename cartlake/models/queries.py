"""Entry points that train each model on a directory of exports and score out-of-sample data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from cartlake.models import (
    anomalies,
    categories,
    customers,
    delivery,
    forecast,
    recommendations,
    sentiment,
    topics,
)
from cartlake.plans.silver import build_order_facts
from cartlake.session import tuned
from cartlake.sources.exports import read_sources, read_table, read_tables

CUTOFF = "2024-10-01"


@tuned
def review_sentiment_model(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Train a sentiment classifier on rated reviews and apply it to newer and unrated reviews."""
    return sentiment.predict_sentiment(
        read_table(spark, data_dir, "order_reviews"), cutoff
    )


@tuned
def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on review texts and assign each review its dominant topic."""
    return topics.assign_topics(read_table(spark, data_dir, "order_reviews"))


@tuned
def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict at purchase time how many days an order will take to arrive."""
    sellers, geolocation = read_tables(spark, data_dir, "sellers", "geolocation")
    return delivery.predict_delivery_days(
        read_sources(spark, data_dir), sellers, geolocation, cutoff
    )


@tuned
def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Estimate at purchase time the probability that an order misses its promised delivery date."""
    sellers, geolocation = read_tables(spark, data_dir, "sellers", "geolocation")
    return delivery.predict_lateness(
        read_sources(spark, data_dir), sellers, geolocation, cutoff
    )


@tuned
def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categories from weight and dimensions, holding out product ids ending in 0, 1 or 2 for evaluation."""
    held_out = substring("product_id", -1, 1).isin("0", "1", "2")
    return categories.suggest_categories(
        read_table(spark, data_dir, "products"), held_out
    )


@tuned
def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return customers.segment_customers(build_order_facts(read_sources(spark, data_dir)))


@tuned
def repeat_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Estimate each customer's probability of ordering again within 90 days."""
    return customers.predict_repeat_propensity(
        read_table(spark, data_dir, "shop_orders"), cutoff
    )


@tuned
def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Recommend ten products to each customer, excluding those already purchased."""
    return recommendations.recommend(
        *read_tables(spark, data_dir, "shop_orders", "order_items"), cutoff
    )


@tuned
def state_order_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-12-04"
) -> DataFrame:
    """Forecast each state's daily orders four weeks ahead and compare with actuals."""
    return forecast.forecast_orders(
        *read_tables(spark, data_dir, "shop_orders", "customers"), cutoff
    )


@tuned
def suspicious_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by an anomaly score based on their basket, payments and customer history."""
    tables = read_tables(
        spark, data_dir, "shop_orders", "order_items", "order_payments", "customers"
    )
    return anomalies.score_suspicious_orders(*tables)
