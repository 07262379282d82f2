"""Customer segmentation and repeat purchase propensity models."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from cartlake.functions import alias_columns
from cartlake.functions.times import days_between, utc_literal
from cartlake.models.linear import fit_logistic_regression
from cartlake.plans.entities import deduplicate_orders
from cartlake.reports.customers import rfm_metrics
from cartlake.sinks.scratch import materialize

_RFM_COLUMNS = ("monetary_cents", "frequency", "recency_days")
_CUSTOMERS_PER_TASK = 1_000_000
_MIN_TASKS = 8


def segment_customers(
    order_facts: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on standardized log RFM metrics. Segment 0 has the lowest spend."""
    rfm = rfm_metrics(order_facts)
    log_features = [log1p(greatest(column, lit(0))) for column in _RFM_COLUMNS]
    n_customers, *moments = rfm.agg(
        count("*"), *(array(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return rfm.withColumn("segment", lit(0))
    scaled = (
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_features, moments)
    )
    vectors = rfm.withColumn("features", array_to_vector(array(*scaled)))
    # Initial centroids are sampled by row position, so reproducible segments need fixed partitioning and sort order.
    partitioned = vectors.repartition(
        max(n_customers // _CUSTOMERS_PER_TASK, _MIN_TASKS), "customer_id"
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=60, tol=0.005).fit(
        partitioned.sortWithinPartitions("customer_id")
    )
    centers = [tuple(center) for center in model.clusterCenters()]
    segment_ids = lit([sorted(centers).index(center) for center in centers])
    return model.transform(vectors).select(
        *rfm.columns, get(segment_ids, "prediction").alias("segment")
    )


def predict_repeat_propensity(
    orders: DataFrame, cutoff: str, horizon_days: int = 90, n_snapshots: int = 2
) -> DataFrame:
    """Predict ``p_again``, the probability that a customer orders within ``horizon_days`` after the cutoff.

    The model trains on historical snapshots taken 1 to ``n_snapshots`` horizons before the cutoff, so all training
    labels are known by the cutoff. ``ordered_again`` is the observed outcome, included for evaluation.
    """
    purchases = deduplicate_orders(
        orders.select("order_id", "customer_id", "order_purchase_timestamp")
    ).dropna()
    exploded = purchases.selectExpr(
        "*", f"explode(sequence(0, {n_snapshots})) AS horizons_back"
    )
    with_age = exploded.withColumn(
        "age",
        days_between("order_date", utc_literal(cutoff))
        - col("horizons_back") * horizon_days,
    )
    past_order_age = when(col("age") > 0, col("age"))
    features = {
        "log_orders": log(count(past_order_age)),
        "log_recency": log1p(F.min(past_order_age)),
        "log_tenure": log1p(F.max(past_order_age)),
        "log_recent_orders": log1p(F.sum(exp(-past_order_age / horizon_days))),
    }
    snapshots = with_age.groupBy("customer_id", "horizons_back").agg(
        count(past_order_age).alias("past_orders"),
        expr(f"bool_or(age <= 0 AND age > -{horizon_days}) AS ordered_again"),
        *alias_columns(features),
    )
    snapshots = materialize(snapshots.filter("past_orders > 0"))
    p_again = fit_logistic_regression(
        snapshots.filter("horizons_back > 0"), col("ordered_again"), list(features)
    )
    at_cutoff = snapshots.filter("horizons_back = 0")
    return at_cutoff.select(
        "customer_id", "past_orders", "ordered_again", p_again.alias("p_again")
    )
