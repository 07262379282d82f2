"""Approximate aggregations using bounded-size sketches, for when an exact result is not worth the shuffle cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from cartlake.functions.amounts import is_finite
from cartlake.functions.times import truncate_to_month
from cartlake.operators.joins import lookup_join
from cartlake.plans.entities import deduplicate_by_key

# 2^13 registers: at most 8 KB per sketch and a standard error of 1.2%.
HLL_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# The error in a count is at most 3.5 / MAX_TRACKED_KEYS of the total row count.
MAX_TRACKED_KEYS = 8_000

_MERGE_BUCKETS = 1024


def build_buyer_sketches(facts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per category and month that can be persisted and merged later."""
    dated_facts = facts.filter("order_date IS NOT NULL")
    return dated_facts.groupBy(
        "product_category_name", truncate_to_month("order_date").alias("order_month")
    ).agg(
        count("*").alias("fact_rows"),
        hll_sketch_agg(xxhash64("customer_id"), HLL_BITS).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, per category and overall.

    Requires only the output of ``build_buyer_sketches``.
    """
    estimates = sketches.rollup("product_category_name", "order_month").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'category' ELSE 'total' END AS group_level"
        ),
        F.sum("fact_rows").alias("fact_rows"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return estimates.select(
        "group_level",
        "product_category_name",
        "order_month",
        "fact_rows",
        "approx_buyers",
    )


def price_quantiles(items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of item prices per category."""
    enriched_items = lookup_join(
        items.filter(is_finite("price")),
        deduplicate_by_key(products, "product_id"),
        "product_id",
    )
    category_quantiles = enriched_items.groupBy("product_category_name").agg(
        count("*").alias("n_items"),
        percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("p"),
    )
    return category_quantiles.selectExpr(
        "product_category_name", "n_items", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find values whose estimated share of a column's non-null rows is at least ``min_share``, in a single pass.

    A large scan runs many tasks that each produce a sketch, so the sketches are merged in two stages.
    """
    key_values = df.unpivot([], list(columns), "key_column", "key_value").filter(
        "key_value IS NOT NULL"
    )
    partial_sketches = (
        key_values.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("key_column", "lane")
        .agg(
            count("*").alias("n_rows"),
            expr(f"approx_top_k_accumulate(key_value, {MAX_TRACKED_KEYS}) AS summary"),
        )
    )
    top_k = min(int(2 / min_share), MAX_TRACKED_KEYS)
    top_keys_by_column = partial_sketches.groupBy("key_column").agg(
        F.sum("n_rows").alias("total_rows"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(summary, {MAX_TRACKED_KEYS}), {top_k}) AS top"
        ),
    )
    key_counts = top_keys_by_column.selectExpr(
        "key_column", "inline(top) AS (key_value, approx_rows)", "total_rows"
    )
    return key_counts.filter(col("approx_rows") >= col("total_rows") * min_share)
