"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory. This module ranks
the values with a distributed scan instead, so a quantile becomes a regular aggregate::

    rank_distinct_values(df, ["state"], "amount").groupBy("state").agg(interpolated(50))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from cartlake.operators.ordering import SMALL_GROUP_ROWS, ordered_scan


def rank_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    *extra_aggs: Column,
    small_group: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with ``extra_aggs`` computed over its rows.

    ``copies`` is the number of rows with that value, ``last_rank`` is the cumulative count up to and including
    that value, and ``group_size`` is the number of non-null values in the group.
    """
    non_null_df = df.filter(col(column).isNotNull())
    counts_df = non_null_df.groupBy(*keys, col(column).alias("value")).agg(
        count("*").alias("copies"), *extra_aggs
    )
    running = {"last_rank": "copies"}
    totals = {"group_size": "copies"}
    return ordered_scan(
        counts_df,
        keys,
        ["value"],
        running=running,
        totals=totals,
        small_group=small_group,
    )


def rank_rows(df: DataFrame, keys: Sequence[str], tie_breaker: str) -> DataFrame:
    """Rank rows by their non-null ``value`` within each group.

    Prefer this to ``rank_distinct_values`` when values rarely repeat, as it skips the per-value aggregation.
    """
    one = lit(1)
    return ordered_scan(
        df,
        keys,
        ["value", tie_breaker],
        running={"last_rank": one},
        totals={"group_size": one},
    )


def nearest_rank(percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile: the smallest value >= at least ``percent``% of values."""
    return expr(f"min(value) FILTER (WHERE last_rank * 100 >= group_size * {percent})")


def interpolated(percent: int) -> Column:
    """Return an aggregate for the given percentile, linearly interpolated between adjacent values."""
    scaled_index = f"((group_size - 1) * {percent})"
    lower = expr(f"min(value) FILTER (WHERE last_rank > {scaled_index} DIV 100)")
    upper = expr(f"min(value) FILTER (WHERE last_rank > ({scaled_index} + 99) DIV 100)")
    fraction = expr(f"max({scaled_index} % 100) / 100")
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def mean_value() -> Column:
    """Return an aggregate for the mean of the ranked values, weighted by ``copies``."""
    return expr("sum(value * copies) / sum(copies)")
