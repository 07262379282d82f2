"""Skew-aware joins that spread hot keys across many tasks."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
)

from cartlake.sinks.scratch import materialize

_ROWS_PER_SALT = 5000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def enable_skew_join(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Make ``df`` eligible for skew join optimization on ``join_keys`` without changing its rows.

    Adaptive query execution (AQE) splits skewed partitions only when both sides come directly from a shuffle, which
    is not the case for a table already partitioned by the join key. Wrapping the keys in an identity expression
    forces that shuffle, and costs nothing when the table is broadcast.
    """
    return df.withColumns(
        {key: expr(f"greatest(`{key}`, `{key}`)") for key in join_keys}
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with a lookup table that was aggregated or joined on those keys.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits the skewed partitions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup = enable_skew_join(lookup, join_keys)
    if not match_nulls:
        return df.join(lookup, join_keys, how)
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_key: str, null_counts: tuple[int, int]
) -> DataFrame:
    """Inner join with null keys treated as equal. ``null_counts`` estimates the number of null-key rows on each side.

    Even a few null-key rows per side can multiply into most of the output, which AQE cannot predict from input
    sizes. If their cross product is large, they are salted: those on the larger side are distributed round-robin,
    which also spreads duplicate rows, and those on the smaller side are replicated for every salt.
    """
    n_salts = min(
        get_shuffle_partitions(left),
        max(null_counts),
        math.prod(null_counts) // _ROWS_PER_SALT,
    )
    if n_salts <= 1:
        return lookup_join(left, right, join_key, "inner", match_nulls=True)
    sides = (left, right) if null_counts[0] >= null_counts[1] else (right, left)
    larger_nulls, smaller_nulls = (side.filter(isnull(join_key)) for side in sides)
    # Materialize the salts: they are nondeterministic, so a retried task could assign them differently.
    salt = (monotonically_increasing_id() + spark_partition_id()) % n_salts
    salted = materialize(larger_nulls.withColumn("_salt", salt.cast("int")))
    replicated = smaller_nulls.drop(join_key).selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) AS _salt"
    )
    null_matches = salted.repartitionById(n_salts, "_salt").join(
        replicated.repartitionById(n_salts, "_salt"), "_salt"
    )
    return lookup_join(left, right, join_key, "inner").unionByName(
        null_matches.drop("_salt")
    )
