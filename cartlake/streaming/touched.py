"""Data-skipping filters that limit a history scan to the rows a micro-batch affects.

History tables are Parquet files sorted by time bucket (``slot``) and key. These predicates are pushed down to the scan,
which skips row groups and pages that cannot match. They only prune the read: a join on the keys always follows.
"""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cartlake.operators.joins import enable_skew_join

# Maximum number of literals in an IN list.
MAX_FILTER_VALUES = 4096
_PROBE_ROWS = 4 * MAX_FILTER_VALUES


def build_slot_key_filter(slot_keys: DataFrame, key_col: str) -> Column:
    """Build a predicate matching a superset of the distinct (``slot``, ``key_col``) pairs in a materialized DataFrame.

    Dense slots are read in full. Sparse slots, which typically hold only a few late rows, are also filtered by key.
    """
    slot_counts = sorted(
        slot_keys.groupBy("slot").count().take(MAX_FILTER_VALUES + 1),
        key=lambda row: row["count"],
    )
    if len(slot_counts) > MAX_FILTER_VALUES:
        return lit(True)
    n_sparse = sum(
        running_total <= MAX_FILTER_VALUES
        for running_total in accumulate(row["count"] for row in slot_counts)
    )
    is_sparse, is_dense = (
        _isin_literals("slot", (str(row["slot"]) for row in group))
        for group in (slot_counts[:n_sparse], slot_counts[n_sparse:])
    )
    return is_dense | (
        is_sparse & build_key_filter(slot_keys.filter(is_sparse), key_col)
    )


def build_key_filter(df: DataFrame, key_col: str) -> Column:
    """Build an IN predicate on the string keys in ``df``, or an always-true predicate if there are too many.

    Probing the first rows is usually enough. A full ``distinct`` shuffle runs only if the probe reaches its row limit
    without exceeding the key limit.
    """
    keys = df.select(key_col).dropna()
    probe_rows = keys.select(F.hex(key_col)).take(_PROBE_ROWS)
    hex_keys = set(probe_rows)
    if len(probe_rows) == _PROBE_ROWS and len(hex_keys) <= MAX_FILTER_VALUES:
        hex_keys = keys.distinct().select(F.hex(key_col)).take(MAX_FILTER_VALUES + 1)
    return (
        _isin_literals(key_col, {f"string(X'{value}')" for (value,) in hex_keys})
        if len(hex_keys) <= MAX_FILTER_VALUES
        else lit(True)
    )


def filter_by_batch_keys(
    bucketed_df: DataFrame,
    batch_df: DataFrame,
    key_col: str,
    keep_buckets: bool = False,
) -> DataFrame:
    """Filter a ``scratch.materialize_bucketed`` table to the keys in the batch and prepare it for a skew join.

    A ``lookup_join`` with one row per key has no skew and should set ``keep_buckets`` to avoid shuffling the table.
    The result may then include rows with other keys, which that join drops.
    """
    pruned_df = bucketed_df.filter(build_key_filter(batch_df, key_col))
    if keep_buckets:
        return pruned_df
    return enable_skew_join(
        pruned_df.join(batch_df.select(key_col).distinct(), key_col, "left_semi"),
        [key_col],
    )


def _isin_literals(column: str, literals: Iterable[str]) -> Column:
    """Build an IN predicate as a single SQL expression, since ``isin`` makes one JVM call per value."""
    in_list = ", ".join(literals)
    return expr(f"{column} IN ({in_list})" if in_list else "false")
