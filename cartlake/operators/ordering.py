"""Skew-aware running sums, totals and lag/lead values for groups of any size.

A window function processes each group in a single task. Here, skewed groups are range-partitioned, the window is
evaluated per partition, and values that carry over between partitions are joined in from a small broadcast table.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from cartlake.functions import ColumnOrName, as_column
from cartlake.operators.joins import lookup_join, get_shuffle_partitions
from cartlake.sinks.scratch import materialize

# Groups with at most this many rows are never worth splitting.
SMALL_GROUP_ROWS = 50_000


class _ScanSpec(NamedTuple):
    order: Sequence[ColumnOrName]
    running: Mapping[str, ColumnOrName]
    totals: Mapping[str, ColumnOrName]
    neighbors: Sequence[str]


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    running: Mapping[str, ColumnOrName] | None = None,
    totals: Mapping[str, ColumnOrName] | None = None,
    neighbors: Sequence[str] = (),
    small_group: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add window columns, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must have no ties within a group. Without keys, all rows form one group. ``running`` and ``totals``
    map new column names to non-null numeric expressions, summed through the current row and over the whole group
    respectively. The lag and lead values of the ``neighbors`` columns are returned in the structs ``previous`` and
    ``following``, which are null at the group boundaries.
    """
    spec = _ScanSpec(order_by, running or {}, totals or {}, neighbors)
    if not keys:
        partitioned = rows.repartitionByRange(*order_by).withColumn("_all", lit(True))
        return _scan_range_partitions(partitioned, ["_all"], spec).drop("_all")

    rows = materialize(rows)
    n_rows = rows.count()
    skewed_keys = _find_skewed_groups(rows, keys, n_rows, small_group)
    if skewed_keys is None:
        return _scan(rows, keys, spec)

    skewed, non_skewed = (
        lookup_join(rows, skewed_keys, keys, how, match_nulls=True)
        for how in ("left_semi", "left_anti")
    )
    n_partitions = min(get_shuffle_partitions(rows), 4 * n_rows // small_group)
    partitioned = skewed.repartitionByRange(n_partitions, *keys, *order_by)
    return _scan(non_skewed, keys, spec).unionByName(
        _scan_range_partitions(partitioned, keys, spec)
    )


def _find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], n_rows: int, small_group: int
) -> DataFrame | None:
    """Return the keys of groups larger than both ``small_group`` and the average shuffle partition, or None.

    There are fewer such groups than shuffle partitions, so the result is safe to broadcast.
    """
    threshold = max(small_group, n_rows // get_shuffle_partitions(rows))
    if n_rows <= threshold:
        return None
    skewed_keys = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_size"))
        .filter(col("_size") > threshold)
        .drop("_size")
    )
    materialized = materialize(skewed_keys)
    return None if materialized.isEmpty() else broadcast(materialized)


def _scan(rows: DataFrame, keys: Sequence[str], spec: _ScanSpec) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*spec.order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        name: F.sum(value).over(running_window) for name, value in spec.running.items()
    }
    columns |= {
        name: F.sum(value).over(full_window) for name, value in spec.totals.items()
    }
    if spec.neighbors:
        row = struct(*spec.neighbors)
        columns |= {
            "previous": lag(row).over(window),
            "following": lead(row).over(window),
        }
    return rows.withColumns(columns)


def _scan_range_partitions(
    df: DataFrame, keys: Sequence[str], spec: _ScanSpec
) -> DataFrame:
    """Evaluate the window within each range partition, then apply the carryover from the other partitions.

    The partitions are materialized because their boundaries come from a random sample.
    """
    partitioned = materialize(df.withColumn("_slice", spark_partition_id()))
    partition_keys = [*keys, "_slice"]
    local_results = _scan(
        partitioned.repartitionById(get_shuffle_partitions(partitioned), "_slice"),
        partition_keys,
        spec,
    )

    final_cols = {
        name: expr(f"{name} + coalesce(_handed.{name}, 0)") for name in spec.running
    }
    final_cols |= {name: col(f"_handed.{name}") for name in spec.totals}
    if spec.neighbors:
        final_cols |= {
            name: coalesce(name, f"_handed.{name}")
            for name in ("previous", "following")
        }
    carryover = broadcast(_compute_partition_carryover(partitioned, keys, spec))
    return (
        lookup_join(local_results, carryover, partition_keys, match_nulls=True)
        .withColumns(final_cols)
        .drop("_slice", "_handed")
    )


def _compute_partition_carryover(
    partitioned: DataFrame, keys: Sequence[str], spec: _ScanSpec
) -> DataFrame:
    """Compute the running-sum offsets, totals and boundary rows that each partition of a group needs from the others.

    The result has at most one row per partition plus one per skewed group.
    """
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = [
        F.sum(value).alias(name)
        for name, value in {**spec.running, **spec.totals}.items()
    ]
    carryover_cols = [
        F.sum(name).over(preceding_window).alias(name) for name in spec.running
    ]
    carryover_cols += [
        F.sum(name).over(full_window).alias(name) for name in spec.totals
    ]
    if spec.neighbors:
        row = struct(*spec.neighbors)
        sort_key = struct(*map(as_column, spec.order))
        aggregates += [
            min_by(row, sort_key).alias("_first"),
            max_by(row, sort_key).alias("_last"),
        ]
        carryover_cols += [
            lag("_last").over(window).alias("previous"),
            lead("_first").over(window).alias("following"),
        ]
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(*aggregates)
    return partition_stats.select(
        *keys, "_slice", struct(*carryover_cols).alias("_handed")
    )
