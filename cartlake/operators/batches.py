"""Helpers for splitting a stored table into batches by arrival time."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, percentile_approx, pmod, xxhash64

from cartlake.functions.times import utc_literal


def arrived_before(arrival_col: str, cutoff: str) -> Column:
    """Return a predicate for rows that arrived before the cutoff. Rows with a null arrival time always match."""
    return col(arrival_col).isNull() | (col(arrival_col) < utc_literal(cutoff))


def split_into_batches(
    df: DataFrame, n_batches: int, arrival_col: str | None = None
) -> list[DataFrame]:
    """Split all rows into batches of similar size by ``arrival_col``, or by hash if there are no arrival times."""
    if arrival_col is None or n_batches == 1:
        batch_id = pmod(xxhash64(*df.columns), lit(n_batches))
        return [df.filter(batch_id == batch) for batch in range(n_batches)]
    fractions = [batch / n_batches for batch in range(1, n_batches)]
    exclusive_bound = expr(f"{arrival_col} + INTERVAL 1 MICROSECOND")
    (cutoffs,) = df.select(
        percentile_approx(exclusive_bound, fractions).cast("array<string>")
    ).first()
    if cutoffs is None:
        return split_into_batches(df, n_batches)
    predicates = [
        lit(False),
        *(arrived_before(arrival_col, cutoff) for cutoff in cutoffs),
        lit(True),
    ]
    return [
        df.filter(before_end & ~before_start)
        for before_start, before_end in pairwise(predicates)
    ]
