"""Greedy facility location: site selection that minimizes the mean distance from demand to the nearest facility."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    inline,
    least,
    lit,
    sqrt,
    struct,
)

from cartlake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_to_arc_km,
    chord_distance_km,
    vector_norm_km,
)
from cartlake.operators.constants import (
    literal_to_dataframe,
    collect_as_literal,
    to_array_literal,
)
from cartlake.operators.spatial import to_grid_cell
from cartlake.sinks.scratch import materialize

TIE_TOLERANCE_KM = 1e-6
SUMMARY_CELLS = 1024
SITES_PER_PAGE = 1024

_CELL_SIZES_KM = tuple(2.0**power for power in range(13, -4, -1))
_OCTANTS = 8
_ROUNDING_TOLERANCE_KM = 1e-3
_SITE_SCHEMA = "site string, site_position struct<x double, y double, z double>"


def choose_sites(
    demand: DataFrame,
    candidates: DataFrame,
    n_sites: int,
    summary_cells: int = SUMMARY_CELLS,
    page_size: int = SITES_PER_PAGE,
) -> DataFrame:
    """Greedily select up to ``n_sites`` candidates, each minimizing the mean distance to the nearest selected site.

    ``demand`` has ``position`` and ``weight``, ``candidates`` has ``site`` and ``position``. The result has
    ``site_number``, ``site`` and ``mean_km``. Means within ``TIE_TOLERANCE_KM`` of the minimum count as ties, which
    are broken by the smallest ``site``.

    Each step is exact without cross joining all candidates with all demand. Mean distances are first estimated from
    a demand summary of bounded size. The estimation error is at most the mean displacement of the summarized demand,
    so only candidates that could still be best within that bound are evaluated exactly, one page at a time.
    """
    demand = _repartition_and_store(
        demand.groupBy("position").agg(F.sum("weight").alias("weight"))
    )
    candidates = _repartition_and_store(
        candidates.selectExpr("site", "position AS site_position")
    )
    summary, error_bound = _summarize_demand(demand, max(summary_cells, _OCTANTS))
    selected: list[Row] = []
    while len(selected) < n_sites:
        remaining = candidates.filter(~col("site").isin([row.site for row in selected]))
        estimates = _paginate_sites(
            _compute_mean_distance_km(remaining, summary, selected), page_size
        )
        best_sites = _find_best_sites(estimates, error_bound, demand, selected)
        if not best_sites:
            break
        selected.append(min(best_sites, key=lambda row: row.site))
    records = (
        {"site_number": n, "site": row.site, "mean_km": row.km}
        for n, row in enumerate(selected, start=1)
    )
    return literal_to_dataframe(
        demand.sparkSession,
        to_array_literal(records, "site_number int, site string, mean_km double"),
    )


def _find_best_sites(
    estimates: Iterator[list[Row]],
    error_bound: float,
    demand: DataFrame,
    selected: list[Row],
) -> list[Row]:
    """Return the sites tied for the lowest exact mean distance, given estimates accurate to within ``error_bound``."""
    best_sites: list[Row] = []
    best_km = math.inf
    for page in estimates:
        best_km = min(best_km, page[0].km + error_bound)
        candidates = [
            row.asDict(recursive=True)
            for row in page
            if row.km - error_bound <= best_km + TIE_TOLERANCE_KM
        ]
        best_sites += _compute_mean_distance_km(
            demand, to_array_literal(candidates, _SITE_SCHEMA), selected
        ).collect()
        best_km = min(row.km for row in best_sites)
        best_sites = [row for row in best_sites if row.km <= best_km + TIE_TOLERANCE_KM]
        if len(candidates) < len(page):
            break
    return best_sites


def _repartition_and_store(df: DataFrame) -> DataFrame:
    """Materialize into many files for parallelism, since each row costs far more than Spark expects from its size."""
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def _summarize_demand(demand: DataFrame, max_cells: int) -> tuple[Column, float]:
    """Aggregate demand to the cell centroids of the finest grid with at most ``max_cells`` occupied cells.

    Return the weighted centroids as an array literal, and an upper bound on the mean displacement in km.
    """
    exploded = demand.select(
        explode(lit(list(_CELL_SIZES_KM))).alias("size"), "position"
    )
    cell_counts = (
        exploded.groupBy("size")
        .agg(count_distinct(to_grid_cell("position", "size")))
        .collect()
    )
    cell_size = min(
        (cell_size for cell_size, n_cells in cell_counts if n_cells <= max_cells),
        default=_CELL_SIZES_KM[0],
    )

    centroid_cols = (
        expr(f"sum(weight * position.{axis}) / sum(weight) AS {axis}") for axis in AXES
    )
    cells = demand.groupBy(to_grid_cell("position", cell_size)).agg(
        F.sum("weight").alias("weight"), *centroid_cols
    )
    radius_ratio = vector_norm_km("{axis}") / EARTH_RADIUS_KM
    surface_position = struct(
        *((col(axis) / radius_ratio).alias(axis) for axis in AXES)
    )
    # A centroid's depth below the surface gives the RMS displacement, an upper bound on the mean displacement.
    displacement = chord_to_arc_km(EARTH_RADIUS_KM * sqrt(2 * F.abs(1 - radius_ratio)))
    error_bound = (
        cells.agg(F.sum(col("weight") * displacement) / F.sum("weight")).first()[0]
        or 0.0
    )
    return (
        collect_as_literal(
            cells.select(surface_position.alias("position"), "weight"), max_cells
        ),
        error_bound + _ROUNDING_TOLERANCE_KM,
    )


def _compute_mean_distance_km(
    df: DataFrame, array_literal: Column, selected: list[Row]
) -> DataFrame:
    """Compute, for each candidate, the weighted mean distance to the nearest site if it were added to ``selected``.

    Either ``df`` holds the candidates and ``array_literal`` the demand, or vice versa.
    """
    chords = [chord_distance_km("position", "site_position")]
    for row in selected:
        fields = ", ".join(f"{row.site_position[axis]!r}D AS {axis}" for axis in AXES)
        chords.append(chord_distance_km("position", f"struct({fields})"))
    nearest_km = chord_to_arc_km(least(*chords) if selected else chords[0])
    mean_km = F.sum(col("weight") * nearest_km) / F.sum("weight")
    return (
        df.select("*", inline(array_literal))
        .groupBy("site", "site_position")
        .agg(mean_km.alias("km"))
    )


def _paginate_sites(estimates: DataFrame, page_size: int) -> Iterator[list[Row]]:
    """Lazily yield pages of sites in ascending order of estimated distance."""
    remaining = estimates
    while page := remaining.orderBy("km", "site").take(page_size):
        yield page
        if len(page) < page_size:
            return
        last_km, last_site = page[-1].km, page[-1].site
        remaining = materialize(
            remaining.filter(
                (col("km") > last_km)
                | ((col("km") == last_km) & (col("site") > last_site))
            )
        )
