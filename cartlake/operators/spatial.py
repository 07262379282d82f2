"""Exact radius and nearest-neighbor searches, implemented as equi-joins on a hierarchical grid.

A fixed-size grid degrades to pairwise comparison in dense cities and misses distant sites. These searches descend
from coarse to fine cells and stop once a cell's bounding box is enough to accept or prune it, so individual sites
are only compared near the radius boundary or the best match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from cartlake.functions.geo import (
    AXES,
    chord_to_arc_km,
    chord_distance_km,
    arc_to_chord_km,
    vector_norm_km,
)
from cartlake.operators.joins import lookup_join, get_shuffle_partitions
from cartlake.sinks.scratch import materialize

# Each cell has at most 4 x 4 x 4 child cells. The smallest size, about 1 m, is finer than any address.
CELL_SIZES_KM = tuple(4.0**power for power in range(6, -6, -1))
FAN_OUT = 64
# About 25 MB.
MAX_BROADCAST_CELLS = 100_000

_NEAREST_CORNER = (
    "greatest(low.{axis} - position.{axis}, position.{axis} - high.{axis}, 0)"
)
_FARTHEST_CORNER = (
    "greatest(position.{axis} - low.{axis}, high.{axis} - position.{axis})"
)
_DIAGONAL = "high.{axis} - low.{axis}"


def to_grid_cell(position: str, size: float | str) -> Column:
    """Return the grid cell containing a position. ``size`` is a cell size in km or a column name."""
    return expr(
        "struct("
        + ", ".join(f"floor({position}.{axis} / {size}) AS {axis}" for axis in AXES)
        + ")"
    )


class SiteGrid:
    """Spatial index that aggregates rows of ``site`` (an id), ``position`` and ``weight`` per grid cell.

    Searches take points with a ``position`` column; ``within`` preserves their other columns. Points are
    repartitioned across all tasks first, because each costs far more to process than Spark estimates from its size.
    """

    def __init__(self, sites: DataFrame, fan_out: int = FAN_OUT):
        positions = sites.groupBy("position").agg(
            F.min("site").alias("site"), F.sum("weight").alias("weight")
        )
        # Size 0 marks the leaf level, where each distinct position is its own cell.
        exploded = positions.withColumn("size", explode(lit([*CELL_SIZES_KM, 0.0])))
        cell = when(col("size") == 0, col("position")).otherwise(
            to_grid_cell("position", "size")
        )
        cells = exploded.groupBy("size", cell.alias("cell")).agg(
            count("*").alias("spots"),
            F.sum("weight").alias("weight"),
            F.min("site").alias("site"),
            min_by("position", "site").alias("site_position"),
            expr(
                "struct("
                + ", ".join(f"min(position.{axis}) AS {axis}" for axis in AXES)
                + ") AS low"
            ),
            expr(
                "struct("
                + ", ".join(f"max(position.{axis}) AS {axis}" for axis in AXES)
                + ") AS high"
            ),
        )
        self._cells = materialize(cells.drop("cell"))
        level_stats = self._cells.groupBy("size").agg(
            count("*").alias("n_cells"), F.max("spots").alias("spots")
        )
        self._levels = {level.size: level for level in level_stats.collect()}
        self._sizes, self._roots = self._useful_levels(fan_out)

    def within(
        self, points: DataFrame, radius_km: float, tight: bool = False
    ) -> DataFrame:
        """Return, for each point, disjoint groups of sites that cover exactly the sites within the radius.

        Each group is one row with its total ``weight`` and minimum ``site``. With ``tight``, the sites in a group
        are also within the radius of each other.
        """
        chord_km = arc_to_chord_km(radius_km)
        is_contained = vector_norm_km(_FARTHEST_CORNER) <= chord_km
        if tight:
            is_contained &= vector_norm_km(_DIAGONAL) <= chord_km
        site_group = coalesce("bundle", when(is_contained, struct("site", "weight")))
        in_range = col("bundle").isNotNull() | (
            col("low").isNotNull() & (vector_norm_km(_NEAREST_CORNER) <= chord_km)
        )

        candidates = self._start(
            points.repartition(get_shuffle_partitions(points))
        ).withColumn("bundle", lit(None))
        for parent_size, size in zip(self._sizes, self._sizes[1:]):
            expanded = (
                lookup_join(candidates, self._level(parent_size, size), "parent")
                .filter(in_range)
                .withColumn("bundle", site_group)
            )
            candidates = expanded.selectExpr(
                *points.columns, "bundle", "IF(bundle IS NULL, cell, NULL) AS parent"
            )
        return candidates.select(*points.columns, "bundle.*")

    def nearest(self, points: DataFrame, key: str) -> DataFrame:
        """Return each ``key``'s nearest ``site``, however far, and its distance ``km``. Ties go to the lowest id."""
        best_distance = F.min(chord_distance_km("position", "site_position")).over(
            Window.partitionBy(key)
        )
        is_candidate = vector_norm_km(_NEAREST_CORNER) <= col("best")

        candidates = self._start(
            points.select(key, "position").repartition(
                get_shuffle_partitions(points), key
            )
        )
        for parent_size, size in zip(self._sizes, self._sizes[1:]):
            expanded = lookup_join(
                candidates.select(key, "position", "parent"),
                self._level(parent_size, size),
                "parent",
                "inner",
            )
            candidates = expanded.withColumns(
                {"best": best_distance, "parent": col("cell")}
            ).filter(is_candidate)
        return candidates.groupBy(key).agg(
            F.min("site").alias("site"), chord_to_arc_km(F.min("best")).alias("km")
        )

    def _start(self, points: DataFrame) -> DataFrame:
        roots = ", ".join(
            f"struct({x}L AS x, {y}L AS y, {z}L AS z)"
            for x, y, z in self._roots or [(0, 0, 0)]
        )
        return points.selectExpr("*", f"explode(array({roots})) AS parent")

    def _level(self, parent_size: float, size: float) -> DataFrame:
        """Return the cells of one size, with a join hint.

        Without the hint, Spark would broadcast the points instead and undo their repartitioning.
        """
        join_keys = {
            "parent": to_grid_cell("site_position", parent_size),
            "cell": to_grid_cell("site_position", size or parent_size),
        }
        cells = (
            self._cells.filter(col("size") == size)
            .drop("size", "spots")
            .withColumns(join_keys)
        )
        is_large = (
            size in self._levels and self._levels[size].n_cells > MAX_BROADCAST_CELLS
        )
        return cells.hint("merge") if is_large else broadcast(cells)

    def _useful_levels(self, fan_out: int) -> tuple[list[float], list[tuple]]:
        """Return the cell sizes to traverse and the root cells (at most 64) where every search starts.

        Sizes run from the finest level with at most ``fan_out`` cells to the coarsest level with at most
        ``fan_out`` positions per cell.
        """
        levels = [level for level in self._levels.values() if level.size > 0]
        root_size = min(
            (level.size for level in levels if level.n_cells <= fan_out),
            default=CELL_SIZES_KM[0],
        )
        stop_size = max(
            (level.size for level in levels if level.spots <= fan_out),
            default=CELL_SIZES_KM[-1],
        )
        roots = (
            self._cells.filter(col("size") == root_size)
            .select(to_grid_cell("site_position", root_size))
            .collect()
        )
        sizes = [
            size
            for size in CELL_SIZES_KM
            if min(root_size, stop_size) <= size <= root_size
        ]
        return [root_size, *sizes, 0.0], [tuple(root[0]) for root in roots]
