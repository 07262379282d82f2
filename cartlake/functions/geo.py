"""Distances on a spherical Earth.

Points are Cartesian structs of x, y and z in km from the Earth's center (see ``to_cartesian``). Chord distance ranks
pairs of points in the same order as great-circle distance, needs no trigonometry, and has no discontinuity at the
poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, expr, lit, nanvl, radians, sin, struct

from cartlake.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_KM
    return struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def vector_norm_km(component_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its components with ``{axis}`` for x, y or z."""
    components = (component_template.format(axis=axis) for axis in AXES)
    return expr(
        "sqrt("
        + " + ".join(f"({component}) * ({component})" for component in components)
        + ")"
    )


def chord_distance_km(left: str, right: str) -> Column:
    """Return the straight-line distance between two Cartesian point columns."""
    return vector_norm_km(f"{left}.{{axis}} - {right}.{{axis}}")


def chord_to_arc_km(chord_km: ColumnOrName) -> Column:
    """Convert a chord length to a great-circle distance. Null input gives null."""
    sin_half_angle = as_column(chord_km) / (2 * EARTH_RADIUS_KM)
    return nanvl(asin(sin_half_angle), lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def distance_km(left: str, right: str) -> Column:
    """Return the great-circle distance between two Cartesian point columns."""
    return chord_to_arc_km(chord_distance_km(left, right))


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
