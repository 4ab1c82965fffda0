"""Distance and grid functions on a spherical Earth. Coordinates are passed as column names, with values in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000
CELLS_PER_DEGREE = 256


def distance_metres(lat_1: str, lon_1: str, lat_2: str, lon_2: str) -> Column:
    """Return the haversine (great-circle) distance, or null if any coordinate is null.

    Swapping the two points gives a bit-identical result.
    """
    return F.expr(distance_sql(lat_1, lon_1, lat_2, lon_2))


def distance_sql(lat_1: str, lon_1: str, lat_2: str, lon_2: str) -> str:
    """Return ``distance_metres`` as a SQL string. Arguments may also reference SQL lambda variables."""
    haversine = (
        f"pow(sin(radians({lat_2} - {lat_1}) / 2), 2)"
        f" + cos(radians({lat_1})) * cos(radians({lat_2})) * pow(sin(radians({lon_2} - {lon_1}) / 2), 2)"
    )
    all_not_null = f"{lat_1} + {lon_1} + {lat_2} + {lon_2} IS NOT NULL"
    return f"CASE WHEN {all_not_null} THEN {2 * EARTH_RADIUS_METRES} * asin(sqrt(least({haversine}, 1D))) END"


def grid_cell_index(degrees: str) -> Column:
    """Return the grid row or column index for a coordinate. Cells are about 430 m high."""
    return F.floor(F.col(degrees) * CELLS_PER_DEGREE).cast("int")


def to_ecef(lat: str, lon: str, unit_metres: float) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian (ECEF) ``x``, ``y`` and ``z``, in units of ``unit_metres``.

    Points at distance d differ by at most d on each axis, so a 3D grid over these coordinates supports
    neighbour search without special cases for the poles or the antimeridian.
    """
    radius = f"{EARTH_RADIUS_METRES / unit_metres!r}D"
    return {
        "x": F.expr(f"{radius} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"{radius} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"{radius} * sin(radians({lat}))"),
    }
