"""Geospatial expressions using a spherical Earth model. Distances are in miles."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, degrees, expr, floor, sin, sqrt

EARTH_RADIUS_MILES = 3958.8


class Point(NamedTuple):
    """Names of a latitude and a longitude column, with values in degrees."""

    latitude: str = "latitude"
    longitude: str = "longitude"

    def is_usable(self) -> Column:
        """Return whether both coordinates are in range; null or false if either is null or NaN."""
        return expr(
            f"{self.latitude} BETWEEN -90 AND 90 AND {self.longitude} BETWEEN -180 AND 180"
        )

    def radians(self) -> tuple[Column, Column]:
        return F.radians(self.latitude), F.radians(self.longitude)


BEGIN_POINT = Point("begin_latitude", "begin_longitude")
END = Point("end_latitude", "end_longitude")


def haversine_miles(start: Point, end: Point) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    (lat1, lon1), (lat2, lon2) = start.radians(), end.radians()
    haversine = (
        sin((lat2 - lat1) / 2) ** 2
        + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    )
    return atan2(sqrt(haversine), sqrt(F.abs(1 - haversine))) * (2 * EARTH_RADIUS_MILES)


def bearing_degrees(start: Point, end: Point) -> Column:
    """Compute the initial great-circle bearing, clockwise from north, in the range [0, 360)."""
    (lat1, lon1), (lat2, lon2) = start.radians(), end.radians()
    east = sin(lon2 - lon1) * cos(lat2)
    north = cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(lon2 - lon1)
    return (degrees(atan2(east, north)) + 360) % 360


def to_cartesian(point: Point) -> dict[str, Column]:
    """Convert to geocentric ``x``, ``y`` and ``z``, so grids have no discontinuity at the poles or antimeridian."""
    latitude, longitude = point.radians()
    radius = cos(latitude) * EARTH_RADIUS_MILES
    return {
        "x": radius * cos(longitude),
        "y": radius * sin(longitude),
        "z": sin(latitude) * EARTH_RADIUS_MILES,
    }


def chord_miles(arc_miles: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return (
        2
        * EARTH_RADIUS_MILES
        * math.sin(min(arc_miles / (2 * EARTH_RADIUS_MILES), math.pi / 2))
    )


def grid_cell(point: Point, cell_degrees: float) -> Sequence[Column]:
    """Return ``cell_row`` and ``cell_col`` of the square grid cell containing a point."""
    return [
        floor(col(coordinate) / cell_degrees).cast("int").alias(name)
        for coordinate, name in zip(point, ("cell_row", "cell_col"), strict=True)
    ]
