"""Tornado frequency on a latitude/longitude grid, independent of county boundaries."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    year,
)

from stormledger.functions.events import IS_DATED_CONFIRMED, local_year
from stormledger.functions.geo import (
    BEGIN_POINT,
    EARTH_RADIUS_MILES,
    END,
    Point,
    haversine_miles,
)

STEPS_PER_DEGREE = 4
HAZARD_RADIUS_MILES = 25.0

_GRID_POINT = Point("place_latitude", "place_longitude")
_GRID_INDEX_COLUMNS = ["lat_step", "lon_step"]


def compute_tornado_day_hazard(
    events: DataFrame, radius_miles: float = HAZARD_RADIUS_MILES
) -> DataFrame:
    """Compute tornado counts, tornado days and the fraction of years with a tornado for each grid point.

    A confirmed event counts toward grid points within ``radius_miles`` of its begin or end point. Events are
    exploded to those few points to avoid a join, then partially aggregated by grid point and day before the shuffle.
    """
    confirmed = events.filter(IS_DATED_CONFIRMED)
    years_on_record = confirmed.agg(
        F.max(local_year()) - F.min(local_year()) + 1
    ).scalar()
    endpoints_expr = f"stack(2, true, {', '.join(BEGIN_POINT)}, false, {', '.join(END)}) AS (is_begin, {', '.join(Point())})"
    points = confirmed.selectExpr(
        "date(occurred_at) AS day", "rating_value", *BEGIN_POINT, endpoints_expr
    ).filter(Point().is_usable())
    is_duplicate_match = (
        ~col("is_begin")
        & BEGIN_POINT.is_usable()
        & (haversine_miles(BEGIN_POINT, _GRID_POINT) <= radius_miles)
    )
    return (
        _explode_nearby_grid_points(points, radius_miles)
        .filter(~coalesce(is_duplicate_match, lit(False)))
        .groupBy(*_GRID_INDEX_COLUMNS, "day")
        .agg(
            count("*").alias("tornadoes"),
            expr("any(rating_value >= 2) AS is_significant"),
        )
        .groupBy(_GRID_INDEX_COLUMNS)
        .agg(
            F.sum("tornadoes").alias("tornadoes"),
            count("*").alias("tornado_days"),
            count_if("is_significant").alias("significant_days"),
            count_distinct(year("day")).alias("yearly_chance"),
        )
        .withColumn("yearly_chance", col("yearly_chance") / years_on_record)
    )


def _explode_nearby_grid_points(points: DataFrame, radius_miles: float) -> DataFrame:
    """Explode each point to one row per grid point within ``radius_miles``, handling the antimeridian and poles."""
    angular_radius = radius_miles / EARTH_RADIUS_MILES + 1e-9
    steps_per_180_deg = 180 * STEPS_PER_DEGREE
    lat_delta = f"{math.degrees(angular_radius)}D"
    lon_delta = f"degrees(asin({math.sin(angular_radius)}D / cos(radians(latitude))))"

    def build_steps_expr(center: str, delta: str) -> str:
        lower, upper = (
            f"({center} {sign} {delta}) * {STEPS_PER_DEGREE}" for sign in "-+"
        )
        return f"sequence(int(ceil({lower})), int(floor({upper})))"

    lon_steps_expr = f"IF(abs(latitude) + {lat_delta} < 90, {build_steps_expr('longitude', lon_delta)}, sequence(-{steps_per_180_deg}, {steps_per_180_deg - 1}))"
    return (
        points.selectExpr(
            "*", f"explode({build_steps_expr('latitude', lat_delta)}) AS lat_step"
        )
        .filter(f"abs(lat_step) <= {steps_per_180_deg // 2}")
        .selectExpr("*", f"explode({lon_steps_expr}) AS lon_step")
        .withColumn(
            "lon_step",
            expr(
                f"pmod(lon_step + {steps_per_180_deg}, {2 * steps_per_180_deg}) - {steps_per_180_deg}"
            ),
        )
        .withColumns(
            {
                coord_col: col(index_col) / STEPS_PER_DEGREE
                for coord_col, index_col in zip(
                    _GRID_POINT, _GRID_INDEX_COLUMNS, strict=True
                )
            }
        )
        .filter(haversine_miles(Point(), _GRID_POINT) <= radius_miles)
    )
