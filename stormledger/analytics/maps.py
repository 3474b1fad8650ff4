"""Event map layers: endpoint lines, density tiles and hotspot regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, struct, when

from stormledger.functions.events import IS_CONFIRMED, status_counts
from stormledger.functions.geo import (
    BEGIN_POINT,
    END,
    bearing_degrees,
    grid_cell,
    haversine_miles,
)
from stormledger.functions.numbers import positive_or_null
from stormledger.operators.components import connected_components
from stormledger.schemas import COUNT_COLUMNS
from stormledger.sources.scratch import materialize

CELL_MILLIDEGREES = (4000, 1000, 250)
HOTSPOT_CELL_DEGREES = 0.25
HOTSPOT_DENSITY = 1.5


def compute_endpoint_lines(events: DataFrame) -> DataFrame:
    """Compute the distance and bearing between each confirmed event's endpoints, and validate its path length.

    The line connects two reported points; it is not a surveyed track.
    """
    line_miles = col("line_miles")
    path_miles = positive_or_null("path_length_miles")
    endpoints_differ = expr(
        "begin_latitude != end_latitude OR begin_longitude != end_longitude"
    )
    length_status = (
        when(path_miles.isNull(), "no_length")
        .when(path_miles < 0.5 * line_miles - 1, "too_short")
        .when(path_miles > 2 * line_miles + 1, "too_long")
        .otherwise("plausible")
    )
    return (
        events.filter(expr(IS_CONFIRMED) & BEGIN_POINT.is_usable() & END.is_usable())
        .select(
            "event_key",
            "path_length_miles",
            haversine_miles(BEGIN_POINT, END).alias("line_miles"),
            when(endpoints_differ, bearing_degrees(BEGIN_POINT, END)).alias(
                "bearing_degrees"
            ),
        )
        .withColumn("verdict", length_status)
    )


def build_density_tiles(
    events: DataFrame, cell_sizes: Sequence[int] = CELL_MILLIDEGREES
) -> DataFrame:
    """Count events per grid cell at each size, aggregating once at the finest resolution and then rolling up."""
    min_size = min(cell_sizes)
    if any(size % min_size for size in cell_sizes):
        raise ValueError("every cell size must be a multiple of the smallest")
    base_cells = (
        events.filter(BEGIN_POINT.is_usable())
        .groupBy(*grid_cell(BEGIN_POINT, min_size / 1000))
        .agg(
            *status_counts(),
            expr(
                f"max(rating_value) FILTER (WHERE {IS_CONFIRMED}) AS max_rating_value"
            ),
        )
    )
    parent_cell_indices = (
        expr(f"int(floor({axis} / (cell_millidegrees / {min_size}))) AS {axis}")
        for axis in ("cell_row", "cell_col")
    )
    return (
        base_cells.withColumn("cell_millidegrees", explode(lit(list(cell_sizes))))
        .groupBy("cell_millidegrees", *parent_cell_indices)
        .agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            F.max("max_rating_value").alias("max_rating_value"),
        )
    )


def hotspot_regions(
    events: DataFrame, min_density_ratio: float = HOTSPOT_DENSITY
) -> DataFrame:
    """Group cells with at least ``min_density_ratio`` times the mean count into 8-connected regions.

    After the first aggregation, the row count is bounded by the number of cells (about a million worldwide).
    """
    cells = materialize(
        events.filter(expr(IS_CONFIRMED) & BEGIN_POINT.is_usable())
        .groupBy(*grid_cell(BEGIN_POINT, HOTSPOT_CELL_DEGREES))
        .agg(count("*").alias("tornadoes"))
    )
    cell_count, total_tornadoes = cells.selectExpr(
        "count(*)", "coalesce(sum(tornadoes), 0)"
    ).first()
    # Pad the row stride so that neighbor offsets don't wrap around the grid.
    row_stride = 2 * int(360 / HOTSPOT_CELL_DEGREES)
    dense_cells = cells.filter(
        col("tornadoes") * cell_count >= min_density_ratio * total_tornadoes
    ).selectExpr("*", f"cell_row * {row_stride} + cell_col AS node")
    edges = dense_cells.selectExpr(
        "node AS a",
        f"explode(array(1, {row_stride - 1}, {row_stride}, {row_stride + 1})) AS step",
    ).join(dense_cells.selectExpr("node AS b"), expr("a + step = b"))
    region_window = Window.partitionBy(coalesce("component", "node"))
    first_cell = F.min(struct("cell_row", "cell_col")).over(region_window)
    return dense_cells.join(connected_components(edges), "node", "left").select(
        "cell_row",
        "cell_col",
        "tornadoes",
        first_cell["cell_row"].alias("region_row"),
        first_cell["cell_col"].alias("region_col"),
        count("*").over(region_window).alias("region_cells"),
        F.sum("tornadoes").over(region_window).alias("region_tornadoes"),
    )
