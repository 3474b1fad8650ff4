"""Tornado climatology. Events are pre-aggregated, so all window functions run over calendar periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    hour,
    lag,
    lead,
    row_number,
    try_divide,
    when,
)

from stormledger.functions.cohorts import REGION_FLAGS
from stormledger.functions.events import (
    IS_CONFIRMED,
    IS_DATED_CONFIRMED,
    IS_PRELIMINARY,
    IS_SIGNIFICANT,
    count_where,
    in_local_years,
    local_year,
)
from stormledger.functions.numbers import positive_total
from stormledger.functions.text import sql_in_list
from stormledger.warehouse.marts import explode_regions

MOVING_AVERAGE_YEARS = 10
CLIMATE_NORMAL_YEARS = 30


def annual_trends(events: DataFrame) -> DataFrame:
    """Return gap-filled annual confirmed counts per region, with year-over-year change and a moving average."""
    region_structs = ", ".join(
        f"struct('{region}' AS region, count_if({flag}) AS confirmed,"
        f" count_if({flag} AND {IS_SIGNIFICANT}) AS significant)"
        for region, flag in REGION_FLAGS.items()
    )
    annual_counts = (
        events.filter(IS_DATED_CONFIRMED)
        .groupBy(local_year().alias("counted_year"))
        .agg(expr(f"array({region_structs}) AS regions"))
        .selectExpr("counted_year", "inline(regions)")
    )
    gap_filled = (
        annual_counts.withColumn(
            "next_year",
            lead("counted_year").over(
                Window.partitionBy("region").orderBy("counted_year")
            ),
        )
        .selectExpr(
            "*",
            "explode(sequence(counted_year, coalesce(next_year - 1, counted_year))) AS year",
        )
        .selectExpr(
            "region",
            "year",
            "IF(year = counted_year, confirmed, 0) AS confirmed_tornadoes",
            "IF(year = counted_year, significant, 0) AS significant_tornadoes",
        )
    )
    region_window = Window.partitionBy("region").orderBy("year")
    confirmed = col("confirmed_tornadoes")
    moving_avg = avg(confirmed).over(
        region_window.rowsBetween(1 - MOVING_AVERAGE_YEARS, 0)
    )
    return gap_filled.withColumns(
        {
            "significant_share": try_divide("significant_tornadoes", confirmed),
            "yearly_change": confirmed - lag(confirmed).over(region_window),
            "ten_year_mean": when(
                row_number().over(region_window) >= MOVING_AVERAGE_YEARS, moving_avg
            ),
        }
    )


def year_to_date_pace(
    events: DataFrame, year: int, normal_years: int = CLIMATE_NORMAL_YEARS
) -> DataFrame:
    """Return daily cumulative counts per region for ``year``, with the mean and maximum of the preceding years.

    Prior years are aligned by month and day. If ``year`` is not a leap year, 29 February maps to 1 March.
    """
    first_year = year - normal_years
    aligned_date = expr(
        f"date_add(make_date({year}, month(occurred_at), 1), day(occurred_at) - 1)"
    )
    daily_counts = (
        explode_regions(events.filter(in_local_years(first_year, year)))
        .groupBy(
            "region", local_year().alias("year"), aligned_date.alias("calendar_day")
        )
        .agg(
            count_where(IS_CONFIRMED, "confirmed"),
            count_where(IS_PRELIMINARY, "preliminary"),
        )
    )
    date_spine = (
        events.sparkSession.range(first_year, year + 1, numPartitions=1)
        .selectExpr(
            "int(id) AS year", f"explode(array{sql_in_list(REGION_FLAGS)}) AS region"
        )
        .selectExpr(
            "*",
            f"explode(sequence(make_date({year}, 1, 1), make_date({year}, 12, 31))) AS calendar_day",
        )
    )
    ytd_window = Window.partitionBy("region", "year").orderBy("calendar_day")
    return (
        date_spine.join(daily_counts, ["region", "year", "calendar_day"], "left")
        .fillna(0)
        .withColumns(
            {
                name: F.sum(name).over(ytd_window)
                for name in ("confirmed", "preliminary")
            }
        )
        .groupBy("region", "calendar_day")
        .agg(
            expr(f"max(confirmed) FILTER (WHERE year = {year}) AS confirmed_to_date"),
            expr(
                f"max(preliminary) FILTER (WHERE year = {year}) AS preliminary_to_date"
            ),
            expr(f"avg(confirmed) FILTER (WHERE year < {year}) AS normal_to_date"),
            expr(f"max(confirmed) FILTER (WHERE year < {year}) AS record_to_date"),
        )
    )


def hourly_profile(events: DataFrame) -> DataFrame:
    """Aggregate confirmed tornadoes and fatalities by region and local hour.

    Preliminary reports are excluded because their timestamps are in UTC.
    """
    confirmed = col("confirmed_tornadoes")
    return (
        explode_regions(events.filter(IS_DATED_CONFIRMED))
        .groupBy("region", hour("occurred_at").alias("local_hour"))
        .agg(
            count("*").alias("confirmed_tornadoes"),
            count_where(IS_SIGNIFICANT, "significant_tornadoes"),
            count_where("fatalities > 0", "deadly_tornadoes"),
            positive_total("fatalities"),
        )
        .withColumn(
            "share_of_region",
            confirmed / F.sum(confirmed).over(Window.partitionBy("region")),
        )
    )
