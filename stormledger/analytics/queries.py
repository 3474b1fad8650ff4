"""Analytics jobs over a data directory. Stored events are read as is, including invalid and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.analytics import (
    climatology,
    counties,
    episodes,
    hazard,
    impact,
    maps,
    places,
)
from stormledger.analytics.search import SearchCriteria, find_events
from stormledger.sources.inputs import read_input
from stormledger.warehouse.store import Warehouse

ROOF_DAMAGE_IN_DIXIE = SearchCriteria(
    first_year=2000, last_year=2026, region="dixie", minimum_rating=2, text="roof"
)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_events")


def annual_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled annual confirmed counts per region, with year-over-year change and a ten-year mean."""
    return climatology.annual_trends(_read_events(spark, data_dir))


def year_to_date_pace(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Compare daily year-to-date counts with the mean and maximum of the previous thirty years."""
    return climatology.year_to_date_pace(_read_events(spark, data_dir), year)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed tornadoes and fatalities by region and local hour."""
    return climatology.hourly_profile(_read_events(spark, data_dir))


def geography_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the county dimension, which standardizes spellings across feeds."""
    table = Warehouse(spark, output_dir).table(
        "dim_geography", counties.GEOGRAPHY_SCHEMA
    )
    table.replace(counties.build_county_geography(_read_events(spark, data_dir)))
    return table.read()


def county_return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and longest interval between significant tornado days per county."""
    return counties.compute_return_intervals(_read_events(spark, data_dir))


def previous_county_tornado(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the county's previous significant tornado and the days elapsed for each event and report."""
    return counties.find_previous_significant_tornado(_read_events(spark, data_dir))


def endpoint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line between each confirmed event's endpoints and compare it with the reported path length."""
    return maps.compute_endpoint_lines(_read_events(spark, data_dir))


def map_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed and preliminary events per grid cell at three zoom levels."""
    return maps.build_density_tiles(_read_events(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify tornado hotspots as connected components of dense grid cells."""
    return maps.hotspot_regions(_read_events(spark, data_dir))


def tornado_day_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tornado days and annual tornado probability within 25 miles of each quarter-degree grid point."""
    return hazard.compute_tornado_day_hazard(_read_events(spark, data_dir))


def impact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate casualties and damage for every combination of state, decade and intensity class."""
    return impact.build_impact_cube(_read_events(spark, data_dir))


def top_impact_events(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the highest-impact confirmed tornadoes per state and decade."""
    return impact.rank_worst_events(_read_events(spark, data_dir), top_n)


def intensity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's share of tornadoes within its scale and its exact path size percentiles."""
    return impact.compute_intensity_profile(
        _read_events(spark, data_dir), read_input(spark, data_dir, "intensity_ratings")
    )


def approx_impact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of property damage, path length and path width per state."""
    return impact.compute_approx_quantiles(_read_events(spark, data_dir))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct places and tornado days by state and decade, with subtotals and a grand total."""
    return places.distinct_places(_read_events(spark, data_dir))


def frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent places in the landed confirmed feed to help identify hot keys and default locations."""
    return places.frequent_places(read_input(spark, data_dir, "storm_details"))


def outbreak_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outbreaks: runs of six or more confirmed tornadoes across all states with no gap over six hours."""
    return episodes.detect_outbreaks(_read_events(spark, data_dir))


def segment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge segments into long-track tornadoes, with total path length and casualties."""
    return episodes.segment_chains(_read_events(spark, data_dir))


def explorer_event_search(
    spark: SparkSession, data_dir: str, criteria: SearchCriteria = ROOF_DAMAGE_IN_DIXIE
) -> DataFrame:
    """Return all events matching the year, region, rating and text filters, newest first."""
    return find_events(_read_events(spark, data_dir), criteria)
