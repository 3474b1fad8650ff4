"""Validation rules for event tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stormledger.functions.cohorts import COHORT_STATES, REGION_FLAGS, REGION_STATES
from stormledger.functions.events import IS_CONFIRMED, IS_PRELIMINARY, SOURCE_SYSTEMS
from stormledger.functions.text import sql_in_list, sql_text, anchor_pattern
from stormledger.functions.times import OFFSET_PATTERN, to_utc
from stormledger.quality.checks import reconcile_mart, explode_violations
from stormledger.schemas import COUNT_COLUMNS, INTENSITIES
from stormledger.warehouse.intensity import SCALES, UNRATED
from stormledger.warehouse.marts import annual_counts

TIME_COLUMNS = ("occurred_at", "occurred_at_utc", "occurred_at_utc_offset")
REQUIRED_COLUMNS = ("event_key", "event_id", *TIME_COLUMNS, "state")
CASUALTY_COLUMNS = ("injuries", "fatalities")
LOCATION_AND_TIME_COLUMNS = (
    "state",
    "county",
    "occurred_at_utc",
    "begin_latitude",
    "begin_longitude",
)

ACCEPTED_EVENT_VALUES = {
    "record_status": tuple(SOURCE_SYSTEMS),
    "source_system": tuple(SOURCE_SYSTEMS.values()),
}
ACCEPTED_RATING_VALUES = {"scale_system": (*SCALES, UNRATED)}
MONTH_OUT_OF_RANGE = "month_number NOT BETWEEN 1 AND 12"

_HAS_OFFSET = f"occurred_at_utc_offset RLIKE {sql_text(anchor_pattern(OFFSET_PATTERN))}"

DOMAIN_RULES = {
    "state": f"state NOT IN {sql_in_list(COHORT_STATES)}",
    "offset": f"({_HAS_OFFSET}) IS NOT TRUE",
    "latitude": "abs(begin_latitude) > 90 OR abs(end_latitude) > 90",
    "longitude": "abs(begin_longitude) > 180 OR abs(end_longitude) > 180",
    "half_point": "isnull(begin_latitude) != isnull(begin_longitude) OR isnull(end_latitude) != isnull(end_longitude)",
    "provenance": " OR ".join(
        f"record_status = '{status}' AND source_system != '{system}'"
        for status, system in SOURCE_SYSTEMS.items()
    ),
    "surveyed_track": "is_surveyed_track",
}

# These values come only from a damage survey, so they must be null in preliminary reports.
CONFIRMED_ONLY_COLUMNS = (
    "rating_code",
    "scale_system",
    "rating_value",
    "wind_estimate_low_mph",
    "wind_estimate_high_mph",
    "path_length_miles",
    "path_width_yards",
    "end_latitude",
    "end_longitude",
    "injuries",
    "fatalities",
    "property_damage_usd",
    "crop_damage_usd",
)
UNSET_RULES = {
    column: f"{IS_PRELIMINARY} AND {column} IS NOT NULL"
    for column in CONFIRMED_ONLY_COLUMNS
}


def find_superseded_reports(events: DataFrame) -> DataFrame:
    """Return preliminary reports at or before the latest confirmed timestamp, added as ``confirmed_through``."""
    cutoff = events.filter(IS_CONFIRMED).agg(F.max("occurred_at_utc")).scalar()
    return (
        events.filter(IS_PRELIMINARY)
        .withColumn("confirmed_through", cutoff)
        .filter("occurred_at_utc <= confirmed_through")
    )


def find_inconsistencies(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Validate derived columns against their sources and return one row per event and violated ``rule``."""
    rating_struct = f"struct({', '.join(INTENSITIES.names)})"
    flag_mismatch = " OR ".join(
        f"{flag} IS DISTINCT FROM (state IN {sql_in_list(REGION_STATES[region])})"
        for region, flag in REGION_FLAGS.items()
    )
    rules = {
        "key": "_key IS NOT NULL AND event_key IS DISTINCT FROM _key",
        "utc": f"{_HAS_OFFSET} AND _utc != occurred_at_utc",
        "flags": f"state IS NOT NULL AND ({flag_mismatch})",
        "rating": f"{IS_CONFIRMED} AND {rating_struct} IS DISTINCT FROM _definition",
    }
    expected = {
        "_key": expr("concat(source_system, ':', event_id)"),
        "_utc": to_utc(col("occurred_at"), col("occurred_at_utc_offset")),
    }
    joined = events.join(
        ratings.selectExpr("rating_code", f"{rating_struct} AS _definition"),
        "rating_code",
        "left",
    )
    return explode_violations(joined.withColumns(expected), rules).drop(
        "_definition", *expected
    )


def reconcile_annual_mart(mart: DataFrame, events: DataFrame) -> DataFrame:
    """Return the years where the stored annual mart differs from counts recomputed from the events."""
    measures = dict(
        zip(COUNT_COLUMNS, ("confirmed", "preliminary", "significant"), strict=True)
    )
    return reconcile_mart(mart, annual_counts(events), "year", measures)


def find_invalid_months(monthly_mart: DataFrame) -> DataFrame:
    """Return the rows of a monthly mart with a month outside 1 to 12."""
    return monthly_mart.filter(MONTH_OUT_OF_RANGE)
