"""County-level analytics. Spellings vary between feeds, so names are trimmed and uppercased for matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    try_divide,
    when,
)

from stormledger.functions.events import IS_SIGNIFICANT, local_year
from stormledger.functions.geo import BEGIN_POINT
from stormledger.functions.text import normalize_place_name
from stormledger.functions.times import seconds_between
from stormledger.operators.asof import asof_join_previous
from stormledger.schemas import BIGINT, DOUBLE, INT, struct, string_fields

COUNTY_KEY_COLUMNS = ["state", "county_key"]
SECONDS_PER_DAY = 86_400

GEOGRAPHY_SCHEMA = struct(
    **string_fields(*COUNTY_KEY_COLUMNS, "county_name"),
    spellings=BIGINT,
    event_count=BIGINT,
    first_year=INT,
    last_year=INT,
    mean_latitude=DOUBLE,
    mean_longitude=DOUBLE,
)


def with_county_key(events: DataFrame) -> DataFrame:
    """Normalize ``state`` and add ``county_key``, converting blank values to null."""
    return events.withColumns(
        {
            "state": normalize_place_name("state"),
            "county_key": normalize_place_name("county"),
        }
    )


def filter_events_with_county(events: DataFrame) -> DataFrame:
    """Filter to events with a non-blank state and county, and add the normalized county key."""
    return with_county_key(events.filter("trim(state) != '' AND trim(county) != ''"))


def build_county_geography(events: DataFrame) -> DataFrame:
    """Build one row per county with its most frequent spelling, year range and mean event coordinates."""
    spelling_stats = (
        filter_events_with_county(events)
        .groupBy(*COUNTY_KEY_COLUMNS, "county")
        .agg(
            count("*").alias("events"),
            F.min(local_year()).alias("first_year"),
            F.max(local_year()).alias("last_year"),
            count_if(BEGIN_POINT.is_usable()).alias("points"),
            *(
                F.sum(when(BEGIN_POINT.is_usable(), col(name))).alias(name)
                for name in BEGIN_POINT
            ),
        )
    )
    return spelling_stats.groupBy(COUNTY_KEY_COLUMNS).agg(
        expr("min(struct(-events, county)).county AS county_name"),
        count("*").alias("spellings"),
        F.sum("events").alias("event_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        try_divide(F.sum(BEGIN_POINT.latitude), F.sum("points")).alias("mean_latitude"),
        try_divide(F.sum(BEGIN_POINT.longitude), F.sum("points")).alias(
            "mean_longitude"
        ),
    )


def compute_return_intervals(events: DataFrame) -> DataFrame:
    """Compute the intervals between significant tornado days per county.

    Each window partition contains only one county's distinct days.
    """
    tornado_days = (
        filter_events_with_county(
            events.filter(f"{IS_SIGNIFICANT} AND occurred_at IS NOT NULL")
        )
        .selectExpr(*COUNTY_KEY_COLUMNS, "date(occurred_at) AS day")
        .distinct()
    )
    return (
        tornado_days.withColumn(
            "previous_day",
            lag("day").over(Window.partitionBy(COUNTY_KEY_COLUMNS).orderBy("day")),
        )
        .withColumn("gap", datediff("day", "previous_day"))
        .groupBy(COUNTY_KEY_COLUMNS)
        .agg(
            count("*").alias("tornado_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            avg("gap").alias("mean_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            expr(
                "min_by(previous_day, struct(-gap, previous_day)) FILTER (WHERE gap > 0) AS longest_gap_start"
            ),
        )
    )


def find_previous_significant_tornado(events: DataFrame) -> DataFrame:
    """As-of join each row to the latest strictly earlier significant confirmed tornado in the same county."""
    keyed_events = with_county_key(events)
    columns = [*COUNTY_KEY_COLUMNS, "occurred_at_utc", "event_key"]
    joined = asof_join_previous(
        keyed_events.select(columns),
        keyed_events.filter(IS_SIGNIFICANT),
        COUNTY_KEY_COLUMNS,
        "occurred_at_utc",
        "event_key",
    )
    previous_at = col("previous.occurred_at_utc")
    return joined.select(
        "event_key",
        "occurred_at_utc",
        col("previous.event_key").alias("previous_event_key"),
        previous_at.alias("previous_at_utc"),
        (seconds_between(previous_at, col("occurred_at_utc")) / SECONDS_PER_DAY).alias(
            "days_since"
        ),
    )
