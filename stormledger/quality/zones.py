"""Detect UTC offsets that are well-formed but wrong for the event's location.

The loader accepts any offset given in a time zone label and otherwise uses a default. A wrong offset shifts the
event's UTC timestamp, which affects event ordering and possibly the cutoff.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stormledger.analytics.counties import COUNTY_KEY_COLUMNS, filter_events_with_county
from stormledger.functions.times import offset_minutes
from stormledger.sources.scratch import materialize

DAYLIGHT_SAVING_MINUTES = 60


def find_unusual_offsets(
    staged_events: DataFrame, tolerance_minutes: int = DAYLIGHT_SAVING_MINUTES
) -> DataFrame:
    """Return staged confirmed events whose offset is more than the tolerance from their county's most common one."""
    county_events = filter_events_with_county(staged_events).selectExpr(
        "event_id", *COUNTY_KEY_COLUMNS, "occurred_at_utc_offset AS utc_offset"
    )
    offsets = materialize(county_events).filter("utc_offset IS NOT NULL")
    most_common_offsets = (
        offsets.groupBy(*COUNTY_KEY_COLUMNS, "utc_offset")
        .count()
        .groupBy(COUNTY_KEY_COLUMNS)
        .agg(
            expr("min(struct(-count, utc_offset)).utc_offset AS usual_offset"),
            expr("max(count) / sum(count) AS usual_share"),
        )
    )
    deviation_minutes = offset_minutes(col("utc_offset")) - offset_minutes(
        col("usual_offset")
    )
    return (
        offsets.join(materialize(most_common_offsets), COUNTY_KEY_COLUMNS)
        .select(
            *offsets.columns,
            "usual_offset",
            "usual_share",
            deviation_minutes.alias("minutes_off")
        )
        .filter(F.abs("minutes_off") > tolerance_minutes)
    )
