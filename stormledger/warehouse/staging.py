"""Staging layer: conform both raw feeds to a common typed event schema.

Event time is stored in three columns because no Spark type preserves a per-row UTC offset. Local time
determines the year and month, UTC time determines ordering and the cutoff, and the offset is published
alongside the local time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, upper

from stormledger.functions.cohorts import cohort_flags
from stormledger.functions.numbers import parse_double, parse_integer
from stormledger.functions.times import split_iso_timestamp, to_utc
from stormledger.schemas import EVENTS

STAGED_COLUMNS = (
    "event_id",
    "occurred_at",
    "occurred_at_utc",
    "occurred_at_utc_offset",
    "state",
    "county",
    "begin_location",
    "end_location",
    "rating_code",
    "path_length_miles",
    "path_width_yards",
    "begin_latitude",
    "begin_longitude",
    "end_latitude",
    "end_longitude",
    "injuries",
    "fatalities",
    "property_damage_usd",
    "crop_damage_usd",
    "narrative",
    "source_url",
)


def parse_event_times(column: str) -> dict[str, Column]:
    """Parse an ISO timestamp string column into local time, UTC time and UTC offset columns."""
    local_time, offset = split_iso_timestamp(col(column))
    return {
        "occurred_at": local_time,
        "occurred_at_utc": to_utc(local_time, offset),
        "occurred_at_utc_offset": offset,
    }


def parse_measures() -> dict[str, Column]:
    """Parse path size, coordinates and casualties. Casualties default to 0, since a survey that lists none found none."""
    return {
        "path_length_miles": parse_double("tor_length"),
        "path_width_yards": parse_integer("tor_width"),
        "begin_latitude": parse_double("begin_lat"),
        "begin_longitude": parse_double("begin_lon"),
        "end_latitude": parse_double("end_lat"),
        "end_longitude": parse_double("end_lon"),
        "injuries": coalesce(parse_integer("injuries_direct"), lit(0)),
        "fatalities": coalesce(parse_integer("deaths_direct"), lit(0)),
    }


def select_event_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, filling event columns missing from ``df`` with typed nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                name
                if name in existing_columns
                else f"CAST(NULL AS {EVENTS[name].dataType.simpleString()}) AS {name}"
            )
            for name in columns
        )
    )


def staged_confirmed(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Conform raw confirmed rows to the staging schema, followed by any ``extra_columns``."""
    renamed = {"rating_code": upper("tor_f_scale"), "narrative": col("event_narrative")}
    return raw.withColumns(
        parse_event_times("occurred_at") | parse_measures() | renamed
    ).selectExpr(*STAGED_COLUMNS, *extra_columns)


def staged_preliminary(raw: DataFrame) -> DataFrame:
    """Conform reports (point observations in UTC) to the staging schema. Survey-only fields are null, never 0."""
    renamed = raw.withColumns(parse_event_times("valid_at")).withColumnsRenamed(
        {
            "report_id": "event_id",
            "city": "begin_location",
            "latitude": "begin_latitude",
            "longitude": "begin_longitude",
            "remark": "narrative",
            "source": "source_attribution",
        }
    )
    return select_event_columns(
        renamed, *STAGED_COLUMNS, "source_attribution", "wfo", "fetched_at"
    )


def with_cohort_flags(staged: DataFrame) -> DataFrame:
    return staged.withColumns(cohort_flags("state"))


def max_event_timestamp() -> Column:
    """Return the aggregate expression that computes the cutoff from raw confirmed rows."""
    return F.max(parse_event_times("occurred_at")["occurred_at_utc"])


def confirmed_cutoff(raw_confirmed: DataFrame) -> datetime | None:
    """Return the latest confirmed UTC timestamp across all states. Reports up to it are considered superseded."""
    return raw_confirmed.agg(max_event_timestamp()).collect()[0][0]
