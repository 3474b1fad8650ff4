"""The event fact table: all confirmed tornadoes, plus preliminary reports later than the confirmed data.

The feeds have no common join key, so records aren't matched across them. A single cutoff timestamp prevents overlap.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stormledger.functions.events import SOURCE_SYSTEMS
from stormledger.functions.times import timestamp
from stormledger.schemas import EVENTS
from stormledger.warehouse.intensity import with_intensity
from stormledger.warehouse.staging import select_event_columns, with_cohort_flags

# Placeholder values for preliminary reports, which have no rating.
REPORT_CLASS = "Preliminary report"
REPORT_WIND_NOTE = "Preliminary Local Storm Reports do not include a damage-based F or EF wind estimate."


def with_provenance(events: DataFrame, status: str) -> DataFrame:
    """Add the status, the source system and a key that is unique across systems (null if ``event_id`` is null)."""
    source_system = SOURCE_SYSTEMS[status]
    return events.selectExpr(
        "*",
        f"concat('{source_system}:', event_id) AS event_key",
        f"'{status}' AS record_status",
        f"'{source_system}' AS source_system",
        "false AS is_surveyed_track",
    )


def filter_after_cutoff(
    staged_reports: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Return the reports strictly after the cutoff, or no rows if the cutoff is ``None``."""
    return staged_reports.filter(col("occurred_at_utc") > timestamp(cutoff))


def build_confirmed_events(
    staged: DataFrame, intensity_dim: DataFrame, *extra_cols: str
) -> DataFrame:
    """Transform staged confirmed records into fact rows, with ``extra_cols`` after the fact columns."""
    events = with_provenance(
        with_intensity(with_cohort_flags(staged), intensity_dim), "confirmed"
    )
    return select_event_columns(events, *EVENTS.names, *extra_cols)


def build_preliminary_events(staged: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Transform staged reports after the cutoff into fact rows."""
    events = with_provenance(
        with_cohort_flags(filter_after_cutoff(staged, cutoff)), "preliminary"
    )
    rating_placeholders = {
        "intensity_class": lit(REPORT_CLASS),
        "wind_estimate_note": lit(REPORT_WIND_NOTE),
    }
    return select_event_columns(events.withColumns(rating_placeholders), *EVENTS.names)


def event_fact(
    confirmed: DataFrame,
    preliminary: DataFrame,
    intensity_dim: DataFrame,
    cutoff: datetime | None,
) -> DataFrame:
    """Build the 36-column fact table from the two staged feeds without shuffling either."""
    return build_confirmed_events(confirmed, intensity_dim).unionByName(
        build_preliminary_events(preliminary, cutoff)
    )
