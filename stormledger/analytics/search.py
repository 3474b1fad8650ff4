"""Search queries for the event explorer."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit, lower

from stormledger.functions.cohorts import REGION_FLAGS
from stormledger.functions.events import IS_CONFIRMED, in_local_years
from stormledger.operators.ordering import with_global_row_number
from stormledger.sources.scratch import materialize

SEARCH_COLUMNS = ("county", "begin_location", "end_location", "narrative")
RESULT_COLUMNS = (
    "event_key",
    "occurred_at",
    "occurred_at_utc",
    "state",
    "county",
    "rating_code",
)


@dataclass(frozen=True)
class SearchCriteria:
    """Filters for confirmed events: local year range, region, minimum rating and case-insensitive ``text`` match."""

    first_year: int
    last_year: int
    region: str
    minimum_rating: int
    text: str


def find_events(events: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """Return all matching events with a ``position`` column for pagination, numbered newest first."""
    search_text = lower(lit(criteria.text))
    matches = (
        events.filter(f"{IS_CONFIRMED} AND {REGION_FLAGS[criteria.region]}")
        .filter(in_local_years(criteria.first_year, criteria.last_year))
        .filter(col("rating_value") >= criteria.minimum_rating)
        .filter(
            reduce(
                or_, (lower(column).contains(search_text) for column in SEARCH_COLUMNS)
            )
        )
    )
    tie_breakers = (
        asc_nulls_last(name) for name in RESULT_COLUMNS if name != "occurred_at_utc"
    )
    # Row numbering samples its input first, so materialize to avoid scanning the narratives twice.
    results = materialize(matches.select(*RESULT_COLUMNS))
    numbered = with_global_row_number(
        results, [desc_nulls_last("occurred_at_utc"), *tie_breakers], "position"
    )
    return numbered.select("position", *RESULT_COLUMNS)
