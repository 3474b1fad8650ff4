"""Build the index document, which lists the time coverage and event counts per year but contains no events."""

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when
from pyspark.sql.types import ArrayType

from stormledger.errors import ReleaseRejectedError
from stormledger.functions.events import IS_CONFIRMED, IS_PRELIMINARY, count_where
from stormledger.functions.times import UTC_OFFSET, timestamp
from stormledger.publishing.payloads import (
    SCHEMA_VERSION,
    camel_case,
    format_display_time,
)
from stormledger.publishing.shards import YearCounts
from stormledger.schemas import BIGINT, INT, struct, string_fields

INDEX_FILE = "index.json"
SOURCE_COVERAGE = "Confirmed tornadoes in the cohort states, followed by preliminary reports since the last of them."

COVERAGE_COLUMNS = (
    "confirmed_through",
    "preliminary_from",
    "preliminary_through",
    "preliminary_count",
)
YEAR_ENTRY = struct(year=INT, count=BIGINT)
INDEX = struct(
    **string_fields("schemaVersion", "sourceMode", "generatedAt", "sourceCoverage"),
    eventCoverage=struct(
        **string_fields("confirmedThrough", "preliminaryFrom", "preliminaryThrough"),
        preliminaryCount=BIGINT,
    ),
    eventYearIndex=ArrayType(YEAR_ENTRY),
)


def compute_coverage(events: DataFrame) -> DataFrame:
    """Aggregate events into one row of ``COVERAGE_COLUMNS`` and ``event_count``.

    The earliest and latest events are selected by UTC timestamp but displayed in local time.
    """
    since_epoch = col("occurred_at_utc") - timestamp(datetime(1970, 1, 1))
    tie_breakers = [
        isnull("event_key"),
        col("event_key"),
        format_display_time().alias("shown"),
    ]

    def first_display_time(status_filter: str, sort_key: Column, alias: str) -> Column:
        is_eligible = expr(
            f"{status_filter} AND occurred_at IS NOT NULL AND occurred_at_utc IS NOT NULL"
        )
        return F.min(when(is_eligible, F.struct(sort_key, *tie_breakers)))[
            "shown"
        ].alias(alias)

    return events.agg(
        first_display_time(IS_CONFIRMED, -since_epoch, "confirmed_through"),
        first_display_time(IS_PRELIMINARY, since_epoch, "preliminary_from"),
        first_display_time(IS_PRELIMINARY, -since_epoch, "preliminary_through"),
        count_where(IS_PRELIMINARY, "preliminary_count"),
        count("*").alias("event_count"),
    )


def build_index_document(
    events: DataFrame, counts: YearCounts, generated_at: datetime
) -> str:
    """Build the index of ``events`` as compact JSON.

    Raises ``ReleaseRejectedError`` if ``counts`` do not sum to the recomputed event count.
    """
    coverage = compute_coverage(events).collect()[0]
    if sum(counts.values()) != coverage.event_count:
        raise ReleaseRejectedError(
            "index_mismatch",
            f"the years list {sum(counts.values())} of {coverage.event_count} events",
        )
    document = {
        "schemaVersion": SCHEMA_VERSION,
        "sourceMode": "pipeline",
        "generatedAt": generated_at.isoformat() + UTC_OFFSET,
        "sourceCoverage": SOURCE_COVERAGE,
        "eventCoverage": {
            camel_case(name): coverage[name] for name in COVERAGE_COLUMNS
        },
        "eventYearIndex": [
            {"year": year, "count": counts[year]}
            for year in sorted(counts, reverse=True)
        ],
    }
    return json.dumps(document, separators=(",", ":"))
