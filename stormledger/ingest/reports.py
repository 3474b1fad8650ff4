"""Ingestion of the preliminary feed. Reports have no source ID, may be resent or corrected, and are superseded
once confirmed data covers their period."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    floor,
    least,
    lit,
    sha1,
    substring,
    upper,
)

from stormledger.functions.cohorts import is_cohort_code
from stormledger.functions.feed_times import (
    parse_report_timestamp,
    normalize_report_time,
)
from stormledger.functions.numbers import parse_double
from stormledger.functions.text import strip
from stormledger.functions.times import (
    UTC_OFFSET,
    format_iso_timestamp,
    seconds_between,
    timestamp,
)
from stormledger.operators.columns import with_column_evaluated_once
from stormledger.operators.keyed import latest_per_key
from stormledger.schemas import INT, RAW_PRELIMINARY, TIMESTAMP, struct
from stormledger.settings import Settings
from stormledger.sources.literals import literal_table

REPORT_TYPE = "TORNADO"

# A report ID is this prefix followed by the truncated SHA-1 of these fields, in this order.
ID_PREFIX = "iem_lsr_"
ID_DIGITS = 16
IDENTITY_FIELDS = (
    "valid",
    "wfo",
    "typetext",
    "city",
    "county",
    "state",
    "lat",
    "lon",
    "remark",
)

# The longest period that the report service returns in one request.
REQUEST_SPAN = timedelta(days=31)


class ReportWindow(NamedTuple):
    """The time range of reports to ingest. Both bounds are inclusive, but the window is empty if ``start >= end``."""

    start: datetime
    end: datetime

    @classmethod
    def after(cls, cutoff: datetime | None, end_time: datetime) -> "ReportWindow":
        """Return the window from one second after ``cutoff`` (or January 1 if there is none) to ``end_time``."""
        return cls(
            cutoff + timedelta(seconds=1) if cutoff else datetime(end_time.year, 1, 1),
            end_time,
        )

    @classmethod
    def of_run(cls, cutoff: datetime | None, settings: Settings) -> "ReportWindow":
        """Return the window after ``cutoff`` up to the run time. ``settings`` can override either bound."""
        return cls.after(
            settings.report_start or cutoff, settings.report_end or settings.clock
        )

    def since_ever(self) -> "ReportWindow":
        return self._replace(start=datetime.min)

    def holds(self, time_col: str) -> Column:
        """Return a predicate that checks whether ``time_col`` is within the window."""
        if self.start >= self.end:
            return lit(False)
        return col(time_col).between(timestamp(self.start), timestamp(self.end))

    def spans(self, duration: timedelta) -> Iterator[tuple[datetime, datetime]]:
        """Yield the bounds of consecutive intervals of ``duration``, truncating the last at the window end."""
        start = self.start
        while start < self.end:
            yield start, min(start + duration, self.end)
            start += duration


def select_cohort_tornado_reports(feed: DataFrame) -> DataFrame:
    """Filter the feed to tornado reports in cohort states, leaving the rows unchanged."""
    return feed.filter(
        (upper("typetext") == REPORT_TYPE) & is_cohort_code("upper(state)")
    )


def normalize_identity_fields(fields: Sequence[str] = IDENTITY_FIELDS) -> Column:
    """Return the raw fields hashed into the report ID, trimmed and with nulls replaced by empty strings."""
    return array(*(coalesce(strip(field), lit("")) for field in fields))


def report_id() -> Column:
    """Build a content-based ID. Resends share an ID even if padding or observer differs; corrections get a new one."""
    return concat(
        lit(ID_PREFIX),
        substring(sha1(array_join(normalize_identity_fields(), "|")), 1, ID_DIGITS),
    )


def with_report_time(feed: DataFrame) -> DataFrame:
    """Add ``valid_at``, the report's UTC timestamp, or null if it cannot be parsed."""
    normalized_df = feed.withColumn("_time", normalize_report_time("valid"))
    return with_column_evaluated_once(
        normalized_df, "valid_at", parse_report_timestamp("_time")
    ).drop("_time")


def parse_report_arrivals(feed: DataFrame, **derived_columns: Column) -> DataFrame:
    """Parse cohort tornado report arrivals into typed rows with IDs, dropping those without a valid timestamp.

    Supports batch and streaming input. ``derived_columns`` are computed from the raw source fields.
    """
    text_columns = ("county", "city", "source", "remark", "wfo", "mag", "qualifier")
    return (
        with_report_time(select_cohort_tornado_reports(feed))
        .filter("valid_at IS NOT NULL")
        .select(
            report_id().alias("report_id"),
            "valid_at",
            upper("state").alias("state"),
            *(expr(f"nullif({name}, '') AS {name}") for name in text_columns),
            parse_double("lat").alias("latitude"),
            parse_double("lon").alias("longitude"),
            "arrival_seq",
            "fetched_at",
            *(column.alias(name) for name, column in derived_columns.items()),
        )
    )


def deduplicate_reports(arrivals: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and ``arrival_seq`` from each report's latest arrival, with its arrival count as ``copies``."""
    selected_df = arrivals.select("report_id", *columns, "arrival_seq")
    return latest_per_key(selected_df, ["report_id"], "arrival_seq", copies=count("*"))


RAW_INPUT_COLUMNS = (
    "valid_at",
    "state",
    "county",
    "city",
    "source",
    "remark",
    "latitude",
    "longitude",
    "wfo",
    "mag",
    "qualifier",
)


def to_raw_preliminary(reports: DataFrame, settings: Settings) -> DataFrame:
    """Convert deduplicated reports containing ``RAW_INPUT_COLUMNS`` to the raw table schema."""
    return reports.withColumns(
        {
            "valid_at": format_iso_timestamp(col("valid_at"), lit(UTC_OFFSET)),
            "report_type": lit(REPORT_TYPE),
            "magnitude": col("mag"),
            "magnitude_qualifier": col("qualifier"),
            "source_url": lit(settings.reports_url),
            "fetched_at": timestamp(settings.clock),
        }
    ).selectExpr(*RAW_PRELIMINARY.names)


def raw_preliminary(
    feed: DataFrame, window: ReportWindow, settings: Settings
) -> DataFrame:
    """Build the raw table rows. Duplicates share a timestamp, so the window filter can run before the shuffle."""
    arrivals = parse_report_arrivals(feed).filter(window.holds("valid_at"))
    return to_raw_preliminary(
        deduplicate_reports(arrivals, *RAW_INPUT_COLUMNS), settings
    )


def split_window_into_requests(
    feed: DataFrame,
    cutoff: datetime | None,
    settings: Settings,
    span: timedelta = REQUEST_SPAN,
) -> DataFrame:
    """Split the window after ``cutoff`` into consecutive requests, with report and arrival counts for each."""
    window = ReportWindow.of_run(cutoff, settings)
    spans = [
        (span_number, cutoff, *bounds)
        for span_number, bounds in enumerate(window.spans(span), start=1)
    ]
    schema = struct(
        span_number=INT, cutoff=TIMESTAMP, span_start=TIMESTAMP, span_end=TIMESTAMP
    )
    elapsed_spans = floor(
        seconds_between(timestamp(window.start), col("valid_at")) / span.total_seconds()
    )
    counts = (
        parse_report_arrivals(feed)
        .filter(window.holds("valid_at"))
        .groupBy(
            least(elapsed_spans + 1, lit(len(spans))).cast("int").alias("span_number")
        )
        .agg(
            count_distinct("report_id").alias("report_count"),
            count("*").alias("arrival_count"),
        )
    )
    return (
        literal_table(feed.sparkSession, spans, schema)
        .join(counts, "span_number", "left")
        .fillna(0)
    )
