"""Analysis of the confirmed cutoff: its historical values and the reports it currently excludes."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if

from stormledger.functions.events import count_where
from stormledger.functions.text import sql_in_list
from stormledger.functions.times import timestamp
from stormledger.ingest.confirmed import raw_confirmed
from stormledger.ingest.listing import revision_on
from stormledger.ingest.reports import ReportWindow, parse_report_arrivals
from stormledger.revisions.history import rank_revisions
from stormledger.schemas import BIGINT, DATE, STRING, TIMESTAMP, struct
from stormledger.settings import Settings
from stormledger.sources.literals import literal_table
from stormledger.warehouse.staging import max_event_timestamp


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from the month of ``start_date`` through the month of ``end_date``."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def compute_historical_coverage(
    listing: DataFrame,
    details: DataFrame,
    feed: DataFrame,
    run_dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Return the cutoff, confirmed row count and included report count as of the start of each run date.

    Each feed is read once for all dates: confirmed events are aggregated per file, and reports are
    deduplicated to their earliest fetch time.
    """
    file_stats = (
        raw_confirmed(details, settings, keep=["file_name"])
        .groupBy("file_name")
        .agg(max_event_timestamp().alias("latest"), count("*").alias("rows"))
    )
    daily_stats = (
        rank_revisions(listing)
        .filter(col("file_year").between(settings.first_year, settings.current_year))
        .join(file_stats, "file_name")
        .selectExpr(
            "*", f"explode(array{sql_in_list(map(revision_on, run_dates))}) AS day"
        )
        .filter("revision < day AND (next_revision < day) IS NOT TRUE")
        .groupBy("day")
        .agg(F.max("latest"), F.sum("rows"))
    )
    stats_by_day = {
        day: (cutoff, row_count) for day, cutoff, row_count in daily_stats.collect()
    }
    runs = [(day, *stats_by_day.get(revision_on(day), (None, 0))) for day in run_dates]

    def run_date_if_included(day: date, cutoff: datetime | None) -> str:
        start, end = (
            f"TIMESTAMP_NTZ '{bound}'"
            for bound in ReportWindow.after(cutoff, datetime.combine(day, time()))
        )
        is_included = (
            f"fetched_at < {end} AND valid_at BETWEEN {start} AND {end}"
            if cutoff
            else "false"
        )
        return f"IF({is_included}, DATE '{day}', NULL)"

    report_counts = (
        parse_report_arrivals(feed)
        .groupBy("report_id", "valid_at")
        .agg(F.min("fetched_at").alias("fetched_at"))
        .selectExpr(
            f"explode(array({', '.join(run_date_if_included(day, cutoff) for day, cutoff, _ in runs)})) AS run_date"
        )
        .groupBy("run_date")
        .agg(count("*").alias("preliminary_reports"))
    )
    schema = struct(run_date=DATE, cutoff=TIMESTAMP, confirmed_rows=BIGINT)
    return (
        literal_table(feed.sparkSession, runs, schema)
        .join(report_counts, "run_date", "left")
        .fillna(0)
    )


def find_coverage_gaps(raw_events: DataFrame, feed: DataFrame) -> DataFrame:
    """Count each state's reports that are after the global cutoff, superseded by its own confirmed data, or neither.

    The last group is ``hidden``: the state's surveys lag, but another state's have advanced the cutoff past them.
    """
    cutoff_rows = raw_events.groupBy("state").agg(max_event_timestamp()).collect()
    global_cutoff = timestamp(
        max((cutoff for _, cutoff in cutoff_rows if cutoff), default=None)
    )
    # Safe to broadcast: raw rows only contain the 13 cohort state codes.
    state_cutoffs = literal_table(
        feed.sparkSession, cutoff_rows, struct(state=STRING, state_cutoff=TIMESTAMP)
    )
    report_counts = (
        parse_report_arrivals(feed)
        .select("report_id", "state", "valid_at")
        .distinct()
        .join(broadcast(state_cutoffs), "state", "left")
        .groupBy("state")
        .agg(
            count_if(col("valid_at") > global_cutoff).alias("admitted"),
            count_where("valid_at <= state_cutoff", "superseded"),
            count("*").alias("reports"),
        )
    )
    return (
        state_cutoffs.join(report_counts, "state", "full")
        .fillna(0)
        .withColumn("global_cutoff", global_cutoff)
        .selectExpr(
            "state",
            "state_cutoff",
            "global_cutoff",
            "admitted",
            "superseded",
            "reports - admitted - superseded AS hidden",
        )
    )
