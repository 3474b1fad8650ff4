"""Entry points that backfill streaming jobs from a data folder. Jobs resume in ``output_dir`` or use a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.settings import DEFAULTS, Settings
from stormledger.sources.inputs import read_inputs
from stormledger.sources.scratch import scratch_folder
from stormledger.streaming.backfill import backfill
from stormledger.streaming.events import CurrentEvents, RawConfirmedLog
from stormledger.streaming.reports import (
    CurrentReports,
    FeedLateness,
    HourlyReports,
    ReportBursts,
)


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_folder(spark, "stream")


def stream_ingest_confirmed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean confirmed-feed records as they arrive, and append each cohort tornado exactly once."""
    df = backfill(
        RawConfirmedLog(spark, _resolve_output_dir(spark, output_dir), settings),
        data_dir,
        "storm_details",
    )
    output_cols = (
        "event_id",
        "state",
        "county",
        "occurred_at",
        "tor_f_scale",
        "property_damage_usd",
        "crop_damage_usd",
    )
    return df.select("row_id", "file_name", *output_cols)


def stream_current_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the event fact table from both feeds, retracting superseded reports as the cutoff advances."""
    listing, ratings = read_inputs(spark, data_dir, "bulk_files", "intensity_ratings")
    job = CurrentEvents(
        spark, _resolve_output_dir(spark, output_dir), listing, ratings, settings
    )
    output_cols = (
        "state",
        "county",
        "rating_code",
        "injuries",
        "source_attribution",
        "record_status",
    )
    return backfill(job, data_dir, "storm_details", "storm_reports").select(
        "event_key", "occurred_at", "occurred_at_utc", *output_cols
    )


def stream_upsert_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming reports, keeping the latest record for each report ID."""
    return backfill(
        CurrentReports(spark, _resolve_output_dir(spark, output_dir)),
        data_dir,
        "storm_reports",
    )


def stream_hourly_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct tornado reports per state and hour as the feed arrives."""
    return backfill(
        HourlyReports(spark, _resolve_output_dir(spark, output_dir)),
        data_dir,
        "storm_reports",
    )


def stream_report_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of tornado reports at each forecast office as the feed arrives."""
    return backfill(
        ReportBursts(spark, _resolve_output_dir(spark, output_dir)),
        data_dir,
        "storm_reports",
    )


def stream_feed_lateness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the report feed for unparseable, future-dated and late rows per fetch date."""
    return backfill(
        FeedLateness(spark, _resolve_output_dir(spark, output_dir)),
        data_dir,
        "storm_reports",
    )
