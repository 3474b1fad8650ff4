"""Revision jobs over a data directory. Jobs that write output use ``output_dir``, or a new scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormledger.ingest.confirmed import read_raw_confirmed
from stormledger.revisions import cutoffs, history
from stormledger.revisions.merge import MergedEvents
from stormledger.settings import DEFAULTS, Settings
from stormledger.sources.inputs import read_input, read_inputs
from stormledger.sources.scratch import scratch_folder
from stormledger.sources.tables import Table


def _read_confirmed_feed(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "bulk_files", "storm_details")


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events added, removed or changed by the latest release of each yearly file."""
    return history.diff_latest_revisions(*_read_confirmed_feed(spark, data_dir))


def event_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each event version with the range of releases it was valid for, and return the main columns."""
    table = Table(
        spark, output_dir or scratch_folder(spark, "history"), history.HISTORY
    )
    table.replace(history.build_version_history(*_read_confirmed_feed(spark, data_dir)))
    output_columns = (
        "event_type",
        "state",
        "tor_f_scale",
        "injuries_direct",
        "damage_property",
    )
    return table.read().select(
        "file_year", "event_id", "version", "valid_from", "valid_to", *output_columns
    )


def merge_revised_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all unapplied releases into the keyed event table, and return its main columns."""
    events = MergedEvents(spark, output_dir or scratch_folder(spark, "merged"))
    events.catch_up(*_read_confirmed_feed(spark, data_dir))
    output_columns = (
        "event_type",
        "state",
        "cz_name",
        "begin_date_time",
        "tor_f_scale",
        "damage_property",
    )
    return events.table.read().select(
        "file_year", "event_id", "inserted_in", "changed_in", *output_columns
    )


def coverage_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    since: date = date(2025, 2, 1),
) -> DataFrame:
    """Compute the refresh's coverage as of the start of each month from ``since`` to ``settings.clock``."""
    run_dates = cutoffs.month_starts(since, settings.clock)
    raw_reports = read_input(spark, data_dir, "storm_reports")
    return cutoffs.compute_historical_coverage(
        *_read_confirmed_feed(spark, data_dir), raw_reports, run_dates, settings
    )


def cutoff_blind_spots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize by state the reports that the global cutoff excludes but confirmed data does not yet cover."""
    raw_confirmed = read_raw_confirmed(spark, data_dir, settings)
    return cutoffs.find_coverage_gaps(
        raw_confirmed, read_input(spark, data_dir, "storm_reports")
    )
