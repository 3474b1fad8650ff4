"""Ingestion jobs for a data directory. Jobs that write data use ``output_dir``, or a new scratch directory if unset."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from stormledger.errors import OverlappingYearsError
from stormledger.functions.cohorts import is_cohort_state, state_code
from stormledger.functions.feed_times import zone_offset_source, zone_offset
from stormledger.functions.numbers import parse_dollars
from stormledger.functions.times import to_utc
from stormledger.ingest import confirmed, landed, listing, reports
from stormledger.ingest.baseline import BaselineExtract
from stormledger.settings import DEFAULTS, Settings
from stormledger.sources.csv_files import StoredFiles
from stormledger.sources.inputs import read_input, read_inputs
from stormledger.sources.scratch import scratch_folder
from stormledger.warehouse.staging import confirmed_cutoff
from stormledger.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def _files(spark: SparkSession, data_dir: str, feed: str) -> StoredFiles:
    return landed.filter_files_by_feed(
        read_input(spark, data_dir, "landed_files"), feed
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed confirmed-feed files (plain or gzip) into the 20 source columns, as strings."""
    return landed.parse_confirmed_records(_files(spark, data_dir, "confirmed"))


def resolve_source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed report files into the 12 source columns, accepting current or legacy headers."""
    return landed.parse_report_records(_files(spark, data_dir, "preliminary"))


def land_confirmed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the landed confirmed-feed files to ``storm_details`` rows, numbered in arrival order."""
    files = _files(spark, data_dir, "confirmed")
    return landed.to_storm_details(files, landed.assign_file_numbers(files))


def ingest_landed_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build raw report rows from the landed report files without a cutoff, keeping the latest record per report."""
    files = _files(spark, data_dir, "preliminary")
    feed = landed.to_storm_reports(
        files, landed.assign_file_numbers(files), settings.clock
    )
    window = reports.ReportWindow.of_run(None, settings)
    return reports.raw_preliminary(
        feed, window if settings.report_start else window.since_ever(), settings
    )


def source_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the landed files: missing expected columns and ignored extra columns."""
    return landed.detect_header_drift(read_input(spark, data_dir, "landed_files"))


def latest_revision_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each year's file in the directory listing."""
    return listing.get_latest_files(read_input(spark, data_dir, "bulk_files"))


def missing_source_years(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Report whether each expected year has a file. If ``strict``, raise an error listing any missing past years."""
    files = read_input(spark, data_dir, "bulk_files")
    if strict:
        listing.require_past_files(
            listing.select_files_by_year(files, settings.years), settings
        )
    return listing.compute_year_coverage(files, settings)


def normalize_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's normalized state code and filter result under both the loader and extract rules."""
    return read_input(spark, data_dir, "storm_details").select(
        "row_id",
        state_code("state").alias("load_state"),
        state_code("state", fold_case=True).alias("extract_state"),
        is_cohort_state("state").alias("load_keeps"),
        is_cohort_state("state", fold_case=True).alias("extract_keeps"),
    )


def filter_cohort_tornadoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that pass the loader's event type and state filter, across all files and revisions."""
    return confirmed.select_cohort_tornadoes(
        read_input(spark, data_dir, "storm_details")
    )


def filter_preliminary_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the received tornado reports for cohort states, including resent duplicates."""
    return reports.select_cohort_tornado_reports(
        read_input(spark, data_dir, "storm_reports")
    )


def resolve_utc_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's fixed UTC offset and whether it came from the time zone label or the default."""
    return read_input(spark, data_dir, "storm_details").select(
        "row_id",
        zone_offset("cz_timezone").alias("utc_offset"),
        zone_offset_source("cz_timezone").alias("basis"),
    )


def parse_local_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each source row's local timestamp, resolving its century and offset, and add the UTC equivalent."""
    local_time_df = confirmed.with_local_time(
        read_input(spark, data_dir, "storm_details"), settings.current_year
    )
    utc_time = to_utc(col("local_clock"), col("utc_offset"))
    return local_time_df.select(
        "row_id", "occurred_at", utc_time.alias("occurred_at_utc")
    )


def parse_damage_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each source row's property and crop damage into dollar amounts."""
    return read_input(spark, data_dir, "storm_details").select(
        "row_id",
        parse_dollars("damage_property").alias("property_damage_usd"),
        parse_dollars("damage_crops").alias("crop_damage_usd"),
    )


def parse_report_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each received report row's timestamp to UTC from any supported format."""
    return reports.with_report_time(
        read_input(spark, data_dir, "storm_reports")
    ).select("arrival_seq", "valid_at")


def report_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content-based ID of each received report row, for tracing a stored report back to its arrivals."""
    return read_input(spark, data_dir, "storm_reports").select(
        "arrival_seq", reports.report_id().alias("report_id")
    )


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cohort tornado reports, keeping the latest arrival of each."""
    arrivals = reports.parse_report_arrivals(
        read_input(spark, data_dir, "storm_reports")
    )
    return reports.deduplicate_reports(
        arrivals,
        "valid_at",
        "state",
        "county",
        "city",
        "source",
        "remark",
        "wfo",
        "latitude",
        "longitude",
    )


def source_row_accounting(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows of each landed confirmed-feed file by load outcome."""
    files, details = read_inputs(spark, data_dir, "bulk_files", "storm_details")
    return confirmed.count_row_outcomes(
        details,
        listing.select_files_by_year(files, settings.years),
        settings.current_year,
    )


def incremental_report_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the period since the confirmed cutoff into 31-day requests, with report and arrival counts for each."""
    cutoff = confirmed_cutoff(confirmed.read_raw_confirmed(spark, data_dir, settings))
    return reports.split_window_into_requests(
        read_input(spark, data_dir, "storm_reports"), cutoff, settings
    )


def ingest_confirmed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the raw confirmed table with the cohort tornadoes from each year's latest file."""
    table = Warehouse(spark, output_dir).raw_confirmed
    table.replace(confirmed.read_raw_confirmed(spark, data_dir, settings))
    return table.read()


def ingest_preliminary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the raw report table with the reports after the confirmed cutoff, or ``report_start`` if set.

    If the raw confirmed table has not been loaded yet, the cutoff is computed from its source data.
    """
    warehouse = Warehouse(spark, output_dir)
    if not settings.report_start and not warehouse.raw_confirmed.version():
        cutoff = confirmed_cutoff(
            confirmed.read_raw_confirmed(spark, data_dir, settings)
        )
        settings = replace(settings, report_start=cutoff)
    warehouse.load_reports(read_input(spark, data_dir, "storm_reports"), settings)
    return warehouse.raw_preliminary.read()


def raw_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load landed files in overwrite and append modes, then summarize the raw confirmed table by state.

    Overwriting is idempotent, so loading the first file twice leaves one copy. All files are then appended,
    which duplicates the first file's rows because appending never deduplicates.
    """
    table = Warehouse(spark, output_dir).raw_confirmed
    files = _files(spark, data_dir, "confirmed")
    is_first = col("file_id") == files.listing().agg(F.min("file_id")).first()[0]
    first_file = StoredFiles(
        read_input(spark, data_dir, "landed_files").filter(is_first)
    )
    first_file_df, all_files_df = (
        confirmed.raw_confirmed(landed.parse_confirmed_records(batch), settings)
        for batch in (first_file, files)
    )
    table.replace(first_file_df)
    table.replace(first_file_df)
    table.append(all_files_df)
    return (
        table.read()
        .groupBy("state")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_ids"),
            count_if(isnull("occurred_at")).alias("undated_rows"),
            F.sum("property_damage_usd").alias("property_damage_usd"),
        )
    )


def _build_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> BaselineExtract:
    extract = BaselineExtract(spark, output_dir or scratch_folder(spark, "baseline"))
    files, details = read_inputs(spark, data_dir, "bulk_files", "storm_details")
    extract.build(
        files, details, settings.first_year, settings.last_baseline_year, settings
    )
    return extract


def baseline_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the baseline years' cohort tornadoes as gzip CSV with a manifest, and read them back."""
    return _build_baseline(spark, data_dir, output_dir, settings).read()


def baseline_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the baseline and return its manifest summary: source, retrieval time, years and totals."""
    return _build_baseline(spark, data_dir, output_dir, settings).manifest_headline()


def baseline_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    stages: tuple[tuple[int, int], ...] = ((1950, 1999), (2000, 2024), (2020, 2025)),
) -> DataFrame:
    """Build the baseline incrementally, one year range per stage, and return its manifest by year.

    A stage that overlaps previously loaded years is rejected entirely; later stages still run.
    """
    extract = BaselineExtract(spark, output_dir or scratch_folder(spark, "baseline"))
    files, details = read_inputs(spark, data_dir, "bulk_files", "storm_details")
    extract.build(files, details, *stages[0], settings)
    for first_year, last_year in stages[1:]:
        try:
            extract.append(files, details, first_year, last_year, settings)
        except OverlappingYearsError as exc:
            log.warning("refused %d-%d: %s", first_year, last_year, exc)
    return extract.manifest_rows()
