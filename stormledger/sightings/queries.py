"""Report analysis jobs over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.functions.geo import Point
from stormledger.ingest.reports import deduplicate_reports, parse_report_arrivals
from stormledger.settings import DEFAULTS, Settings
from stormledger.sightings import clusters, matching
from stormledger.sightings.corrections import find_corrections
from stormledger.sources.inputs import read_input
from stormledger.warehouse.queries import stage_confirmed


def _build_matches(
    spark: SparkSession, data_dir: str, settings: Settings, *columns: str
) -> DataFrame:
    reports = deduplicate_reports(
        parse_report_arrivals(read_input(spark, data_dir, "storm_reports")),
        "valid_at",
        *Point(),
        *columns
    )
    return matching.match_reports(
        reports.drop("arrival_seq", "copies"),
        stage_confirmed(spark, data_dir, settings),
    )


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report ids that are versions of the same sighting, with the current version's id."""
    return find_corrections(read_input(spark, data_dir, "storm_reports"))


def report_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports that likely describe the same tornado, by proximity in time and space."""
    return clusters.report_clusters(read_input(spark, data_dir, "storm_reports"))


def match_reports_to_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each report up to the cutoff to the most likely confirmed tornado."""
    return _build_matches(spark, data_dir, settings).select(
        "report_id", "event_id", "seconds_apart", "miles_apart"
    )


def report_verification(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how many reports match a confirmed tornado, by forecast office and observer type."""
    return matching.compute_verification_rates(
        _build_matches(spark, data_dir, settings, "wfo", "source")
    )
