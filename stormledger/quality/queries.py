"""Data quality checks on a data folder. Checks return violations; ``checks.require_no_violations`` raises on them."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from stormledger.functions.events import IS_CONFIRMED, local_decade
from stormledger.quality import checks, event_rules
from stormledger.quality.profile import profile_columns
from stormledger.quality.quarantine import Quarantine
from stormledger.quality.suite import QualityReport
from stormledger.quality.zones import find_unusual_offsets
from stormledger.schemas import INTENSITIES
from stormledger.settings import DEFAULTS, Settings
from stormledger.sources.inputs import read_input, read_inputs
from stormledger.sources.scratch import scratch_folder
from stormledger.warehouse import intensity, marts
from stormledger.warehouse.queries import build_warehouse, stage_confirmed


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_events")


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the warehouse, run all its data tests, and return the stored outcomes."""
    report = QualityReport(build_warehouse(spark, data_dir, output_dir, settings))
    report.run(read_input(spark, data_dir, "intensity_ratings"))
    return report.table.read()


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event columns by record status and decade."""
    return profile_columns(
        _read_events(spark, data_dir),
        record_status=col("record_status"),
        decade=local_decade(),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a null key, time or state column."""
    violations = checks.find_null_values(
        _read_events(spark, data_dir), event_rules.REQUIRED_COLUMNS
    )
    return violations.select("event_key", "event_id", "column_name")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event keys. A ``version_count`` of 1 means exact duplicates; more means conflicting rows."""
    return checks.find_duplicate_keys(_read_events(spark, data_dir), "event_key")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses, source systems and rating scales that are not among the accepted values."""
    accepted_values = {
        "stored_events": event_rules.ACCEPTED_EVENT_VALUES,
        "intensity_ratings": event_rules.ACCEPTED_RATING_VALUES,
    }
    violations = {
        table: checks.find_unexpected_values(
            read_input(spark, data_dir, table), accepted_values[table]
        )
        for table in accepted_values
    }
    event_violations, rating_violations = (
        df.select(lit(table).alias("table_name"), "*")
        for table, df in violations.items()
    )
    return event_violations.unionByName(rating_violations)


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative injury and fatality counts."""
    violations = checks.find_negative_values(
        _read_events(spark, data_dir), event_rules.CASUALTY_COLUMNS
    )
    return violations.select("event_key", "column_name", "bad_value")


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate combinations of location and time, even if their event keys differ."""
    return checks.find_grain_duplicates(
        _read_events(spark, data_dir),
        event_rules.LOCATION_AND_TIME_COLUMNS,
        "event_key",
    )


def check_event_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a non-cohort state, a malformed offset, invalid coordinates or inconsistent provenance."""
    return checks.find_invalid_rows(
        _read_events(spark, data_dir), event_rules.DOMAIN_RULES
    ).select("event_key", "rules")


def check_preliminary_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return preliminary reports that confirmed data should already have superseded."""
    violations = event_rules.find_superseded_reports(_read_events(spark, data_dir))
    return violations.select(
        "event_key", "state", "occurred_at_utc", "confirmed_through"
    )


def check_preliminary_unset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return preliminary reports with a non-null rating, path, casualty or damage column."""
    violations = checks.find_invalid_rows(
        _read_events(spark, data_dir), event_rules.UNSET_RULES, "set_columns"
    )
    return violations.select("event_key", "set_columns")


def check_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose key, UTC time, cohort flags or rating columns don't match their source values."""
    violations = event_rules.find_inconsistencies(
        *read_inputs(spark, data_dir, "stored_events", "intensity_ratings")
    )
    return violations.select("event_key", "rule")


def check_unusual_offsets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return confirmed events whose UTC offset differs from their county's most common by more than a DST shift."""
    return find_unusual_offsets(stage_confirmed(spark, data_dir, settings))


def quarantine_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write events to publishable and quarantined partitions, and return the quarantined ones with their reasons."""
    quarantine = Quarantine(spark, output_dir or scratch_folder(spark, "quarantine"))
    quarantine.screen(_read_events(spark, data_dir))
    return quarantine.held().select("event_key", "record_status", "reasons")


def check_intensity_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid rating definitions in the dimension or on confirmed events, with the rules they violate."""
    events, ratings = read_inputs(spark, data_dir, "stored_events", "intensity_ratings")
    columns = [name for name in INTENSITIES.names if name != "wind_estimate_note"]
    event_definitions = events.filter(IS_CONFIRMED).select(
        lit("stored_events").alias("table_name"), *columns
    )
    definitions = event_definitions.union(
        ratings.select(lit("intensity_ratings"), *columns)
    )
    violations = checks.find_invalid_rows(definitions, intensity.DEFINITION_RULES)
    return violations.groupBy(violations.columns).agg(count("*").alias("row_count"))


def check_dimension_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected rating codes missing from the dimension, with the number of events that use each."""
    events, ratings = read_inputs(spark, data_dir, "stored_events", "intensity_ratings")
    missing_codes = (
        intensity.validate_dimension(ratings).filter("is_missing").select("rating_code")
    )
    event_counts = events.groupBy("rating_code").agg(count("*").alias("row_count"))
    return missing_codes.join(event_counts, "rating_code", "left").fillna(0)


def check_month_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonality mart rows with a month outside 1 to 12. Null months, from undated events, pass."""
    return event_rules.find_invalid_months(
        marts.monthly_seasonality(_read_events(spark, data_dir))
    )


def check_source_freshness(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days_ahead: Sequence[int] = (0, 3, 7),
) -> DataFrame:
    """Return the report feed's freshness at each of ``days_ahead`` from ``settings.clock``, assuming no new fetches."""
    check_times = [settings.clock + timedelta(days=days) for days in days_ahead]
    return checks.check_freshness(
        read_input(spark, data_dir, "storm_reports"), check_times
    )
