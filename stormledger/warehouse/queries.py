"""Staging, fact and mart jobs that read from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from stormledger.functions.cohorts import REGION_FLAGS
from stormledger.ingest.confirmed import is_tornado, read_raw_confirmed
from stormledger.ingest.reports import ReportWindow, raw_preliminary
from stormledger.settings import DEFAULTS, Settings
from stormledger.sources.inputs import read_input, read_inputs
from stormledger.warehouse import catalog, fact, intensity, marts, staging
from stormledger.warehouse.store import Warehouse


def _load_staged_reports(
    spark: SparkSession, data_dir: str, window: ReportWindow, settings: Settings
) -> DataFrame:
    return staging.staged_preliminary(
        raw_preliminary(read_input(spark, data_dir, "storm_reports"), window, settings)
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> Warehouse:
    """Load both raw tables, build all marts and return the warehouse."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.raw_confirmed.replace(read_raw_confirmed(spark, data_dir, settings))
    warehouse.load_reports(read_input(spark, data_dir, "storm_reports"), settings)
    warehouse.build_marts(read_input(spark, data_dir, "intensity_ratings"))
    return warehouse


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each source row's path size, coordinates and casualties as numbers. Malformed values never fail the job."""
    measures = staging.parse_measures()
    return (
        read_input(spark, data_dir, "storm_details")
        .withColumns(measures)
        .select("row_id", *measures)
    )


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw tornado rating with its normalized code and row count."""
    rating_counts = (
        read_input(spark, data_dir, "storm_details")
        .filter(is_tornado())
        .groupBy("tor_f_scale")
        .count()
    )
    code = intensity.normalize_rating("tor_f_scale")
    return rating_counts.select(
        "tor_f_scale", code.alias("rating_code"), col("count").alias("row_count")
    )


def enrich_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each source tornado's rating with its scale, class and wind estimate."""
    details, ratings = read_inputs(
        spark, data_dir, "storm_details", "intensity_ratings"
    )
    return intensity.with_intensity(
        details.filter(is_tornado()).select("row_id", "tor_f_scale"),
        ratings,
        "tor_f_scale",
    )


def intensity_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rating dimension and return it with missing and invalid codes flagged."""
    table = Warehouse(spark, output_dir).dim_intensities
    table.replace(read_input(spark, data_dir, "intensity_ratings"))
    return intensity.validate_dimension(table.read())


def split_event_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each raw confirmed event's timestamp string into local time, UTC time and UTC offset."""
    raw = read_raw_confirmed(spark, data_dir, settings).selectExpr(
        "event_id", "occurred_at AS time_text"
    )
    return raw.withColumns(staging.parse_event_times("time_text"))


def confirmed_cutoff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest confirmed UTC timestamp across all states as a single row."""
    return read_raw_confirmed(spark, data_dir, settings).agg(
        staging.max_event_timestamp().alias("cutoff")
    )


def stage_confirmed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage the current confirmed tornadoes with typed columns and cohort flags."""
    return staging.with_cohort_flags(
        staging.staged_confirmed(read_raw_confirmed(spark, data_dir, settings))
    )


def stage_preliminary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage the reports since the confirmed cutoff in the event schema, with cohort flags."""
    window = ReportWindow.of_run(
        staging.confirmed_cutoff(read_raw_confirmed(spark, data_dir, settings)),
        settings,
    )
    return staging.with_cohort_flags(
        _load_staged_reports(spark, data_dir, window, settings)
    )


def preliminary_after_cutoff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all received reports that pass the fact table's cutoff filter, including future-dated ones."""
    cutoff = staging.confirmed_cutoff(read_raw_confirmed(spark, data_dir, settings))
    reports = _load_staged_reports(
        spark, data_dir, ReportWindow(cutoff or datetime.max, datetime.max), settings
    )
    return fact.filter_after_cutoff(reports, cutoff).select(
        "event_id", "occurred_at_utc", "state", "county"
    )


def tag_provenance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the event key, record status and source system of every staged row in both feeds."""
    confirmed = stage_confirmed(spark, data_dir, settings)
    reports = stage_preliminary(spark, data_dir, settings)
    return fact.with_provenance(confirmed.select("event_id"), "confirmed").unionByName(
        fact.with_provenance(reports.select("event_id"), "preliminary")
    )


def event_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the 36-column event fact table, partitioned by local year, and read it back."""
    staged = staging.staged_confirmed(read_raw_confirmed(spark, data_dir, settings))
    confirmed = fact.build_confirmed_events(
        staged, read_input(spark, data_dir, "intensity_ratings")
    )

    def load_reports_after_cutoff(written_events: DataFrame) -> DataFrame:
        """Build preliminary events, reading the cutoff from the written confirmed rows to avoid reparsing timestamps."""
        cutoff = written_events.agg(F.max("occurred_at_utc")).collect()[0][0]
        reports = _load_staged_reports(
            spark, data_dir, ReportWindow.of_run(cutoff, settings), settings
        )
        return fact.build_preliminary_events(reports, cutoff)

    table = Warehouse(spark, output_dir).fct_events
    table.replace(confirmed, then=load_reports_after_cutoff)
    return table.read()


def materialize_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    database: str = catalog.DATABASE,
) -> DataFrame:
    """Build the warehouse, register its views and documented tables, and return the catalog inventory."""
    warehouse = build_warehouse(spark, data_dir, output_dir, settings)
    warehouse.catalog.register(database)
    return warehouse.catalog.inventory(database)


def cohort_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive cohort flags from each stored event's state."""
    return staging.with_cohort_flags(
        read_input(spark, data_dir, "stored_events").select("event_key", "state")
    )


def cohort_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored event and region it belongs to. An Alabama event appears twice."""
    events = read_input(spark, data_dir, "stored_events").select(
        "event_key", "state", *REGION_FLAGS.values()
    )
    return marts.explode_regions(events).drop(*REGION_FLAGS.values())


def annual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Alabama's confirmed, preliminary and significant tornadoes by local year."""
    return marts.annual_counts(read_input(spark, data_dir, "stored_events")).orderBy(
        asc_nulls_last("year")
    )


def county_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, injuries and the highest rating per Alabama county, by descending confirmed tornado count."""
    counties = marts.aggregate_county_impact(
        read_input(spark, data_dir, "stored_events")
    )
    return counties.orderBy(
        desc("confirmed_tornadoes"), asc_nulls_last("state"), asc_nulls_last("county")
    )


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tornadoes by calendar month for each of the three regions."""
    monthly_counts = marts.monthly_seasonality(
        read_input(spark, data_dir, "stored_events")
    )
    return monthly_counts.orderBy("region", asc_nulls_last("month_number"))
