"""Confirmed feed ingestion: filter storm records to raw cohort tornado rows without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from stormledger.functions.cohorts import is_cohort_state, state_code
from stormledger.functions.feed_times import (
    correct_century,
    normalize_local_time,
    parse_local_timestamp,
    zone_offset,
)
from stormledger.functions.numbers import parse_dollars
from stormledger.functions.times import format_iso_timestamp
from stormledger.ingest.listing import FilesByYear, is_from_files, select_files_by_year
from stormledger.operators.columns import with_column_evaluated_once
from stormledger.schemas import RAW_CONFIRMED
from stormledger.settings import Settings
from stormledger.sources.inputs import read_inputs

EVENT_TYPE = "Tornado"


def is_tornado() -> Column:
    return col("event_type") == EVENT_TYPE


def select_cohort_tornadoes(source: DataFrame, fold_case: bool = False) -> DataFrame:
    """Filter source records to tornadoes in cohort states, leaving their values unchanged."""
    return source.filter(is_tornado() & is_cohort_state("state", fold_case))


def with_local_time(source: DataFrame, current_year: int) -> DataFrame:
    """Add ``local_clock``, ``utc_offset`` and ``occurred_at``, which combines the two as an ISO 8601 string."""
    normalized = source.withColumn("_time", normalize_local_time("begin_date_time"))
    parsed = normalized.withColumn("_time", parse_local_timestamp("_time"))
    return (
        with_column_evaluated_once(
            parsed, "local_clock", correct_century("_time", current_year)
        )
        .withColumn("utc_offset", zone_offset("cz_timezone"))
        .withColumn(
            "occurred_at", format_iso_timestamp(col("local_clock"), col("utc_offset"))
        )
        .drop("_time")
    )


def raw_confirmed(
    source: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Transform batch or streaming source records into raw table rows, with any ``keep`` columns first.

    Only state, time and damage are parsed. Rows with duplicate IDs, missing IDs or unparseable timestamps
    are retained so that the data tests can report them.
    """
    derived_cols = {
        "state": state_code("state"),
        "county": expr("nullif(cz_name, '')"),
        "property_damage_usd": parse_dollars("damage_property"),
        "crop_damage_usd": parse_dollars("damage_crops"),
        "source_url": lit(settings.confirmed_url),
    }
    derived_names = {*derived_cols, "occurred_at"}
    return (
        with_local_time(select_cohort_tornadoes(source), settings.current_year)
        .withColumns(derived_cols)
        .selectExpr(
            *keep,
            *(
                name if name in derived_names else f"nullif({name}, '') AS {name}"
                for name in RAW_CONFIRMED.names
            ),
        )
    )


def read_raw_confirmed(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read raw rows from each year's latest file in ``data_dir``. Never falls back to an older revision."""
    listing, details = read_inputs(spark, data_dir, "bulk_files", "storm_details")
    return raw_confirmed(
        details.filter(
            is_from_files(select_files_by_year(listing, settings.years).values())
        ),
        settings,
    )


def count_row_outcomes(
    details: DataFrame, files_by_year: FilesByYear, current_year: int
) -> DataFrame:
    """Count each file's rows by outcome: loaded, loaded with a data quality issue, or the reason for exclusion."""
    outcome = (
        when(~is_from_files(files_by_year.values()), "unused_file")
        .when(~coalesce(is_tornado(), lit(False)), "other_type")
        .when(~is_cohort_state("state", fold_case=True), "other_state")
        .when(~is_cohort_state("state"), "state_spelling")
        .when(expr("coalesce(event_id, '') = ''"), "loaded_without_id")
    )
    # Skip timestamp parsing for rows that already have an outcome.
    classified = details.withColumn("outcome", outcome).withColumn(
        "begin_date_time", expr("IF(outcome IS NULL, begin_date_time, NULL)")
    )
    return (
        with_local_time(classified, current_year)
        .groupBy(
            "file_name",
            expr(
                "coalesce(outcome, nvl2(local_clock, 'loaded', 'loaded_undated')) AS outcome"
            ),
        )
        .agg(count("*").alias("row_count"))
    )
