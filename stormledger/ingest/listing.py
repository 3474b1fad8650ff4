"""The confirmed feed's directory listing: one file per year and revision, each a full snapshot of its year."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    max_by,
    regexp_extract,
    when,
)

from stormledger.errors import MissingSourceYearsError
from stormledger.functions.text import sql_in_list, anchor_pattern
from stormledger.settings import Settings

# Matches a yearly details file name, capturing its year and revision.
DETAILS_FILE_PATTERN = anchor_pattern(
    r"StormEvents_details-ftp_v1\.0_d(\d{4})_c(\d{8})\.csv\.gz"
)

FilesByYear = dict[int, str]


def file_year() -> Column:
    """Extract the year from ``file_name``. Individual events in the file may fall in a different year."""
    return regexp_extract("file_name", DETAILS_FILE_PATTERN, 1).try_cast("int")


def file_revision() -> Column:
    """Extract the sortable eight-digit revision from ``file_name``."""
    return regexp_extract("file_name", DETAILS_FILE_PATTERN, 2)


def revision_on(day: date) -> str:
    """Return the revision string for a file released on ``day``."""
    return day.strftime("%Y%m%d")


def parse_file_revisions(listing: DataFrame) -> DataFrame:
    """Return ``file_year``, ``file_name`` and ``revision`` for each listed details file, including duplicates."""
    files = listing.filter(col("file_name").rlike(DETAILS_FILE_PATTERN))
    return files.select(
        file_year().alias("file_year"), "file_name", file_revision().alias("revision")
    )


def filter_released_before(listing: DataFrame, day: date) -> DataFrame:
    """Filter the listing to files released strictly before ``day``."""
    return listing.filter(file_revision() < revision_on(day))


def get_latest_files(listing: DataFrame) -> DataFrame:
    """Return each year's latest file and revision count. Modification times don't follow revision order."""
    return (
        parse_file_revisions(listing)
        .groupBy("file_year")
        .agg(
            max_by("file_name", "revision").alias("file_name"),
            F.max("revision").alias("revision"),
            count_distinct("revision").cast("int").alias("revision_count"),
        )
    )


def select_files_by_year(listing: DataFrame, years: range) -> FilesByYear:
    """Map each of ``years`` to its latest file name, omitting years with no file."""
    latest_files = get_latest_files(listing).filter(
        col("file_year").between(years.start, years.stop - 1)
    )
    return dict(sorted(latest_files.select("file_year", "file_name").collect()))


def require_files(files_by_year: FilesByYear, years: Iterable[int]) -> None:
    """Raise ``MissingSourceYearsError`` if any of ``years`` has no file, listing every missing year."""
    if missing := [year for year in years if year not in files_by_year]:
        raise MissingSourceYearsError(missing)


def require_past_files(files_by_year: FilesByYear, settings: Settings) -> None:
    """Raise if any past year has no file. The current year is optional, as its file may take weeks to appear."""
    require_files(files_by_year, settings.years[:-1])


def is_from_files(file_names: Iterable[str]) -> Column:
    """Match ``file_name`` against a literal list, so predicate pushdown skips other files' Parquet row groups."""
    names = list(file_names)
    return expr(f"file_name IN {sql_in_list(names)}" if names else "false")


def compute_year_coverage(listing: DataFrame, settings: Settings) -> DataFrame:
    """Return each expected year's file and status: ``found``, ``skipped`` (current year only) or ``error``."""
    years = listing.sparkSession.range(
        settings.years.start, settings.years.stop, numPartitions=1
    )
    year = col("file_year")
    status = when(col("file_name").isNotNull(), "found").when(
        year == settings.current_year, "skipped"
    )
    return (
        years.selectExpr("int(id) AS file_year")
        .join(get_latest_files(listing), "file_year", "left")
        .select(
            year,
            when(year <= settings.last_baseline_year, "baseline")
            .otherwise("refresh")
            .alias("job"),
            "file_name",
            status.otherwise("error").alias("status"),
        )
    )
