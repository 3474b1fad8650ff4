"""Record parsing and header drift detection for landed CSV files from both feeds."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from stormledger.functions.text import sql_in_list, sql_text
from stormledger.functions.times import timestamp
from stormledger.operators.ordering import with_global_row_number
from stormledger.schemas import (
    CONFIRMED_FIELDS,
    REPORT_FIELDS,
    STORM_DETAILS,
    STORM_REPORTS,
)
from stormledger.sources.csv_files import (
    RECORD_NUMBER_BITS,
    CsvFiles,
    HeaderNames,
    StoredFiles,
    header_names,
)

FEED_HEADERS = {
    "confirmed": header_names(CONFIRMED_FIELDS),
    "preliminary": header_names(REPORT_FIELDS, older_names={"qualifier": "qualify"}),
}


def filter_files_by_feed(landed_files: DataFrame, feed: str) -> StoredFiles:
    return StoredFiles(landed_files.filter(col("feed") == feed))


def parse_confirmed_records(files: CsvFiles) -> DataFrame:
    """Parse confirmed-feed files into records with ``file_id`` and the 20 source fields."""
    return files.records(FEED_HEADERS["confirmed"]).drop("record_number")


def parse_report_records(files: CsvFiles) -> DataFrame:
    """Parse report files into records with ``file_id`` and the 12 source fields."""
    return files.records(FEED_HEADERS["preliminary"]).drop("record_number")


def assign_file_numbers(files: CsvFiles, offset: int = 0) -> DataFrame:
    """Return the listing with a sequential ``file_number`` in arrival order, continuing from ``offset``."""
    numbered_files = with_global_row_number(files.listing(), ["file_id"], "file_number")
    return numbered_files.withColumn("file_number", col("file_number") + offset)


def _parse_records_with_sequence(
    files: CsvFiles, numbered_files: DataFrame, feed: str, seq_col: str
) -> DataFrame:
    """Parse records, adding ``file_name`` and a unique sequence number ordered by file number, then record number."""
    records = files.records(FEED_HEADERS[feed]).join(numbered_files, "file_id")
    return records.withColumn(
        seq_col, expr(f"shiftleft(file_number, {RECORD_NUMBER_BITS}) + record_number")
    )


def to_storm_details(files: CsvFiles, numbered_files: DataFrame) -> DataFrame:
    """Build the ``storm_details`` input table from confirmed-feed files and their numbered listing."""
    return _parse_records_with_sequence(
        files, numbered_files, "confirmed", "row_id"
    ).select(STORM_DETAILS.names)


def to_storm_reports(
    files: CsvFiles, numbered_files: DataFrame, fetched_at: datetime
) -> DataFrame:
    """Build the ``storm_reports`` input table from report files. ``arrival_seq`` follows file, then line order."""
    records = _parse_records_with_sequence(
        files, numbered_files, "preliminary", "arrival_seq"
    )
    return records.withColumn("fetched_at", timestamp(fetched_at)).select(
        STORM_REPORTS.names
    )


def _build_header_issues_sql(field_aliases: HeaderNames) -> str:
    """Build a SQL map from issue type (missing or ignored) to the affected column names for a file's ``header``."""
    known = [alias for aliases in field_aliases.values() for alias in aliases]
    missing_sql = ", ".join(
        f"IF(arrays_overlap(header, array{sql_in_list(aliases)}), NULL, {sql_text(field.upper())})"
        for field, aliases in field_aliases.items()
    )
    missing = f"array_compact(array({missing_sql}))"
    ignored = f"array_except(header, array{sql_in_list(known)})"
    return f"map('missing', {missing}, 'ignored', {ignored})"


def detect_header_drift(landed_files: DataFrame) -> DataFrame:
    """Report missing and ignored columns per feed, with the number of affected files and the first file ID.

    The loaders silently read missing columns as null, so this check is what surfaces upstream renames.
    """
    cases = " ".join(
        f"WHEN '{feed}' THEN {_build_header_issues_sql(names)}"
        for feed, names in FEED_HEADERS.items()
    )
    return (
        StoredFiles(landed_files.filter(col("feed").isin(*FEED_HEADERS)))
        .headers("feed", "file_id")
        .selectExpr(
            "feed", "file_id", f"explode(CASE feed {cases} END) AS (problem, names)"
        )
        .withColumn("header_name", explode("names"))
        .groupBy("feed", "problem", "header_name")
        .agg(count("*").alias("file_count"), F.min("file_id").alias("first_file_id"))
    )
