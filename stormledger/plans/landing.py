"""Ingest downloaded CSV files into a data folder.

Gzip supports neither splitting nor data skipping, so each file is converted to Parquet only once.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftright

from stormledger.errors import Refusal
from stormledger.functions.times import timestamp
from stormledger.ingest.landed import (
    to_storm_details,
    to_storm_reports,
    assign_file_numbers,
)
from stormledger.operators.concurrency import run_concurrently
from stormledger.schemas import BIGINT, TIMESTAMP, enforce_schema, struct, string_fields
from stormledger.settings import Settings
from stormledger.sources.csv_files import RECORD_NUMBER_BITS, CsvFiles
from stormledger.sources.files import Folder
from stormledger.sources.inputs import INPUT_SCHEMAS
from stormledger.sources.literals import literal_table
from stormledger.sources.outlet import PublishTarget
from stormledger.warehouse.intensity import build_default_ratings

MANIFEST = struct(
    **string_fields("feed", "file_key", "file_name", "source", "sourceIndex"),
    retrievedAt=TIMESTAMP,
    count=BIGINT,
)
DELIVERY_PREFIX = "delivery="
RATINGS_FILE = "intensity_ratings.parquet"
# Tables are committed in this order so that no job sees a file listed before its records exist.
APPEND_ONLY_TABLES = ("storm_details", "storm_reports", "bulk_files", "manifest")


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ingested file, with its feed's source URLs, retrieval time and record ``count``."""
    if not Folder(spark, data_dir).names("manifest.parquet"):
        return literal_table(spark, [], MANIFEST)
    return (
        spark.read.schema(MANIFEST)
        .parquet(f"{data_dir}/manifest.parquet")
        .select(MANIFEST.names)
    )


def land(
    spark: SparkSession,
    confirmed: CsvFiles,
    reports: CsvFiles,
    data_dir: str,
    settings: Settings,
    ratings: DataFrame | None = None,
) -> int:
    """Incrementally load new files into the tables in ``data_dir`` and return the number of files loaded.

    Each delivery is appended atomically, leaving earlier partitions unchanged. If given, ``ratings`` overwrites
    the rating lookup table; otherwise a new folder is initialized with the default ratings.
    """
    target = PublishTarget(spark, data_dir)
    target.finish()
    entries = (
        entry
        for table in APPEND_ONLY_TABLES
        for entry in target.names(f"{table}.parquet")
    )
    if not all(entry.startswith(DELIVERY_PREFIX) for entry in entries):
        raise Refusal(
            f"{data_dir} holds tables that were not landed by delivery, so none can be added"
        )
    if ratings is not None or not target.exists(RATINGS_FILE):
        with target.replacing(RATINGS_FILE) as staging:
            lookup = build_default_ratings(spark) if ratings is None else ratings
            enforce_schema(lookup, INPUT_SCHEMAS["intensity_ratings"]).coalesce(
                1
            ).write.parquet(staging / RATINGS_FILE)

    manifest = read_manifest(spark, data_dir)
    existing_file_count = manifest.count()
    confirmed = confirmed.without(manifest.filter("feed = 'confirmed'"))
    reports = reports.without(manifest.filter("feed = 'preliminary'"))
    yearly_files, daily_files = (
        assign_file_numbers(files, existing_file_count)
        for files in (confirmed, reports)
    )
    new_file_count = yearly_files.count() + daily_files.count()
    if existing_file_count and not new_file_count:
        return 0

    partition = DELIVERY_PREFIX + uuid4().hex
    with target.replacing(
        *(f"{table}.parquet/{partition}" for table in APPEND_ONLY_TABLES)
    ) as staging:

        def stage_table(table: str, df: DataFrame) -> DataFrame:
            schema = INPUT_SCHEMAS.get(table, MANIFEST)
            path = staging / f"{table}.parquet/{partition}"
            enforce_schema(df, schema).write.parquet(path)
            return spark.read.schema(schema).parquet(path)

        details_df, reports_df, _ = run_concurrently(
            spark,
            lambda: stage_table(
                "storm_details", to_storm_details(confirmed, yearly_files)
            ),
            lambda: stage_table(
                "storm_reports", to_storm_reports(reports, daily_files, settings.clock)
            ),
            lambda: stage_table(
                "bulk_files",
                yearly_files.select(
                    "file_name", timestamp(settings.clock).alias("modified_at")
                ),
            ),
        )
        manifest_entries = _build_manifest_entries(
            yearly_files,
            details_df,
            "row_id",
            "confirmed",
            settings.confirmed_url,
            settings.source_index,
        ).union(
            _build_manifest_entries(
                daily_files,
                reports_df,
                "arrival_seq",
                "preliminary",
                settings.reports_url,
                settings.reports_url,
            )
        )
        stage_table(
            "manifest",
            manifest_entries.withColumn("retrievedAt", timestamp(settings.clock)),
        )
    return new_file_count


def _build_manifest_entries(
    files: DataFrame,
    records: DataFrame,
    sequence_col: str,
    feed: str,
    source_url: str,
    index_url: str,
) -> DataFrame:
    counts = records.groupBy(
        shiftright(sequence_col, RECORD_NUMBER_BITS).alias("file_number")
    ).count()
    return files.join(counts, "file_number", "left").select(
        lit(feed).alias("feed"),
        col("file_id").cast("string").alias("file_key"),
        "file_name",
        lit(source_url).alias("source"),
        lit(index_url).alias("sourceIndex"),
        coalesce("count", lit(0)).alias("count"),
    )
