"""Input table readers. Each table is a ``<name>.parquet`` file or directory under the data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stormledger import schemas

INPUT_SCHEMAS = {
    "storm_details": schemas.STORM_DETAILS,
    "bulk_files": schemas.BULK_FILES,
    "storm_reports": schemas.STORM_REPORTS,
    "landed_files": schemas.LANDED_FILES,
    "intensity_ratings": schemas.INTENSITIES,
    "stored_events": schemas.EVENTS,
    "published_files": schemas.PUBLISHED_FILES,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, ignoring any other columns."""
    schema = INPUT_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{name}.parquet")
        .selectExpr(*schema.names)
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]


class Feeds(NamedTuple):
    """The inputs used to build the event fact table."""

    listing: DataFrame
    details: DataFrame
    reports: DataFrame
    ratings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        return cls(
            *read_inputs(
                spark,
                data_dir,
                "bulk_files",
                "storm_details",
                "storm_reports",
                "intensity_ratings",
            )
        )
