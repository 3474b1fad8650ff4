"""Incremental refresh of the fact table: only new or revised years are loaded."""

from dataclasses import replace
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stormledger.functions.events import count_where, local_year
from stormledger.functions.times import timestamp
from stormledger.ingest.confirmed import raw_confirmed
from stormledger.ingest.listing import (
    file_year,
    is_from_files,
    select_files_by_year,
    filter_released_before,
)
from stormledger.ingest.reports import ReportWindow, raw_preliminary
from stormledger.schemas import EVENTS
from stormledger.settings import DEFAULTS, Settings
from stormledger.sources.inputs import Feeds
from stormledger.sources.scratch import scratch_folder
from stormledger.sources.tables import PartitionSpec, Table
from stormledger.warehouse.fact import build_confirmed_events, build_preliminary_events
from stormledger.warehouse.intensity import get_usable_definitions
from stormledger.warehouse.staging import (
    max_event_timestamp,
    staged_confirmed,
    staged_preliminary,
)

REPORTS_PARTITION = "reports"


def _rules_digest(ratings: DataFrame, settings: Settings) -> str:
    """Hash everything a year's rows depend on other than the source file. A changed hash forces a reload of all years."""
    definitions = sorted(map(repr, get_usable_definitions(ratings).collect()))
    return sha256(
        repr((definitions, settings.current_year, settings.confirmed_url)).encode()
    ).hexdigest()


class IncrementalFact:
    """Fact table partitioned by source: one partition per file year, and one for the preliminary reports.

    The table metadata records each year's loaded file and latest event timestamp, so the cutoff can be computed
    without scanning unchanged years. Each refresh is a single commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, EVENTS, PartitionSpec("origin"))

    def refresh(self, feeds: Feeds, settings: Settings) -> list[int]:
        """Update the fact table and return the years that were loaded, reloaded or dropped."""
        loaded_years = self.table.notes().get("years", {})
        rules_hash = _rules_digest(feeds.ratings, settings)
        files_by_year = {
            str(year): name
            for year, name in select_files_by_year(
                feeds.listing, settings.years
            ).items()
        }
        unchanged_years = {
            year: entry
            for year, entry in loaded_years.items()
            if (entry["file"], entry["rules"]) == (files_by_year.get(year), rules_hash)
        }
        files_to_load = {
            year: name
            for year, name in files_by_year.items()
            if year not in unchanged_years
        }
        changed_years = sorted(
            (loaded_years.keys() | files_to_load.keys()) - unchanged_years.keys()
        )

        raw_df = raw_confirmed(
            feeds.details.filter(is_from_files(files_to_load.values())),
            settings,
            keep=["file_name"],
        )
        latest_by_file = dict(
            raw_df.groupBy("file_name")
            .agg(max_event_timestamp().cast("string"))
            .collect()
        )
        year_metadata = unchanged_years | {
            year: {
                "file": name,
                "rules": rules_hash,
                "latest": latest_by_file.get(name),
            }
            for year, name in files_to_load.items()
        }
        latest_timestamps = filter(
            None, (entry["latest"] for entry in year_metadata.values())
        )
        cutoff = max(map(datetime.fromisoformat, latest_timestamps), default=None)

        staged_df = staged_confirmed(
            raw_df.withColumn("origin", file_year().cast("string")), "origin"
        )
        reports_df = raw_preliminary(
            feeds.reports, ReportWindow.of_run(cutoff, settings), settings
        )
        events_df = build_confirmed_events(
            staged_df, feeds.ratings, "origin"
        ).unionByName(
            build_preliminary_events(staged_preliminary(reports_df), cutoff).withColumn(
                "origin", lit(REPORTS_PARTITION)
            )
        )
        self.table.replace_partitions(
            events_df,
            [*changed_years, REPORTS_PARTITION],
            {"years": dict(sorted(year_metadata.items()))},
        )
        return list(map(int, changed_years))


def feeds_as_of(feeds: Feeds, as_of: datetime) -> Feeds:
    """Return a point-in-time view of the feeds, limited to files released and reports fetched before ``as_of``."""
    reports_df = feeds.reports.filter(col("fetched_at") < timestamp(as_of))
    return feeds._replace(
        listing=filter_released_before(feeds.listing, as_of), reports=reports_df
    )


def diff_fact_versions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count rows, added keys and removed keys across two versions of the fact table, by status and local year."""
    group_keys = ["record_status", "year"]
    combined_df = before_df.withColumn("is_new", lit(False)).unionByName(
        after_df.withColumn("is_new", lit(True))
    )
    return (
        combined_df.withColumn("year", local_year())
        .groupBy(*group_keys, "event_key")
        .agg(count_where("NOT is_new", "old_rows"), count_where("is_new", "new_rows"))
        .groupBy(*group_keys)
        .agg(
            F.sum("old_rows").alias("rows_before"),
            F.sum("new_rows").alias("rows_after"),
            count_where("event_key IS NOT NULL AND old_rows = 0", "keys_added"),
            count_where("event_key IS NOT NULL AND new_rows = 0", "keys_removed"),
        )
    )


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    since: datetime = datetime(2026, 10, 1),
) -> DataFrame:
    """Refresh the fact table and return a change summary. If the table doesn't exist, first build it as of ``since``."""
    feeds = Feeds.read(spark, data_dir)
    fact = IncrementalFact(spark, output_dir or scratch_folder(spark, "fact"))
    if not fact.table.version():
        fact.refresh(
            feeds_as_of(feeds, since),
            replace(settings, clock=since, latest_year=settings.current_year),
        )
    before_df = fact.table.read()
    fact.refresh(feeds, settings)
    return diff_fact_versions(before_df, fact.table.read())
