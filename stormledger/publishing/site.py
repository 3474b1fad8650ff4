"""Publish the site: a folder of ``index.json`` and ``events/<year>.json`` that each release replaces.

A release is validated and fully staged before any live file is modified, so a rejected or interrupted run
leaves the previous release in place. Readers never see a mix of files from two releases, and a year that no
longer has events is omitted from the next release.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stormledger.errors import DataNotFoundError, ReleaseRejectedError
from stormledger.operators.concurrency import run_concurrently
from stormledger.publishing.index import INDEX_FILE, build_index_document
from stormledger.publishing.shards import (
    SHARD_FOLDER,
    YearCounts,
    partition_into_documents,
    write_shards,
    year_totals,
)
from stormledger.settings import SHARD_BUDGET_BYTES
from stormledger.sources.files import Folder
from stormledger.sources.outlet import PublishTarget


def validated_counts(
    events: DataFrame, budget: int | None, allow_empty: bool = False
) -> YearCounts:
    """Validate events and count them per year in a single pass. Raise ``ReleaseRejectedError`` if validation fails."""
    size_columns = [] if budget is None else ["shard_bytes"]
    totals = (
        year_totals(events)
        .select("year", "event_count", "invalid_count", *size_columns)
        .collect()
    )
    if invalid_count := sum(row.invalid_count for row in totals):
        raise ReleaseRejectedError(
            "invalid_events",
            f"{invalid_count} events lack a time or an id, or have the wrong provenance",
        )
    if not totals and not allow_empty:
        raise ReleaseRejectedError("no_events", "there is nothing to publish")
    if size_columns and (
        oversized_years := sorted(
            row.year for row in totals if row.shard_bytes > budget
        )
    ):
        raise ReleaseRejectedError(
            "over_budget", f"the documents of {oversized_years} exceed {budget} bytes"
        )
    return {row.year: row.event_count for row in totals}


class Site:
    """The published folder that consumers read, at a stable path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = PublishTarget(spark, path)

    def release(
        self,
        events: DataFrame,
        generated_at: datetime,
        budget: int | None = SHARD_BUDGET_BYTES,
        allow_empty: bool = False,
    ) -> DataFrame:
        """Publish all ``events`` or raise ``ReleaseRejectedError``; shards are never split or truncated to fit.

        Returns the events with the ``year`` and ``position`` they were written at. The order of events with the
        same timestamp and key is nondeterministic. Positions are recomputed lazily, only if the result is used.
        """
        self.folder.finish()
        counts = validated_counts(events, budget, allow_empty)
        with self.folder.replacing(SHARD_FOLDER, INDEX_FILE) as staging:
            index_json, _ = run_concurrently(
                self.spark,
                lambda: build_index_document(events, counts, generated_at),
                lambda: write_shards(events, counts, staging),
            )
            staging.write_text(INDEX_FILE, index_json)
        return partition_into_documents(events, counts)

    def has_release(self) -> bool:
        return self.folder.exists(INDEX_FILE)

    def live(self) -> Folder:
        """Return the site's folder, or raise ``DataNotFoundError`` if nothing has been released yet."""
        if not self.has_release():
            raise DataNotFoundError(f"nothing has been released to {self.folder.path}")
        return self.folder
