"""Publishing jobs that read a data folder. Output goes to ``output_dir``, or to a new scratch folder by default."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, desc

from stormledger.errors import ReleaseRejectedError
from stormledger.functions.cohorts import region_names_from_flags
from stormledger.functions.events import IS_CONFIRMED
from stormledger.publishing import audit, documents, index, shards
from stormledger.publishing.payloads import (
    IS_PUBLISHABLE,
    PAYLOAD_RULES,
    camel_case,
    export_json_lines,
    payload,
    format_display_time,
)
from stormledger.publishing.site import Site
from stormledger.quality.checks import require_no_violations, explode_violations
from stormledger.schemas import BIGINT, INT, STRING, struct
from stormledger.settings import DEFAULTS, SHARD_BUDGET_BYTES, Settings
from stormledger.sources.inputs import read_input
from stormledger.sources.literals import literal_table
from stormledger.sources.outlet import PublishTarget
from stormledger.sources.scratch import scratch_folder


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_events")


def _read_publishable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_events(spark, data_dir).filter(IS_PUBLISHABLE)


def render_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp in the published format: local time followed by its UTC offset."""
    return _read_events(spark, data_dir).select(
        "event_key", format_display_time().alias("occurred_at")
    )


def region_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by state and the combination of regions they are published under."""
    memberships = _read_events(spark, data_dir).groupBy(
        "state", array_join(region_names_from_flags(), ",").alias("region_ids")
    )
    return memberships.agg(count("*").alias("event_count"))


def event_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every event's JSON payload, partitioned by year and without validation, and return the payloads."""
    events = _read_events(spark, data_dir)
    export_json_lines(events, output_dir or scratch_folder(spark, "payloads"))
    return events.select(
        "event_key",
        array_join(region_names_from_flags(), ",").alias("region_ids"),
        format_display_time().alias("occurred_at"),
        payload().alias("payload"),
    )


def event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest confirmed event time, and the time range and count of preliminary reports."""
    return index.compute_coverage(_read_events(spark, data_dir)).select(
        *index.COVERAGE_COLUMNS
    )


def event_year_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publishable events per local year, newest year first."""
    return (
        shards.year_totals(_read_publishable_events(spark, data_dir))
        .select("year", "event_count")
        .orderBy(desc("year"))
    )


def publication_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publishable event's position in its year shard without writing the shards."""
    events = _read_publishable_events(spark, data_dir).select(*shards.ORDER_COLUMNS)
    ordered = shards.with_publication_position(events, shards.year_counts(events))
    return ordered.select("year", "position", "event_key", "occurred_at_utc")


def check_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payload violations that would block a release, by event key and rule."""
    violations = explode_violations(_read_events(spark, data_dir), PAYLOAD_RULES)
    return violations.groupBy("event_key", "rule").agg(count("*").alias("row_count"))


def check_shard_budget(
    spark: SparkSession,
    data_dir: str,
    budget: int = SHARD_BUDGET_BYTES,
    strict: bool = False,
) -> DataFrame:
    """Compute the exact size in bytes that each shard would have. If ``strict``, raise if any exceeds ``budget``."""
    sizes = shards.year_totals(_read_publishable_events(spark, data_dir)).select(
        "year",
        "event_count",
        "shard_bytes",
        (col("shard_bytes") > budget).alias("over_budget"),
    )
    if strict:
        require_no_violations(sizes.filter("over_budget"), "the shard budget")
    return sizes


def publish_year_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    budget: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish one shard per local year and return each event's year and position.

    Unpublishable events are filtered out; if ``strict``, they cause the release to be rejected instead. Empty
    input produces a release with no shards.
    """
    events = (
        _read_events(spark, data_dir)
        if strict
        else _read_publishable_events(spark, data_dir)
    )
    site = Site(spark, output_dir or scratch_folder(spark, "site"))
    return site.release(events, settings.clock, budget, allow_empty=True).select(
        "year", "position", "event_key"
    )


def publish_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write or overwrite the index of publishable events, and read it back as one row per year."""
    events = _read_publishable_events(spark, data_dir)
    target = PublishTarget(spark, output_dir or scratch_folder(spark, "index"))
    document = index.build_index_document(
        events, shards.year_counts(events), settings.clock
    )
    with target.replacing(index.INDEX_FILE) as staging:
        staging.write_text(index.INDEX_FILE, document)
    return (
        spark.read.schema(index.INDEX)
        .json(target / index.INDEX_FILE)
        .selectExpr("*", "posexplode(eventYearIndex) AS (offset, entry)")
        .selectExpr(
            "entry.year",
            "offset + 1 AS position",
            "entry.count AS event_count",
            "schemaVersion AS schema_version",
            "generatedAt AS generated_at",
            *(
                f"eventCoverage.{camel_case(name)} AS {name}"
                for name in index.COVERAGE_COLUMNS
            ),
        )
    )


def _live_totals(site: Site) -> tuple[int, int]:
    """Return the total event count in the live index and the number of live shards."""
    if not site.has_release():
        return 0, 0
    live_folder = site.live()
    entries = json.loads(live_folder.read_text(index.INDEX_FILE))["eventYearIndex"]
    return sum(entry["count"] for entry in entries), len(
        live_folder.names(shards.SHARD_FOLDER)
    )


def gated_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Exercise release validation by attempting two invalid releases between two valid ones.

    Returns the outcome and the live totals after each attempt.
    """
    events = _read_events(spark, data_dir)
    publishable = _read_publishable_events(spark, data_dir)
    site = Site(spark, output_dir or scratch_folder(spark, "site"))
    candidates = [
        (publishable, None),
        (publishable, 100),
        (events, None),
        (publishable.filter(IS_CONFIRMED), None),
    ]
    attempts = []
    for attempt_number, (candidate_df, budget) in enumerate(candidates, start=1):
        try:
            site.release(candidate_df, settings.clock, budget)
            outcome = "published"
        except ReleaseRejectedError as error:
            outcome = error.outcome
        attempts.append((attempt_number, outcome, *_live_totals(site)))
    return literal_table(
        spark,
        attempts,
        struct(attempt=INT, outcome=STRING, live_events=BIGINT, live_years=INT),
    )


def audit_published_output(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Report missing files, wrong schema versions, oversized shards and invalid events. If ``strict``, raise on any."""
    violations = audit.audit_releases(
        read_input(spark, data_dir, "published_files"), settings.shard_budget
    )
    if strict:
        require_no_violations(violations, "the audit")
    return violations


def check_index_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years whose event counts differ between a published index and its shards."""
    return audit.find_index_mismatches(read_input(spark, data_dir, "published_files"))


def read_published_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read published shards as typed event rows, skipping corrupt files and other schema versions."""
    return documents.parse_published_events(
        read_input(spark, data_dir, "published_files")
    )
