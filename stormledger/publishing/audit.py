"""Audit published releases as consumers see them, regardless of the writer. File contents are never shuffled."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from stormledger.errors import DataNotFoundError
from stormledger.functions.text import sql_in_list, sql_text, anchor_pattern
from stormledger.functions.times import OFFSET_PATTERN
from stormledger.publishing.documents import read_site, shard_year, with_document
from stormledger.publishing.index import INDEX, INDEX_FILE, YEAR_ENTRY
from stormledger.publishing.shards import SHARD_FOLDER
from stormledger.quality.checks import require_no_violations
from stormledger.schemas import STRING, struct
from stormledger.settings import SHARD_BUDGET_BYTES

IS_INDEX = f"file_path = '{INDEX_FILE}'"
IS_SHARD = "file_path RLIKE " + sql_text(anchor_pattern(rf"{SHARD_FOLDER}/[^/]*\.json"))
ENDS_IN_OFFSET = sql_text(rf"(Z|{OFFSET_PATTERN})\z")

# Each rule's expression gives the number of violations in a file; true counts as one.
RELEASE_RULES = {
    "index_missing": "NOT has_index",
    "no_shards": "has_index AND NOT has_shards",
}
DOCUMENT_RULES = {
    "unreadable": "NOT readable",
    "wrong_version": "readable AND NOT current_version",
}
INDEX_RULES = {
    "missing_keys": f"size(array_except(array{sql_in_list(INDEX.names)}, json_object_keys(file_text)))",
    "zero_events": "coalesce(aggregate(eventYearIndex, 0D, (total, e) -> total + coalesce(e.count, 0)), 0) = 0",
}
# Violation predicates for a single event ``e``.
EVENT_RULES = {
    "missing_event_key": "coalesce(e.eventKey, '') = ''",
    "missing_offset": f"(e.occurredAt RLIKE {ENDS_IN_OFFSET}) IS NOT TRUE",
}
SHARD_RULES = {
    rule: f"array_size(filter(events, e -> {predicate}))"
    for rule, predicate in EVENT_RULES.items()
}
AUDITED_EVENT = struct(eventKey=STRING, occurredAt=STRING)


def _scope_rules(condition: str, rules: Mapping[str, str]) -> dict[str, str]:
    return {
        rule: f"IF({condition}, {count_expr}, NULL)"
        for rule, count_expr in rules.items()
    }


def _size_rule(size_expr: str, budget: int | None) -> dict[str, str]:
    return {} if budget is None else {"oversized": f"{size_expr} > {budget}"}


def _parse_documents(files: DataFrame) -> DataFrame:
    return with_document(
        files.filter(f"{IS_INDEX} OR {IS_SHARD}"),
        eventYearIndex=YEAR_ENTRY,
        events=AUDITED_EVENT,
    )


def _evaluate_rules(files: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{rule}', bigint({count_expr})" for rule, count_expr in rules.items()
    )
    rule_counts = files.selectExpr(
        "release_id",
        "file_path",
        f"stack({len(rules)}, {stack_args}) AS (rule, failures)",
    )
    return rule_counts.filter("failures > 0")


def audit_releases(
    files: DataFrame, budget: int | None = SHARD_BUDGET_BYTES
) -> DataFrame:
    """Return one row per release file and violated ``rule``, with the number of ``failures``.

    A release without an index reports only ``index_missing``.
    """
    return _with_release_rules(_audit_files(files, budget), files)


def _audit_files(files: DataFrame, budget: int | None) -> DataFrame:
    rules = DOCUMENT_RULES | _scope_rules(f"{IS_INDEX} AND readable", INDEX_RULES)
    rules |= _scope_rules(
        IS_SHARD, SHARD_RULES | _size_rule("octet_length(file_text)", budget)
    )
    return _evaluate_rules(_parse_documents(files), rules)


def _with_release_rules(violations: DataFrame, file_listing: DataFrame) -> DataFrame:
    releases = (
        file_listing.groupBy("release_id")
        .agg(
            expr(f"any({IS_INDEX}) AS has_index"),
            expr(f"any({IS_SHARD}) AS has_shards"),
        )
        .withColumn("file_path", lit(INDEX_FILE))
    )
    file_violations = violations.join(
        file_listing.filter(IS_INDEX).select("release_id"), "release_id", "left_semi"
    )
    return file_violations.unionByName(_evaluate_rules(releases, RELEASE_RULES))


def find_index_mismatches(files: DataFrame) -> DataFrame:
    """Return the years whose event counts differ between a release's readable index and its shards."""
    return _find_count_mismatches(_file_counts(files))


def _file_counts(files: DataFrame) -> DataFrame:
    """Return the ``index_count`` of each index entry and the ``shard_count`` of each shard, with their ``year``."""
    return (
        _parse_documents(files)
        .filter("readable")
        .withColumn("shard_year", shard_year())
        .selectExpr(
            "*", f"explode_outer(IF({IS_INDEX}, eventYearIndex, NULL)) AS entry"
        )
        .selectExpr(
            "release_id",
            "coalesce(shard_year, entry.year) AS year",
            f"IF({IS_INDEX}, coalesce(entry.count, 0), NULL) AS index_count",
            f"IF({IS_INDEX}, NULL, array_size(events)) AS shard_count",
        )
    )


def _find_count_mismatches(counts: DataFrame) -> DataFrame:
    # A row with a null year represents the index itself. Each window partition has one row per year of a release.
    return (
        counts.groupBy("release_id", "year")
        .agg(*(F.sum(name).alias(name) for name in ("index_count", "shard_count")))
        .withColumn(
            "has_index", count("index_count").over(Window.partitionBy("release_id")) > 0
        )
        .filter(
            "has_index AND year IS NOT NULL AND index_count IS DISTINCT FROM shard_count"
        )
        .drop("has_index")
    )


def audit_site(
    spark: SparkSession, path: str, budget: int | None = SHARD_BUDGET_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`audit_releases` and :func:`find_index_mismatches` results for a site folder.

    Supports shards of any size.
    """
    site = read_site(spark, path, AUDITED_EVENT)
    if site.names.isEmpty():
        raise DataNotFoundError(f"{path} holds no files")
    failure_counts = (
        expr(f"count_if({predicate}) AS {rule}")
        for rule, predicate in EVENT_RULES.items()
    )
    events_by_shard = site.events.withColumnRenamed("event", "e").groupBy(
        "release_id", "file_path", "file_size"
    )
    shard_stats = events_by_shard.agg(count("*").alias("shard_count"), *failure_counts)
    violations = _evaluate_rules(
        shard_stats,
        {rule: rule for rule in EVENT_RULES} | _size_rule("file_size", budget),
    )
    counts = shard_stats.select("release_id", shard_year().alias("year"), "shard_count")
    return (
        _with_release_rules(
            _audit_files(site.other_files, budget).unionByName(violations), site.names
        ),
        _find_count_mismatches(
            _file_counts(site.other_files).unionByName(counts, allowMissingColumns=True)
        ),
    )


def validate_site(
    spark: SparkSession, path: str, budget: int | None = SHARD_BUDGET_BYTES
) -> None:
    """Raise if a site folder fails the audit or its index counts do not match its shards."""
    violations, mismatches = audit_site(spark, path, budget)
    require_no_violations(violations, "the audit")
    require_no_violations(mismatches, "reconciling the index")
