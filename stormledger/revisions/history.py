"""Diffs between revisions, and the full version history (SCD Type 2) of every event.

Within a file, each non-empty ``event_id`` is an event, regardless of type or state, and only its last row is kept.
Fields are compared as exact strings, with empty strings treated as null. A listed file with no rows has no events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    get,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    zip_with,
)

from stormledger.ingest.listing import file_year, is_from_files, parse_file_revisions
from stormledger.operators.keyed import latest_per_key
from stormledger.schemas import CONFIRMED_FIELDS, INT, STRING, struct, string_fields

VALUE_FIELDS = tuple(field for field in CONFIRMED_FIELDS if field != "event_id")

HISTORY = struct(
    file_year=INT,
    event_id=STRING,
    version=INT,
    **string_fields("valid_from", "valid_to", *VALUE_FIELDS),
)

# An event's partial aggregation buffer has a 16-byte slot per revision, used or not. Above this limit, the slots would
# take about as much memory as the event's fields, so a second shuffle co-locates its rows before they are allocated.
MAX_REVISIONS_PER_SHUFFLE = 16


def rank_revisions(listing: DataFrame) -> DataFrame:
    """Return one row per listed file, with its ``age`` (0 for a year's latest) and its ``next_revision``."""
    newest_first = Window.partitionBy("file_year").orderBy(desc("revision"))
    return (
        parse_file_revisions(listing)
        .distinct()
        .withColumns(
            {
                "age": row_number().over(newest_first) - 1,
                "next_revision": lag("revision").over(newest_first),
            }
        )
    )


def select_comparable_rows(details: DataFrame) -> DataFrame:
    """Select ``file_name``, ``event_id``, ``row_id`` and a comparable ``fields`` struct of the other source fields."""
    fields = ", ".join(f"nullif({field}, '') AS {field}" for field in VALUE_FIELDS)
    return details.filter("event_id != ''").selectExpr(
        "file_name", "event_id", "row_id", f"struct({fields}) AS fields"
    )


def diff_latest_revisions(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Return the events added, removed or changed between each year's two latest revisions."""
    latest_files = rank_revisions(listing).filter("age <= 1")
    file_pairs = (
        latest_files.groupBy("file_year")
        .agg(max_by("file_name", "age"), min_by("file_name", "age"))
        .collect()
    )
    older_to_newer = {older: newer for _, older, newer in file_pairs if older != newer}
    is_old = is_from_files(older_to_newer)
    is_new = is_from_files(older_to_newer.values())

    def latest_fields(condition: Column, alias: str) -> Column:
        return max_by("fields", when(condition, col("row_id"))).alias(alias)

    changed_fields_sql = ", ".join(
        f"IF(old.{field} <=> new.{field}, NULL, '{field}')" for field in VALUE_FIELDS
    )
    # A single aggregation deduplicates each event and pairs its two revisions, using one shuffle and no join.
    return (
        select_comparable_rows(
            details.filter(is_from_files([*older_to_newer, *older_to_newer.values()]))
        )
        .groupBy(file_year().alias("file_year"), "event_id")
        .agg(latest_fields(is_old, "old"), latest_fields(is_new, "new"))
        .filter("old IS DISTINCT FROM new")
        .withColumn(
            "change",
            expr(
                "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
            ),
        )
        .selectExpr(
            "file_year",
            "event_id",
            "change",
            f"IF(change = 'changed', concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
            "old.tor_f_scale AS old_rating",
            "new.tor_f_scale AS new_rating",
        )
    )


def build_version_history(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Return one ``HISTORY`` row per range of consecutive revisions in which an event was unchanged.

    ``valid_to`` is the first revision after the range, or null. An event that is removed and re-added starts a new
    version. A single aggregation collects all revisions of an event, and duplicates are dropped before the shuffle.
    """
    # Both broadcasts are safe: the number of files is bounded by the possible revision dates, not by row counts.
    files = rank_revisions(listing)
    revisions_by_year = files.groupBy("file_year").agg(
        sort_array(collect_list("revision"), asc=False).alias("revisions")
    )
    max_age = files.agg(F.max("age")).first()[0] or 0
    key_columns = ["file_year", "event_id"]
    event_rows = (
        select_comparable_rows(details)
        .join(broadcast(files), "file_name")
        .select(*key_columns, "age", "row_id", "fields")
    )
    if max_age >= MAX_REVISIONS_PER_SHUFFLE:
        event_rows = latest_per_key(
            event_rows, [*key_columns, "age"], "row_id"
        ).repartition(*key_columns)
    age_filters = [col("age") == age for age in range(max_age + 1)]
    events = latest_per_key(event_rows, key_columns, "row_id", among=age_filters).join(
        broadcast(revisions_by_year), "file_year"
    )

    # ``fields`` and ``revisions`` are now arrays indexed by age.
    def find_boundaries(step: int) -> Column:
        """Return the ages, oldest first, where the event exists but is absent or differs ``step`` revisions later."""
        present_ages = F.filter(
            sequence(size("revisions") - 1, lit(0)),
            lambda age: get("fields", age).isNotNull(),
        )
        return F.filter(
            present_ages,
            lambda age: ~get("fields", age).eqNullSafe(get("fields", age - step)),
        )

    def build_version(start_age: Column, end_age: Column) -> Column:
        return F.struct(
            get("revisions", start_age).alias("valid_from"),
            get("revisions", end_age - 1).alias("valid_to"),
            get("fields", start_age).alias("fields"),
        )

    versions = posexplode(
        zip_with(find_boundaries(-1), find_boundaries(1), build_version)
    ).alias("position", "run")
    return events.select(*key_columns, versions).selectExpr(
        *key_columns,
        "position + 1 AS version",
        "run.valid_from",
        "run.valid_to",
        "run.fields.*",
    )
