"""Incrementally merge the yearly files into a keyed event table, applying inserts, updates and deletes."""

from collections import Counter
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
)

from stormledger.functions.text import map_lookup
from stormledger.ingest.listing import (
    file_revision,
    file_year,
    is_from_files,
    parse_file_revisions,
)
from stormledger.operators.keyed import latest_per_key
from stormledger.revisions.history import VALUE_FIELDS, select_comparable_rows
from stormledger.schemas import INT, struct, string_fields
from stormledger.sources.tables import PartitionSpec, Table

MERGED = struct(
    file_year=INT,
    **string_fields("event_id", "inserted_in", "changed_in", *VALUE_FIELDS),
)

# Approximate maximum number of rows that one task merges and writes to a single file.
ROWS_PER_PIECE = 50_000
# Number of most frequent ids tracked per file to detect hot keys.
MAX_TRACKED_IDS = 1000


def _measure_sizes_and_skew(
    existing: DataFrame, incoming: DataFrame
) -> tuple[Counter, set[str]]:
    """Return the total of existing and incoming rows per year, and the hot ids that would skew a partition.

    Hot ids come from a fixed-size sketch per file. Its estimates affect only how work is distributed, not results.
    """
    rows_per_year = Counter(dict(existing.groupBy("file_year").count().collect()))
    hot_ids = set()
    top_ids = expr(f"approx_top_k(event_id, {MAX_TRACKED_IDS}, {MAX_TRACKED_IDS})")
    hot_ids_expr = F.filter(
        top_ids, lambda entry: entry["count"] > ROWS_PER_PIECE // 10
    )["item"]
    file_stats = incoming.groupBy("file_name").agg(
        F.count("*").alias("size"), hot_ids_expr.alias("ids")
    )
    for year, row_count, ids in file_stats.select(file_year(), "size", "ids").collect():
        rows_per_year[year] += row_count
        hot_ids.update(ids)
    return rows_per_year, hot_ids


def _repartition_by_year_size(df: DataFrame, rows_per_year: Counter) -> DataFrame:
    """Repartition by year, splitting large years by a hash of ``event_id``. Adds the partition id as ``piece``."""
    partition_counts = {
        year: ceil(count / ROWS_PER_PIECE)
        for year, count in rows_per_year.items()
        if year is not None
    }
    partition_offsets = dict(
        zip(
            partition_counts,
            accumulate(partition_counts.values(), initial=0),
            strict=False,
        )
    )
    year = col("file_year")
    partition_id = map_lookup(partition_offsets, year) + pmod(
        F.hash("event_id"), map_lookup(partition_counts, year)
    )
    return df.withColumn("piece", partition_id).repartitionById(
        sum(partition_counts.values()) or 1, "piece"
    )


def merged(existing: DataFrame, details: DataFrame) -> DataFrame:
    """Return the result of merging ``details``, one full snapshot file per year, into the ``existing`` rows.

    The shuffle that co-locates an event's rows also partitions by year, so the write needs no further shuffle.
    It includes duplicate rows, so hot ids are deduplicated first.
    """
    incoming = select_comparable_rows(details)
    rows_per_year, hot_ids = _measure_sizes_and_skew(existing, incoming)
    if hot_ids:
        is_hot = col("event_id").isin(hot_ids)
        incoming = incoming.filter(~is_hot).unionByName(
            latest_per_key(incoming.filter(is_hot), ["file_name", "event_id"], "row_id")
        )
    source = incoming.select(
        file_year().alias("file_year"),
        "event_id",
        "row_id",
        file_revision().alias("revision"),
        "fields",
    )
    target = existing.selectExpr(
        "file_year",
        "event_id",
        f"struct(inserted_in, changed_in, struct({', '.join(VALUE_FIELDS)}) AS fields) AS old",
    )
    latest_record = max_by(F.struct("revision", "fields"), "row_id")
    return (
        _repartition_by_year_size(
            source.unionByName(target, allowMissingColumns=True), rows_per_year
        )
        .groupBy("file_year", "event_id", "piece")
        .agg(
            latest_record.alias("new"), any_value("old", ignoreNulls=True).alias("old")
        )
        .filter("new IS NOT NULL")
        .selectExpr(
            "file_year",
            "event_id",
            "coalesce(old.inserted_in, new.revision) AS inserted_in",
            "IF(old.fields <=> new.fields, old.changed_in, new.revision) AS changed_in",
            "new.fields.*",
        )
    )


class MergedEvents:
    """The merged event table, partitioned by file year. Each year's applied revision is committed with its rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, MERGED, PartitionSpec("year", "file_year", rebalance=False)
        )

    def applied_revisions(self) -> dict[str, str]:
        """Return the last revision merged for each file year."""
        return self.table.notes().get("applied", {})

    def merge_next(self, listing: DataFrame, details: DataFrame) -> list[int]:
        """Merge each year's oldest pending file in a single batch, and return the years that were merged."""
        applied = self.applied_revisions()
        last_applied = coalesce(
            map_lookup(applied, col("file_year").cast("string")), lit("")
        )
        pending = (
            parse_file_revisions(listing)
            .filter(col("revision") > last_applied)
            .groupBy("file_year")
            .agg(F.min("revision"), min_by("file_name", "revision"))
            .collect()
        )
        years = sorted(year for year, _, _ in pending)
        if years:
            merged_df = merged(
                self.table.read(years),
                details.filter(is_from_files(name for _, _, name in pending)),
            )
            applied |= {str(year): revision for year, revision, _ in pending}
            self.table.replace_partitions(
                merged_df, years, {"applied": dict(sorted(applied.items()))}
            )
        return years

    def catch_up(self, listing: DataFrame, details: DataFrame) -> None:
        """Merge all files newer than their year's last applied revision, oldest first."""
        while self.merge_next(listing, details):
            pass
