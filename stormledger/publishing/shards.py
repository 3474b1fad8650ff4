"""Write year shards: ``events/<year>.json`` contains all events of one local year, newest first.

Events are serialized by the tasks that read them, regardless of skew across years, and are shuffled once, without
their JSON keys. Each shard is a single file, so one task then sorts a year's serialized events and streams them
through Spark's text writer. A shard is never built in memory.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat,
    count,
    desc_nulls_last,
    expr,
    format_string,
    octet_length,
    when,
)

from stormledger.functions.events import count_where, local_year
from stormledger.functions.text import map_lookup
from stormledger.operators.ordering import with_global_row_number
from stormledger.publishing.payloads import (
    IS_PUBLISHABLE,
    SCHEMA_VERSION,
    pack_payload,
    payload,
    unpack_payload,
)
from stormledger.sources.files import Folder

# A chunk is a group of whole years written by one task. Small years share a chunk until it has this many events.
EVENTS_PER_CHUNK = 1024
ORDER_COLUMNS = ("event_key", "occurred_at", "occurred_at_utc")
SHARD_FOLDER = "events"
SHARD_HEADER = f'{{"schemaVersion":"{SCHEMA_VERSION}","year":%s,"events":['
SHARD_FOOTER = "]}"
SINGLE_FILE_OPTIONS = {"maxRecordsPerFile": 0, "compression": "none"}

YearCounts = dict[int, int]


def year_totals(events: DataFrame) -> DataFrame:
    """Compute ``event_count``, ``invalid_count`` and the exact ``shard_bytes`` for each local ``year``.

    Payloads are serialized only if ``shard_bytes`` is selected.
    """
    totals = events.groupBy(local_year().alias("year")).agg(
        count("*").alias("event_count"),
        count_where(f"NOT ({IS_PUBLISHABLE})", "invalid_count"),
        F.sum(octet_length(payload())).alias("shard_bytes"),
    )
    separator_bytes = col("event_count") - 1
    envelope_bytes = octet_length(format_string(SHARD_HEADER + SHARD_FOOTER, "year"))
    return totals.withColumn(
        "shard_bytes", col("shard_bytes") + separator_bytes + envelope_bytes
    )


def year_counts(events: DataFrame) -> YearCounts:
    """Count events per local year."""
    return dict(
        events.filter("occurred_at IS NOT NULL").groupBy(local_year()).count().collect()
    )


def _sort_order() -> list[Column]:
    return [
        asc("year"),
        desc_nulls_last("occurred_at_utc"),
        asc_nulls_last("event_key"),
    ]


def _year_offsets(years: list[int], counts: YearCounts) -> YearCounts:
    return dict(zip(years, accumulate(map(counts.get, years), initial=0), strict=False))


def with_publication_position(events: DataFrame, counts: YearCounts) -> DataFrame:
    """Add each dated event's local ``year`` and its ``position`` in that year's shard."""
    year_offsets = _year_offsets(sorted(counts), counts)
    numbered = with_global_row_number(
        events.withColumn("year", local_year()), _sort_order(), "position"
    )
    return numbered.withColumn(
        "position", col("position") - map_lookup(year_offsets, col("year"))
    )


def partition_into_documents(events: DataFrame, counts: YearCounts) -> DataFrame:
    """Repartition events so that each year is sorted within one partition, and add ``year`` and ``position``.

    Unlike :func:`with_publication_position`, this materializes nothing. Positions are derived from ``counts``
    because a window function would buffer each year a second time.
    """
    chunks = [[]]
    for year in sorted(counts, key=counts.get, reverse=True):
        if sum(map(counts.get, chunks[-1])) >= EVENTS_PER_CHUNK:
            chunks.append([])
        chunks[-1].append(year)
    partition_by_year, year_offsets = {}, {}
    for partition_id, years in enumerate(map(sorted, chunks)):
        partition_by_year |= dict.fromkeys(years, partition_id)
        year_offsets |= _year_offsets(years, counts)
    with_year = events.withColumn("year", local_year())
    partitioned = with_year.repartitionById(
        len(chunks), map_lookup(partition_by_year, col("year")).cast("int")
    )
    partition_row_number = expr(
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) + 1"
    )
    position = partition_row_number - map_lookup(year_offsets, col("year"))
    return partitioned.sortWithinPartitions(*_sort_order()).withColumn(
        "position", position
    )


def write_shards(events: DataFrame, counts: YearCounts, folder: Folder) -> None:
    """Write one shard per year in ``counts``. Shards are written to a staging folder and renamed when complete."""
    ordered = partition_into_documents(
        events.select(*ORDER_COLUMNS, pack_payload().alias("packed")), counts
    )
    position = col("position")
    fragment = concat(
        when(position == 1, format_string(SHARD_HEADER, "year")).otherwise(","),
        unpack_payload("packed"),
        when(position == map_lookup(counts, col("year")), SHARD_FOOTER).otherwise(""),
    )
    # The writer appends a separator to every row. Each fragment ends in "}", so strip it and use it as the separator.
    lines = ordered.withColumn("text", fragment).selectExpr(
        "year", "string(substring(binary(text), 1, octet_length(text) - 1)) AS value"
    )
    writer = lines.write.partitionBy("year")
    folder.make(SHARD_FOLDER)
    with folder.drafts() as staging_dir:
        writer.options(lineSep="}", **SINGLE_FILE_OPTIONS).text(
            folder / f"{staging_dir}/text"
        )
        for year in counts:
            (part_file,) = folder.names(
                partition_dir := f"{staging_dir}/text/year={year}"
            )
            folder.move(f"{partition_dir}/{part_file}", f"{SHARD_FOLDER}/{year}.json")
