"""Read published files as one row per file (``release_id``, ``file_path``, ``file_text``) or one row per event."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    replace,
    substr,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from stormledger.functions.text import anchor_pattern
from stormledger.functions.times import OFFSET_PATTERN, UTC_OFFSET, to_utc
from stormledger.operators.columns import with_column_evaluated_once
from stormledger.publishing.payloads import PAYLOAD, SCHEMA_VERSION, camel_case
from stormledger.publishing.shards import SHARD_FOOTER, SHARD_HEADER, SHARD_FOLDER
from stormledger.schemas import STRING, struct, types_of
from stormledger.sources.files import Folder, escape_glob
from stormledger.sources.scratch import materialize

YEAR_SHARD_PATTERN = anchor_pattern(rf"{SHARD_FOLDER}/(\d{{4}})\.json")
DISPLAY_TIME_PATTERN = anchor_pattern(
    rf"((?!0000)\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(Z|{OFFSET_PATTERN})?"
)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
# Quotes within a JSON string are escaped, so this marker cannot occur in a published value.
EVENT_START = f'{{"{PAYLOAD.names[0]}":'
EVENT_DELIMITER = f",{EVENT_START}"

CONSUMER_COLUMNS = (
    "state",
    "county",
    "rating_code",
    "rating_value",
    "path_length_miles",
    "begin_latitude",
    "begin_longitude",
    "injuries",
    "fatalities",
    "property_damage_usd",
    "narrative",
    "record_status",
)


def read_release_folder(
    spark: SparkSession, path: str, release_id: int = 0
) -> DataFrame:
    """Read a site folder's files, excluding its history, in the schema that the parser and the audit expect."""
    return _read_whole_files(spark, Folder(spark, path), [path], release_id)


def _read_whole_files(
    spark: SparkSession, folder: Folder, paths: list[str], release_id: int = 0
) -> DataFrame:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.select(
        lit(release_id).cast("bigint").alias("release_id"),
        substr("path", lit(len(folder / "") + 1)).alias("file_path"),
        col("content").cast("string").alias("file_text"),
    )


class SiteContents(NamedTuple):
    """A site's file ``names``, the ``events`` from its well-formed compact shards, and all ``other_files``.

    Each event row has ``release_id``, ``file_path``, ``file_size``, ``position`` and the ``event`` struct.
    """

    names: DataFrame
    events: DataFrame
    other_files: DataFrame


def read_site(spark: SparkSession, path: str, event_schema: StructType) -> SiteContents:
    """Read a site folder with shards of any size, projecting each event to ``event_schema``.

    Each shard is split at event boundaries and read in parallel. The result is used only if every fragment is one
    complete event and the fragments cover the entire file. Corrupt or differently formatted files fall back to a
    whole-file read.
    """
    folder = Folder(spark, path)
    file_listing = read_release_folder(spark, path).drop("file_text")
    year_by_file = dict(file_listing.select("file_path", shard_year()).collect())
    paths = {name: escape_glob(folder / name) for name in year_by_file}
    fragments = materialize(
        _split_documents(
            spark,
            [paths[name] for name in year_by_file if year_by_file[name] is not None],
            event_schema,
        )
    )
    blocks = materialize(_intact_blocks(fragments))
    events = fragments.join(blocks, ["file_path", "block"]).selectExpr(
        "0L AS release_id",
        "file_path",
        "file_size",
        "ordinal + shift AS position",
        "event",
    )
    intact_files = {
        name for (name,) in blocks.filter("block = 0").select("file_path").collect()
    }
    other_paths = [paths[name] for name in year_by_file if name not in intact_files]
    return SiteContents(
        file_listing, events, _read_whole_files(spark, folder, other_paths)
    )


def _split_documents(
    spark: SparkSession, paths: list[str], event_schema: StructType
) -> DataFrame:
    """Split shards on the event delimiter and parse each fragment into ``event`` (null if malformed).

    ``ordinal`` orders the fragments within their file ``block``.
    """
    fragments = spark.read.text(paths, lineSep=EVENT_DELIMITER).selectExpr(
        f"'{SHARD_FOLDER}/' || _metadata.file_name AS file_path",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS ordinal",
        "octet_length(value) AS size",
        "value",
    )
    header_prefix, header_suffix = map(lit, SHARD_HEADER.split("%s"))
    header = concat(header_prefix, shard_year().cast("string"), header_suffix)
    flagged = fragments.withColumns(
        {
            "opens": col("value").startswith(header),
            "closes": col("value").endswith(SHARD_FOOTER),
        }
    )
    start = when(col("opens"), length(header)).otherwise(0)
    end = col("size") - when(col("closes"), len(SHARD_FOOTER)).otherwise(0)
    body = substring(col("value").cast("binary"), start + 1, end - start).cast("string")
    json_df = flagged.withColumn(
        "value", concat(when(col("opens"), "").otherwise(EVENT_START), body)
    )
    parsed = with_column_evaluated_once(
        json_df, "event", _parse_json_object("value", **types_of(event_schema))
    )
    return parsed.withColumn(
        "event", col("event").dropFields("schemaVersion", "_end")
    ).drop("value")


def _intact_blocks(fragments: DataFrame) -> DataFrame:
    """Return the blocks of files that consist of a header, complete events and a footer.

    Each block's ``shift`` is the offset that converts its ordinals to positions in the file.
    """
    blocks = fragments.groupBy("file_path", "file_size", "block").agg(
        expr("count(*) AS events"),
        expr("count_if(event IS NULL) AS unparsed"),
        expr(f"sum(size + {len(EVENT_DELIMITER)}) AS size"),
        expr("max(ordinal) AS last"),
        expr("max(IF(opens, ordinal, NULL)) AS last_opening"),
        expr("min(IF(closes, ordinal, NULL)) AS first_closing"),
    )
    file_window = Window.partitionBy("file_path")
    is_intact = (
        (F.sum("unparsed").over(file_window) == 0)
        & (F.sum("size").over(file_window) == col("file_size") + len(EVENT_DELIMITER))
        & (F.max(expr("last_opening + shift")).over(file_window) == 1)
        & (
            F.min(expr("first_closing + shift")).over(file_window)
            == F.sum("events").over(file_window)
        )
    )
    with_offsets = blocks.withColumn(
        "shift", F.sum("events").over(file_window.orderBy("block")) - col("last")
    )
    return (
        with_offsets.withColumn("intact", is_intact)
        .filter("intact")
        .select("file_path", "block", "shift")
    )


def _parse_json_object(text: str = "file_text", /, **fields: DataType) -> Column:
    """Parse column ``text`` into a struct, or null unless it is exactly one JSON object matching ``fields``.

    ``from_json`` ignores trailing content after the first value, so the text is parsed as the first element of
    an array whose second element must be a sentinel.
    """
    sentinel = octet_length(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"_end":"'), sentinel, lit('"}]}'))
    schema = struct(
        items=ArrayType(struct(schemaVersion=VariantType(), _end=STRING, **fields)),
        _error=STRING,
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["_error"].isNull() & (
            get(parsed["items"], 1)["_end"] == sentinel
        )
        return when(is_valid, get(parsed["items"], 0))

    return transform(array(from_json(wrapped, schema, STRICT_JSON_OPTIONS)), unwrap)[0]


def with_document(files: DataFrame, **element_schemas: StructType) -> DataFrame:
    """Add ``readable``, ``current_version`` and an array column per key of ``element_schemas`` (null if absent).

    A valid document is parsed once. A document with a type mismatch is reparsed element by element, so that
    only the mismatched value becomes null.
    """

    def parse_array(key: str) -> Column:
        raw_elements = _parse_json_object(**{key: ArrayType(STRING)})[key]
        parsed_elements = transform(
            raw_elements, lambda text: from_json(text, element_schemas[key])
        )
        return when(isnotnull("_untyped"), parsed_elements).otherwise(
            col("_typed")[key]
        )

    typed = with_column_evaluated_once(
        files,
        "_typed",
        _parse_json_object(
            **{key: ArrayType(element_schemas[key]) for key in element_schemas}
        ),
    )
    parsed = with_column_evaluated_once(
        typed, "_untyped", when(isnull("_typed"), _parse_json_object())
    )
    version = to_json(coalesce("_typed.schemaVersion", "_untyped.schemaVersion"))
    return parsed.withColumns(
        {
            "readable": expr("_typed IS NOT NULL OR _untyped IS NOT NULL"),
            "current_version": version.eqNullSafe(f'"{SCHEMA_VERSION}"'),
            **{key: parse_array(key) for key in element_schemas},
        }
    ).drop("_typed", "_untyped")


def shard_year() -> Column:
    """Extract the year from ``file_path``, or return null if it is not a year shard's path."""
    return regexp_extract("file_path", YEAR_SHARD_PATTERN, 1).try_cast("int")


def _entry_schema(columns: tuple[str, ...]) -> StructType:
    return StructType([PAYLOAD[camel_case(name)] for name in columns])


def _values(columns: tuple[str, ...]) -> list[str]:
    return [f"event.{camel_case(name)} AS {name}" for name in columns]


def parse_published_payloads(files: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return each event's ``position`` and ``columns``, as published, from well-formed, current-version shards."""
    shards = files.withColumn("shard_year", shard_year()).filter(
        "shard_year IS NOT NULL"
    )
    return (
        with_document(shards, events=_entry_schema(columns))
        .filter("current_version")
        .selectExpr(
            "release_id", "shard_year", "posexplode_outer(events) AS (index, event)"
        )
        .filter("index IS NOT NULL")
        .selectExpr(
            "release_id", "shard_year", "index + 1 AS position", *_values(columns)
        )
    )


def read_site_payloads(
    spark: SparkSession, path: str, columns: tuple[str, ...]
) -> DataFrame:
    """Return the :func:`parse_published_payloads` result for a site folder with shards of any size."""
    site = read_site(spark, path, _entry_schema(columns))
    events = site.events.withColumn("shard_year", shard_year())
    return events.selectExpr(
        "release_id", "shard_year", "position", *_values(columns)
    ).unionByName(parse_published_payloads(site.other_files, columns))


def parse_published_events(
    files: DataFrame, columns: tuple[str, ...] = CONSUMER_COLUMNS
) -> DataFrame:
    """Parse published events into typed rows with position, key, regions, timestamps and ``columns``."""
    local_time_str, utc_offset = (
        regexp_extract("occurred_at", DISPLAY_TIME_PATTERN, group) for group in (1, 2)
    )
    local_time = local_time_str.try_cast("timestamp_ntz")
    return parse_published_payloads(
        files, ("event_key", "region_ids", "occurred_at", *columns)
    ).select(
        "release_id",
        "shard_year",
        "position",
        "event_key",
        array_join("region_ids", ",").alias("region_ids"),
        local_time.alias("occurred_at"),
        to_utc(local_time, replace(utc_offset, lit("Z"), lit(UTC_OFFSET))).alias(
            "occurred_at_utc"
        ),
        *columns,
    )
