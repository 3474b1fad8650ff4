"""Schema, JSON serialization and validation rules for published event payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    split,
    to_json,
)
from pyspark.sql.types import ArrayType

from stormledger.functions.cohorts import REGION_FLAGS, region_names_from_flags
from stormledger.functions.events import SOURCE_SYSTEMS, local_year
from stormledger.functions.numbers import finite_or_null
from stormledger.functions.times import format_iso_timestamp
from stormledger.quality.checks import any_rule_violated
from stormledger.schemas import DOUBLE, EVENTS, STRING, struct, types_of
from stormledger.sources.outlet import PublishTarget

SCHEMA_VERSION = "2.0"

# Unlike in the table quality checks, nulls violate these rules because consumers cannot use them.
PAYLOAD_RULES = {
    "empty_event_key": "coalesce(event_key, '') = ''",
    "empty_event_id": "coalesce(event_id, '') = ''",
    "bad_source_pair": " AND ".join(
        f"(record_status = '{status}' AND source_system = '{system}') IS NOT TRUE"
        for status, system in SOURCE_SYSTEMS.items()
    ),
    "surveyed_track": "is_surveyed_track IS NOT FALSE",
}
IS_PUBLISHABLE = f"occurred_at IS NOT NULL AND NOT ({any_rule_violated(PAYLOAD_RULES)})"

_UNPUBLISHED = {
    "occurred_at",
    "occurred_at_utc",
    "occurred_at_utc_offset",
    "intensity_class",
    *REGION_FLAGS.values(),
}
PAYLOAD_TYPES = {
    "event_key": STRING,
    "event_id": STRING,
    "region_ids": ArrayType(STRING),
    "occurred_at": STRING,
} | {
    name: data_type
    for name, data_type in types_of(EVENTS).items()
    if name not in _UNPUBLISHED
}


def camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(map(str.capitalize, rest))


PAYLOAD = struct(
    **{camel_case(name): data_type for name, data_type in PAYLOAD_TYPES.items()}
)


def format_display_time() -> Column:
    """Format the local timestamp with its UTC offset, so that clients do not interpret it in their own time zone."""
    return format_iso_timestamp(col("occurred_at"), col("occurred_at_utc_offset"))


def payload() -> Column:
    """Serialize an event row to compact JSON, keeping null fields. NaN and infinity, invalid in JSON, become null."""
    overrides = {
        "region_ids": array_compact(region_names_from_flags()),
        "occurred_at": format_display_time(),
    }
    overrides |= {
        name: finite_or_null(name)
        for name, data_type in PAYLOAD_TYPES.items()
        if data_type == DOUBLE
    }
    fields = (
        (
            overrides[name].alias(camel_case(name))
            if name in overrides
            else expr(f"{name} AS {camel_case(name)}")
        )
        for name in PAYLOAD_TYPES
    )
    return to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def pack_payload() -> Column:
    """Replace each JSON key in the payload with a newline, halving its size.

    This is safe because quotes and newlines within values are escaped.
    """
    return regexp_replace(payload(), r'[{,]"\w+":', "\n")


def unpack_payload(packed_col: str) -> Column:
    """Restore the JSON payload from a column produced by :func:`pack_payload`."""
    values = split(packed_col, r"\n")
    keys = (f'{"," if i else "{"}"{name}":' for i, name in enumerate(PAYLOAD.names))
    return concat(
        *(part for i, key in enumerate(keys, start=1) for part in (lit(key), values[i]))
    )


def export_json_lines(events: DataFrame, path: str) -> None:
    """Write all payloads to ``year=<year>`` or ``year=undated`` partitions in ``path``, overwriting the last export.

    Unlike a shard, a partition has no size limit: a large year is split across multiple files.
    """
    year = coalesce(local_year().cast("string"), lit("undated")).alias("year")
    lines = events.select(payload().alias("value"), year).hint("rebalance", "year")
    with PublishTarget(events.sparkSession, path).replacing("year=*") as staging:
        lines.write.partitionBy("year").text(staging.path)
