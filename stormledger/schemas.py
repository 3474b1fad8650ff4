"""Explicit schemas for the input and warehouse tables. Schema inference is never used."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stormledger.errors import SchemaMismatchError

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema from ``name=type`` pairs. Unlike parsing a DDL string, this needs no active session."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, STRING)


def types_of(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def find_schema_mismatches(actual: StructType, expected: StructType) -> dict[str, str]:
    """Return the columns that are missing, extra or of the wrong type, ignoring order and nullability."""
    actual_types = types_of(actual)
    expected_types = types_of(expected)
    mismatches = {
        name: "missing" for name in expected_types if name not in actual_types
    }
    for name, count in Counter(actual.names).items():
        if name not in expected_types or count > 1:
            mismatches[name] = "extra"
        elif actual_types[name].simpleString() != expected_types[name].simpleString():
            mismatches[name] = "wrong_type"
    return mismatches


def enforce_schema(df: DataFrame, schema: StructType, *extra_columns: str) -> DataFrame:
    """Validate ``df`` and return its columns in ``schema`` order, followed by ``extra_columns``.

    Any other difference raises an error: columns are never cast, filled or dropped.
    """
    if mismatches := find_schema_mismatches(
        StructType([field for field in df.schema if field.name not in extra_columns]),
        schema,
    ):
        raise SchemaMismatchError(mismatches)
    names = [*schema.names, *extra_columns]
    return df if df.columns == names else df.select(*names)


# Fields read from the source files of the two feeds.
CONFIRMED_FIELDS = (
    "event_id",
    "event_type",
    "state",
    "cz_name",
    "begin_date_time",
    "cz_timezone",
    "begin_location",
    "end_location",
    "tor_f_scale",
    "tor_length",
    "tor_width",
    "begin_lat",
    "begin_lon",
    "end_lat",
    "end_lon",
    "injuries_direct",
    "deaths_direct",
    "damage_property",
    "damage_crops",
    "event_narrative",
)
REPORT_FIELDS = (
    "valid",
    "typetext",
    "state",
    "county",
    "city",
    "source",
    "remark",
    "lat",
    "lon",
    "wfo",
    "mag",
    "qualifier",
)

STORM_DETAILS = struct(
    row_id=BIGINT, file_name=STRING, **string_fields(*CONFIRMED_FIELDS)
)
STORM_REPORTS = struct(
    arrival_seq=BIGINT, fetched_at=TIMESTAMP, **string_fields(*REPORT_FIELDS)
)
BULK_FILES = struct(file_name=STRING, modified_at=TIMESTAMP)
LANDED_FILES = struct(file_id=BIGINT, feed=STRING, file_name=STRING, file_bytes=BINARY)
PUBLISHED_FILES = struct(release_id=BIGINT, file_path=STRING, file_text=STRING)

INTENSITIES = struct(
    rating_code=STRING,
    scale_system=STRING,
    rating_value=INT,
    intensity_class=STRING,
    wind_estimate_low_mph=INT,
    wind_estimate_high_mph=INT,
    wind_estimate_note=STRING,
)

RAW_CONFIRMED = struct(
    **string_fields(
        "event_id", "event_type", "state", "county", "occurred_at", "cz_timezone"
    ),
    **string_fields(
        "begin_location", "end_location", "tor_f_scale", "tor_length", "tor_width"
    ),
    **string_fields(
        "begin_lat",
        "begin_lon",
        "end_lat",
        "end_lon",
        "injuries_direct",
        "deaths_direct",
    ),
    property_damage_usd=DOUBLE,
    crop_damage_usd=DOUBLE,
    **string_fields("event_narrative", "source_url"),
)

RAW_PRELIMINARY = struct(
    **string_fields(
        "report_id",
        "valid_at",
        "report_type",
        "state",
        "county",
        "city",
        "source",
        "remark",
    ),
    latitude=DOUBLE,
    longitude=DOUBLE,
    **string_fields("wfo", "magnitude", "magnitude_qualifier", "source_url"),
    fetched_at=TIMESTAMP,
)

EVENTS = struct(
    **string_fields("event_key", "event_id"),
    occurred_at=TIMESTAMP,
    occurred_at_utc=TIMESTAMP,
    **string_fields(
        "occurred_at_utc_offset", "state", "county", "begin_location", "end_location"
    ),
    **types_of(INTENSITIES),
    path_length_miles=DOUBLE,
    path_width_yards=INT,
    begin_latitude=DOUBLE,
    begin_longitude=DOUBLE,
    end_latitude=DOUBLE,
    end_longitude=DOUBLE,
    injuries=INT,
    fatalities=INT,
    property_damage_usd=DOUBLE,
    crop_damage_usd=DOUBLE,
    **string_fields("narrative", "source_url"),
    is_alabama=BOOLEAN,
    is_dixie_cohort=BOOLEAN,
    is_tornado_cohort=BOOLEAN,
    **string_fields("source_attribution", "wfo", "record_status", "source_system"),
    is_surveyed_track=BOOLEAN,
)

COUNT_COLUMNS = (
    "confirmed_tornadoes",
    "preliminary_tornado_reports",
    "significant_tornadoes",
)
_COUNTS = dict.fromkeys(COUNT_COLUMNS, BIGINT)

ANNUAL = struct(year=INT, **_COUNTS)
COUNTY = struct(
    state=STRING, county=STRING, **_COUNTS, injuries=BIGINT, max_rating=STRING
)
MONTHLY = struct(region=STRING, month_number=INT, month=STRING, **_COUNTS)
