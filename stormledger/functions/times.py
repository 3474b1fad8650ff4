"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_format``, ``date_trunc`` and ``unix_micros`` convert through the session time zone, where 02:30
in a daylight saving gap becomes 03:30. These helpers avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    hour,
    left,
    length,
    lit,
    make_dt_interval,
    pmod,
    repeat,
    replace,
    substring,
)

OFFSET_PATTERN = r"[+-]\d\d:\d\d"
UTC_OFFSET = "+00:00"
MICROSECOND = timedelta(microseconds=1)


def timestamp(value: datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would interpret the value in the system time zone."""
    return expr(
        f"TIMESTAMP_NTZ '{value.isoformat()}'"
        if value
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def _interval_to_seconds(duration: Column) -> Column:
    return duration.cast("decimal(20,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return _interval_to_seconds(end - start).cast("double")


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        _interval_to_seconds(ts - timestamp(datetime(1970, 1, 1))) * 1_000_000
    ).cast("bigint")


def time_bucket(micros: Column, bucket_size: timedelta) -> Column:
    """Round epoch microseconds down to the start of their time bucket."""
    return micros - pmod(micros, lit(bucket_size // MICROSECOND))


def hour_start(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def offset_minutes(offset: Column) -> Column:
    """Convert a signed ``hh:mm`` offset to minutes east of UTC."""
    hours = substring(offset, 1, 3)
    minutes = concat(substring(offset, 1, 1), substring(offset, 5, 2))
    return hours.try_cast("int") * 60 + minutes.try_cast("int")


def to_utc(local_ts: Column, offset: Column) -> Column:
    """Convert a local timestamp to UTC by subtracting its offset. The offset is not range-checked."""
    return local_ts - interval(timedelta(minutes=1)) * offset_minutes(offset)


def format_iso_timestamp(local_ts: Column, offset: Column) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss``, followed by six fractional digits if nonzero and the offset if present."""
    text = replace(local_ts.cast("string"), lit(" "), lit("T"))
    pad_length = (len("YYYY-MM-DDThh:mm:ss.ffffff") - length(text)) * text.contains(
        "."
    ).cast("int")
    return concat(text, repeat(lit("0"), pad_length), coalesce(offset, lit("")))


def split_iso_timestamp(text: Column) -> tuple[Column, Column]:
    """Split ``format_iso_timestamp`` output into its local timestamp and offset. The offset must be present."""
    width = len(UTC_OFFSET)
    return left(text, length(text) - width).try_cast("timestamp_ntz"), substring(
        text, -width, width
    )
