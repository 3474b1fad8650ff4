"""Timestamp and time zone parsing for both feeds.

Timestamps are parsed in two steps: a regex normalizes the string, then the result is cast. Store the
normalized string in its own column so the regex is evaluated only once per row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    substring,
    upper,
    when,
)

from stormledger.functions.text import (
    WHITESPACE_PATTERN,
    map_lookup,
    null_if_empty,
    padded,
    strip,
)

# Fixed UTC offsets for the confirmed feed's time zone abbreviations, and the default for any other label.
ZONE_OFFSETS = {
    "AST": "-04:00",
    "EDT": "-04:00",
    "EST": "-05:00",
    "CDT": "-05:00",
    "CST": "-06:00",
    "MDT": "-06:00",
    "MST": "-07:00",
    "PDT": "-07:00",
    "PST": "-08:00",
    "AKST": "-09:00",
    "HST": "-10:00",
}
DEFAULT_OFFSET = "-06:00"
ZONE_WITH_OFFSET_PATTERN = padded(r"[A-Z]+([+-]\d\d?)")

MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d?:\d\d?:\d\d?"
_CATCH_ALL_PATTERN = r"(?s:.*)"

LOCAL_TIME_PATTERN = padded(
    rf"(\d\d?)-([A-Z]{{3}})-(\d\d){WHITESPACE_PATTERN}+({_TIME_PATTERN})(?:{WHITESPACE_PATTERN}+(?:UTC|GMT))?"
    rf"|(\d\d?)/(\d\d?)/({_YEAR_PATTERN}){WHITESPACE_PATTERN}+({_TIME_PATTERN})"
    rf"|{_CATCH_ALL_PATTERN}"
)

_ISO_TIME_PATTERN = (
    rf"(?<year>{_YEAR_PATTERN})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)"
    r"(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?:Z|(?<zoneHours>[+-]\d\d)(?::?(?<zoneMinutes>\d\d))?)?)?"
)

# Regex for each report time format, mapped to the replacement that normalizes it to "<offset>|<date> <time>".
REPORT_TIME_FORMATS = {
    rf"({_YEAR_PATTERN})(\d\d)(\d\d)(\d\d)(\d\d)": "|$1-$2-$3 $4:$5",
    rf"({_YEAR_PATTERN})/(\d\d?)/(\d\d? \d\d?:\d\d?(?::\d\d?)?)": "|$1-$2-$3",
    rf"({_YEAR_PATTERN}-\d\d?-\d\d? {_TIME_PATTERN})": "|$1",
    _ISO_TIME_PATTERN: "${zoneHours}${zoneMinutes}|${year}-${month}-${day} ${hour}:${minute}:${second}.${fraction}",
}


def zone_offset(label: str, default: str = DEFAULT_OFFSET) -> Column:
    """Return the signed ``hh:00`` offset for a label like ``CST`` or ``EST-5``. Explicit offsets take precedence."""
    hours = null_if_empty(regexp_extract(upper(label), ZONE_WITH_OFFSET_PATTERN, 1))
    explicit_offset = concat(
        substring(hours, 1, 1), lpad(substring(hours, 2, 2), 2, "0"), lit(":00")
    )
    return coalesce(
        explicit_offset, map_lookup(ZONE_OFFSETS, upper(strip(label))), lit(default)
    )


def zone_offset_source(label: str) -> Column:
    """Return how ``zone_offset`` resolves a label: ``explicit``, ``abbreviation`` or ``default``."""
    return (
        when(upper(strip(label)).isin(*ZONE_OFFSETS), "abbreviation")
        .when(upper(label).rlike(ZONE_WITH_OFFSET_PATTERN), "explicit")
        .otherwise("default")
    )


def normalize_local_time(column: str) -> Column:
    """``07-APR-68 14:05:00`` or ``04/07/1968 14:05:00`` in the order year, month, day; other text loses its content."""
    return regexp_replace(upper(column), LOCAL_TIME_PATTERN, "$3$7-$2$5-$1$6 $4$8")


def parse_local_timestamp(column: str) -> Column:
    """Parse the output of ``normalize_local_time``; null if invalid. Two-digit years map to 1969-2068."""
    month = f"find_in_set(substring({column}, 4, 3), '{MONTHS}')"
    expanded = f"concat(IF({column} < '69', '20', '19'), left({column}, 3), {month}, substring({column}, 7))"
    return expr(
        f"try_cast(IF(substring({column}, 3, 1) = '-', {expanded}, {column}) AS TIMESTAMP_NTZ)"
    )


def correct_century(column: str, current_year: int) -> Column:
    """Shift timestamps after ``current_year`` back 100 years, since events can't be in the future.

    Returns null for a leap day that doesn't exist in the earlier year.
    """
    shifted = f"{column} - INTERVAL 100 YEARS"
    return expr(f"""CASE
        WHEN year({column}) <= {current_year} THEN {column}
        WHEN day({shifted}) = day({column}) THEN {shifted}
    END""")


def normalize_report_time(column: str) -> Column:
    """Normalize a report time using ``REPORT_TIME_FORMATS``; null if no format matches."""
    text = col(column)
    return coalesce(
        *(
            when(
                text.rlike(padded(pattern)),
                regexp_replace(text, padded(pattern), replacement),
            )
            for pattern, replacement in REPORT_TIME_FORMATS.items()
        )
    )


def parse_report_timestamp(column: str) -> Column:
    """Parse the output of ``normalize_report_time`` and convert to UTC; null if the time or offset is invalid."""
    local_ts = f"try_cast(trim(TRAILING ' :.' FROM substring_index({column}, '|', -1)) AS TIMESTAMP_NTZ)"
    hhmm = f"try_cast(rpad(substring_index({column}, '|', 1), 5, '0') AS INT)"
    minutes = f"int({hhmm} div 100) * 60 + {hhmm} % 100"
    return expr(f"""{local_ts} - CASE
        WHEN {column} LIKE '|%' THEN INTERVAL 0 MINUTES
        WHEN abs({minutes}) < 24 * 60 THEN INTERVAL 1 MINUTE * ({minutes})
    END""")
