"""Predicates for confirmed, preliminary and significant events, and other expressions over event rows."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, year

# Source system for each record status.
SOURCE_SYSTEMS = {"confirmed": "ncei_storm_events", "preliminary": "iem_lsr"}

IS_CONFIRMED = "record_status = 'confirmed'"
IS_PRELIMINARY = "record_status = 'preliminary'"
IS_SIGNIFICANT = f"{IS_CONFIRMED} AND rating_value >= 2"
IS_DATED_CONFIRMED = f"{IS_CONFIRMED} AND occurred_at IS NOT NULL"


def count_where(condition: str, alias: str) -> Column:
    """Count the rows that match a SQL condition; never null."""
    return expr(f"count_if({condition}) AS {alias}")


def status_counts() -> list[Column]:
    """Return the three counts shared by all marts. Preliminary reports never count as confirmed or significant."""
    return [
        count_where(IS_CONFIRMED, "confirmed_tornadoes"),
        count_where(IS_PRELIMINARY, "preliminary_tornado_reports"),
        count_where(IS_SIGNIFICANT, "significant_tornadoes"),
    ]


def local_year() -> Column:
    """Return the year in local time, so a New Year's Eve event doesn't roll over into the next year."""
    return year("occurred_at")


def local_decade() -> Column:
    return expr("year(occurred_at) - pmod(year(occurred_at), 10)")


def in_local_years(first: int, last: int) -> str:
    """Build an inclusive year range predicate. Unlike ``year(occurred_at)``, it can be pushed down to Parquet."""
    return f"occurred_at >= TIMESTAMP_NTZ '{first:04d}-01-01' AND occurred_at < TIMESTAMP_NTZ '{last + 1:04d}-01-01'"
