"""Run configuration: the clock, year range, report window, feed URLs and shard size limit."""

from dataclasses import dataclass
from datetime import datetime

SHARD_BUDGET_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run.

    No job reads the system time. ``clock`` is the run's "now" as a naive UTC datetime, so the same
    input and settings always produce the same tables. The CLI passes the current time.

    The report window runs from one second after ``report_start`` (default: the confirmed cutoff) to ``report_end``
    (default: ``clock``). ``listing_url`` is the confirmed feed's file index (default: ``confirmed_url``).
    """

    clock: datetime = datetime(2027, 1, 5)
    first_year: int = 1950
    last_baseline_year: int = 2024
    latest_year: int | None = None
    report_start: datetime | None = None
    report_end: datetime | None = None
    confirmed_url: str = "https://confirmed.example/"
    reports_url: str = "https://reports.example/"
    listing_url: str | None = None
    shard_budget: int | None = SHARD_BUDGET_BYTES

    def __post_init__(self) -> None:
        if any(
            time and time.tzinfo
            for time in (self.clock, self.report_start, self.report_end)
        ):
            raise ValueError(
                "the clock and the report window must be zoneless UTC times"
            )

    @property
    def source_index(self) -> str:
        return self.listing_url or self.confirmed_url

    @property
    def current_year(self) -> int:
        """The latest valid year for a file or event: ``latest_year`` if set, otherwise the year of ``clock``."""
        return self.latest_year or self.clock.year

    @property
    def years(self) -> range:
        return year_range(self.first_year, self.current_year)


def year_range(first: int, last: int) -> range:
    """Return the years from ``first`` to ``last``, inclusive."""
    if first > last:
        raise ValueError(f"the year range {first}-{last} is reversed")
    return range(first, last + 1)


DEFAULTS = Settings()
