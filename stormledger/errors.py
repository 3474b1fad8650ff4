"""Exceptions that abort a job. None of these failures modifies stored data."""


class Refusal(Exception):
    """Base class for job errors. The CLI prints the message and exits with status 1."""


class MissingSourceYearsError(Refusal):
    """One or more required years have no source file."""

    def __init__(self, years: list[int]):
        super().__init__(f"no source file for {', '.join(map(str, years))}")
        self.years = years


class OverlappingYearsError(Refusal):
    """An append would duplicate years already in the extract."""

    def __init__(self, years: list[int]):
        super().__init__(f"the extract already holds {', '.join(map(str, years))}")
        self.years = years


class DataNotFoundError(Refusal):
    """A required table, extract or release does not exist."""


class ConcurrentWriteError(Refusal):
    """Another writer committed first; retry the job."""


class SchemaMismatchError(Refusal):
    """Schema validation failed. ``faults`` maps each missing, extra or wrongly typed column to its error."""

    def __init__(self, mismatches: dict[str, str]):
        super().__init__(
            ", ".join(f"{column}: {problem}" for column, problem in mismatches.items())
        )
        self.faults = mismatches


class ReleaseRejectedError(Refusal):
    """A release failed validation. ``outcome`` is invalid_events, no_events, over_budget or index_mismatch."""

    def __init__(self, outcome: str, detail: str):
        super().__init__(f"{outcome}: {detail}")
        self.outcome = outcome


class CheckFailedError(Refusal):
    """A required data quality check found violations."""
