"""Tables that apply each micro-batch exactly once, at a cost proportional to the batch."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from stormledger.functions.text import sql_in_list
from stormledger.schemas import STRING, struct
from stormledger.sources.tables import PartitionSpec, Table

MAX_FRAGMENTS = 32


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Check the commit metadata for an already written batch. Spark may replay its last batch after a restart."""
    return table.notes().get("batch", -1) >= batch_id


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IncrementalAggregate:
    """A merge-on-read aggregate, stored as partial results per micro-batch.

    ``combine`` must accept its own output, and its groups must not span partitions. Batches are append-only.
    A partition is compacted once it has more than ``max_fragments`` fragments, which keeps reads fast.
    """

    def __init__(
        self,
        table: Table,
        combine: Callable[[DataFrame], DataFrame],
        max_fragments: int = MAX_FRAGMENTS,
    ):
        self.table = table
        self.combine = combine
        self.max_fragments = max_fragments

    def add(self, rows: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.table, batch_id):
            self.table.append(self.combine(rows), {"batch": batch_id})
        if to_compact := [
            value
            for value, paths in self.table.locations().items()
            if len(paths) > self.max_fragments
        ]:
            self.table.replace_partitions(self.read(to_compact), to_compact)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        return self.combine(self.table.read(partitions))


class SeenReports:
    """Deduplication state that stores each report ID once. IDs never expire, so there is no lateness limit.

    The report time is part of the ID, so a batch is joined only against stored IDs for the dates it contains.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            struct(report_id=STRING, day=STRING),
            PartitionSpec("month", "left(day, 7)"),
        )

    def admit(
        self,
        arrivals: DataFrame,
        batch_id: int,
        write_batch: Callable[[DataFrame], None],
    ) -> None:
        """Call ``write_batch`` with one row per report, including an ``arrivals`` count and an ``is_new`` flag.

        All columns must be determined by the ID. IDs are committed last, so a retry flags the same reports as new.
        """
        if is_batch_committed(self.table, batch_id):
            return
        by_report = arrivals.groupBy(
            *arrivals.columns, expr("string(date(valid_at)) AS day")
        )
        with cached(by_report.agg(count("*").alias("arrivals"))) as reports:
            days = [row.day for row in reports.select("day").distinct().collect()]
            seen_ids = self.table.read(day[:7] for day in days).filter(
                f"day IN {sql_in_list(days)}" if days else "false"
            )
            flagged = reports.join(
                seen_ids.selectExpr("report_id", "false AS is_new"), "report_id", "left"
            ).fillna(True)
            write_batch(flagged)
            self.table.append(
                flagged.filter("is_new").select("report_id", "day"), {"batch": batch_id}
            )
