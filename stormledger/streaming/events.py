"""Streaming jobs for confirmed-event ingestion and the event fact table. Both reuse the batch transformations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from stormledger.errors import Refusal
from stormledger.functions.events import IS_CONFIRMED
from stormledger.functions.times import timestamp
from stormledger.ingest.confirmed import raw_confirmed
from stormledger.ingest.listing import is_from_files, select_files_by_year
from stormledger.ingest.reports import (
    RAW_INPUT_COLUMNS,
    ReportWindow,
    to_raw_preliminary,
    parse_report_arrivals,
)
from stormledger.operators.keyed import latest_per_key
from stormledger.schemas import (
    BIGINT,
    DOUBLE,
    EVENTS,
    RAW_CONFIRMED,
    STRING,
    TIMESTAMP,
    struct,
    string_fields,
    types_of,
)
from stormledger.settings import Settings
from stormledger.sources.tables import PartitionSpec, Table
from stormledger.streaming.jobs import StreamJob, foreach_materialized_batch
from stormledger.streaming.reports import DAY_LAYOUT
from stormledger.streaming.tables import is_batch_committed
from stormledger.warehouse.fact import build_confirmed_events, build_preliminary_events
from stormledger.warehouse.staging import staged_confirmed, staged_preliminary

CONFIRMED_PART = "confirmed"
BY_REPORT_DAY = PartitionSpec(
    "part", f"IF({IS_CONFIRMED}, '{CONFIRMED_PART}', string(date(occurred_at_utc)))"
)


class RawConfirmedLog(StreamJob):
    """A log of cleaned cohort tornadoes from all file revisions. Spark's file sink appends each exactly once."""

    SCHEMA = struct(row_id=BIGINT, file_name=STRING, **types_of(RAW_CONFIRMED))

    def __init__(self, spark: SparkSession, path: str, settings: Settings):
        super().__init__(spark, path)
        self.settings = settings

    def writer(self, details: DataFrame) -> DataStreamWriter:
        confirmed = raw_confirmed(details, self.settings, keep=["row_id", "file_name"])
        return confirmed.writeStream.format("parquet").option(
            "path", f"{self.path}/rows"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.path}/rows")


class CurrentEvents(StreamJob):
    """Maintains the event fact table over all data received so far, for a fixed file listing and as-of time.

    Both feeds go through one query, so a batch's confirmed events and the retraction of the reports they
    supersede are committed atomically. Confirmed rows are append-only. Reports later than the cutoff are
    buffered in a separate table. Both tables partition reports by day, and a batch rewrites only the
    partitions affected by incoming reports or by the advancing cutoff.
    """

    WAITING = struct(
        **string_fields("report_id", *RAW_INPUT_COLUMNS)
        | {"valid_at": TIMESTAMP, "latitude": DOUBLE, "longitude": DOUBLE},
        arrival_seq=BIGINT,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        listing: DataFrame,
        ratings: DataFrame,
        settings: Settings,
    ):
        super().__init__(spark, path)
        self.files = list(select_files_by_year(listing, settings.years).values())
        self.ratings = ratings
        self.settings = settings
        self.waiting = Table(spark, f"{path}/waiting_reports", self.WAITING, DAY_LAYOUT)
        self.table = Table(spark, f"{path}/events", EVENTS, BY_REPORT_DAY)
        if self.table.notes().get("files", self.files) != self.files:
            raise Refusal(
                f"{path} was built from other yearly files; revised years need the incremental refresh"
            )

    def writer(self, details: DataFrame, feed: DataFrame) -> DataStreamWriter:
        raw = raw_confirmed(details.filter(is_from_files(self.files)), self.settings)
        events = build_confirmed_events(staged_confirmed(raw), self.ratings).select(
            F.struct("*").alias("event")
        )
        reports = parse_report_arrivals(feed).select(
            F.struct(*self.WAITING.names).alias("report")
        )
        return foreach_materialized_batch(
            events.unionByName(reports, allowMissingColumns=True), self.store, self.path
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            return
        events, arrivals = (
            batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in ("event", "report")
        )
        stored_cutoff = self.table.notes().get("cutoff")
        previous_cutoff = stored_cutoff and datetime.fromisoformat(stored_cutoff)
        cutoff = max(
            filter(
                None, (previous_cutoff, events.agg(F.max("occurred_at_utc")).first()[0])
            ),
            default=None,
        )

        def get_stale_days(table: Table) -> set[str]:
            days = table.locations().keys() - {CONFIRMED_PART}
            return {
                day
                for day in days
                if cutoff != previous_cutoff and day <= cutoff.date().isoformat()
            }

        # The cutoff never decreases, so reports at or before it can be dropped permanently.
        is_after_cutoff = col("valid_at") > timestamp(cutoff) if cutoff else lit(True)
        batch_days = set(self.waiting.partitions_of(arrivals.filter(is_after_cutoff)))
        days = batch_days | get_stale_days(self.waiting)
        candidates = (
            self.waiting.read(_days_on_or_after(days, cutoff))
            .unionByName(arrivals)
            .filter(is_after_cutoff)
        )
        self.waiting.replace_partitions(
            latest_per_key(candidates, ["report_id"], "arrival_seq"), days
        )

        # No report is eligible until a cutoff exists, so the first cutoff triggers processing of all buffered days.
        days = (
            batch_days | get_stale_days(self.table)
            if previous_cutoff
            else set(self.waiting.locations() if cutoff else ())
        )
        eligible = self.waiting.read(days).filter(
            ReportWindow.of_run(cutoff, self.settings).holds("valid_at")
        )
        reports = build_preliminary_events(
            staged_preliminary(to_raw_preliminary(eligible, self.settings)), cutoff
        )
        notes = {
            "batch": batch_id,
            "cutoff": cutoff and cutoff.isoformat(),
            "files": self.files,
        }
        self.table.replace_partitions(reports.unionByName(events), days, notes)

    def read(self) -> DataFrame:
        return self.table.read()


def _days_on_or_after(days: set[str], cutoff: datetime | None) -> set[str]:
    return {day for day in days if not cutoff or day >= cutoff.date().isoformat()}
