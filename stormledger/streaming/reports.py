"""Streaming views of the report feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, upper
from pyspark.sql.streaming import DataStreamWriter

from stormledger.functions.events import count_where
from stormledger.functions.text import null_if_empty, strip
from stormledger.functions.times import hour_start, seconds_between
from stormledger.ingest.reports import parse_report_arrivals, with_report_time
from stormledger.operators.keyed import latest_per_key
from stormledger.operators.runs import summarize_slots, aggregate_runs
from stormledger.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    struct,
    string_fields,
)
from stormledger.sources.tables import PartitionSpec, Table
from stormledger.streaming.jobs import StreamJob
from stormledger.streaming.tables import IncrementalAggregate, SeenReports

MONTH_LAYOUT = PartitionSpec("month", "left(string(valid_at), 7)")
DAY_LAYOUT = PartitionSpec("day", "string(date(valid_at))")
OFFICE_LAYOUT = PartitionSpec("office", "md5(wfo)")
BURST_GAP = timedelta(minutes=30)
MIN_BURST_REPORTS = 3
LATENESS_THRESHOLD = timedelta(days=2)


def _merge_duplicate_reports(rows: DataFrame) -> DataFrame:
    aggregations = {
        "copies": F.sum("copies"),
        "first_fetched_at": F.min("first_fetched_at"),
        "last_fetched_at": F.max("last_fetched_at"),
    }
    return latest_per_key(rows, ["report_id"], "arrival_seq", **aggregations)


def _merge_hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("state", "hour_start").agg(
        *(F.sum(name).alias(name) for name in ("reports", "arrivals"))
    )


def _merge_slot_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("wfo", "state", "slot").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("reports").alias("reports"),
    )


class CurrentReports(StreamJob):
    """Deduplicates reports across micro-batches, keeping the latest record by arrival sequence.

    Each batch appends one row per distinct report. The report time is part of the ID, so duplicates share a
    partition and are merged by periodic compaction. Use ``DAY_LAYOUT`` if monthly partitions are too large.
    """

    SCHEMA = struct(
        report_id=STRING,
        valid_at=TIMESTAMP,
        **string_fields("state", "source", "remark", "qualifier"),
        arrival_seq=BIGINT,
        copies=BIGINT,
        first_fetched_at=TIMESTAMP,
        last_fetched_at=TIMESTAMP,
    )

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionSpec = MONTH_LAYOUT
    ):
        super().__init__(spark, path)
        self.reports = IncrementalAggregate(
            Table(spark, f"{path}/reports", self.SCHEMA, layout),
            _merge_duplicate_reports,
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        initial_aggs = {
            "copies": expr("1L"),
            "first_fetched_at": col("fetched_at"),
            "last_fetched_at": col("fetched_at"),
        }
        arrivals = (
            parse_report_arrivals(feed)
            .withColumns(initial_aggs)
            .select(self.SCHEMA.names)
        )
        return arrivals.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.reports.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.reports.read()


class HourlyReports(StreamJob):
    """Counts distinct reports and total arrivals per state and event-time hour.

    Flagging previously unseen reports allows the distinct count to be computed as an incremental sum.
    """

    SCHEMA = struct(state=STRING, hour_start=TIMESTAMP, reports=BIGINT, arrivals=BIGINT)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        hourly_table = Table(
            spark,
            f"{path}/hours",
            self.SCHEMA,
            PartitionSpec("year", "year(hour_start)"),
        )
        self.seen = SeenReports(spark, f"{path}/seen")
        self.hours = IncrementalAggregate(hourly_table, _merge_hourly_counts)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return (
            parse_report_arrivals(feed)
            .select("report_id", "state", "valid_at")
            .writeStream.foreachBatch(self.store)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def update_counts(reports: DataFrame) -> None:
            increments = reports.select(
                "state", hour_start(col("valid_at")), expr("bigint(is_new)"), "arrivals"
            )
            self.hours.add(increments.toDF(*self.SCHEMA.names), batch_id)

        self.seen.admit(batch_df, batch_id, update_counts)

    def read(self) -> DataFrame:
        return self.hours.read()


class ReportBursts(StreamJob):
    """Sessionizes each forecast office's reports into bursts separated by an inactivity gap.

    New reports are pre-aggregated into half-hour slots per office. Bursts are recomputed from those aggregates
    for the affected offices only, so a late report can extend a burst or merge two without collecting an
    office's individual reports.
    """

    SLOTS = struct(
        wfo=STRING,
        state=STRING,
        slot=BIGINT,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        reports=BIGINT,
    )
    SCHEMA = struct(
        wfo=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        reports=BIGINT,
        state_count=BIGINT,
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.seen = SeenReports(spark, f"{path}/seen")
        self.slots = IncrementalAggregate(
            Table(spark, f"{path}/slots", self.SLOTS, OFFICE_LAYOUT), _merge_slot_totals
        )
        self.bursts = Table(spark, f"{path}/bursts", self.SCHEMA, OFFICE_LAYOUT)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        office = null_if_empty(upper(strip("wfo"))).alias("wfo")
        arrivals = parse_report_arrivals(feed).select(
            "report_id", office, "state", "valid_at"
        )
        return arrivals.filter("wfo IS NOT NULL").writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def update_bursts(reports: DataFrame) -> None:
            new_reports = reports.filter("is_new")
            slots = summarize_slots(
                new_reports,
                ["wfo", "state"],
                "valid_at",
                BURST_GAP,
                count("*").alias("reports"),
            )
            self.slots.add(slots, batch_id)
            offices = self.bursts.partitions_of(new_reports)
            aggregations = (
                F.sum("reports").alias("reports"),
                count_distinct("state").alias("state_count"),
            )
            sessions = aggregate_runs(
                self.slots.table.read(offices), ["wfo"], BURST_GAP, *aggregations
            )
            self.bursts.replace_partitions(
                sessions.filter(col("reports") >= MIN_BURST_REPORTS), offices
            )

        self.seen.admit(batch_df, batch_id, update_bursts)

    def read(self) -> DataFrame:
        return self.bursts.read()


class FeedLateness(StreamJob):
    """Counts unparseable, future-dated and late rows per fetch date. The streaming state holds one row per day."""

    SCHEMA = struct(
        fetch_day=DATE,
        **dict.fromkeys(
            ("row_count", "unreadable_rows", "future_rows", "late_rows"), BIGINT
        ),
        newest_report_at=TIMESTAMP,
        max_delay_seconds=DOUBLE,
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = Table(spark, f"{path}/days", self.SCHEMA)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        daily_stats = (
            with_report_time(feed)
            .withColumn("delay", seconds_between(col("valid_at"), col("fetched_at")))
            .groupBy(col("fetched_at").cast("date").alias("fetch_day"))
            .agg(
                count("*").alias("row_count"),
                count_where("valid_at IS NULL", "unreadable_rows"),
                count_where("delay < 0", "future_rows"),
                count_where(
                    f"delay > {LATENESS_THRESHOLD.total_seconds()}", "late_rows"
                ),
                expr("max(IF(delay >= 0, valid_at, NULL)) AS newest_report_at"),
                expr("max(IF(delay >= 0, delay, NULL)) AS max_delay_seconds"),
            )
        )
        return daily_stats.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self.table.replace(batch_df)
        )

    def read(self) -> DataFrame:
        return self.table.read()
