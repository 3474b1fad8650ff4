"""Streaming jobs with late data, out-of-order input, and failures between a batch write and its checkpoint commit."""

from functools import partial
from itertools import count
from unittest.mock import patch

import pytest

from stormledger.errors import Refusal
from stormledger.settings import DEFAULTS
from stormledger.sources.inputs import read_inputs
from stormledger.statements import build_statement
from stormledger.streaming.events import CurrentEvents, RawConfirmedLog
from stormledger.streaming.jobs import read_landing
from stormledger.streaming.queries import stream_upsert_reports
from stormledger.streaming.reports import (
    DAY_LAYOUT,
    CurrentReports,
    FeedLateness,
    HourlyReports,
    ReportBursts,
)
from tests.builders import at, detail, file_name, make_input_df, report, write_inputs
from tests.comparing import assert_matches_sql, read_input_rows, to_sorted_tuples
from tests.stopping import STOP_MESSAGE, stopped_before_commit


class LandingSource:
    """A landing directory for one input table, and the stream that reads it."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.folder = base_dir / table
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_landing(spark, str(self.folder), table)
        self.rows = []

    def land(self, *rows):
        self.rows += rows
        make_input_df(self.spark, self.table, rows).coalesce(1).write.parquet(
            str(self.folder / f"file{next(self.numbers)}")
        )


@pytest.fixture
def feed(spark, tmp_path):
    return LandingSource(spark, tmp_path, "storm_reports")


@pytest.fixture
def confirmed(spark, tmp_path):
    return LandingSource(spark, tmp_path, "storm_details")


def stop_after_storing(job, *streams):
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError(STOP_MESSAGE)

    with patch.object(job, "store", store_then_fail), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        job.catch_up(*streams)


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (CurrentReports, "stream_upsert_reports"),
        (partial(CurrentReports, layout=DAY_LAYOUT), "stream_upsert_reports"),
        (HourlyReports, "stream_hourly_reports"),
        (ReportBursts, "stream_report_bursts"),
        (FeedLateness, "stream_feed_lateness"),
    ],
)
def test_out_of_order_rows_and_replayed_batches_do_not_change_result(
    spark, tmp_path, odd_dir, feed, kind, name
):
    job = kind(spark, str(tmp_path / "job"))
    rows = read_input_rows(odd_dir, "storm_reports")
    feed.land(*rows[600:])
    job.catch_up(feed.stream)
    feed.land(*rows[300:600])
    if kind is FeedLateness:
        with stopped_before_commit("days"):
            job.catch_up(feed.stream)
    else:
        stop_after_storing(job, feed.stream)
    feed.land(*rows[:300])
    job.catch_up(feed.stream)
    assert_matches_sql(job.read(), odd_dir, build_statement(name))


def test_late_report_merges_two_bursts_in_running_query(spark, tmp_path, feed):
    job = ReportBursts(spark, str(tmp_path / "job"))
    feed.land(
        *(
            report(valid=f"20261001{time}")
            for time in ("1000", "1010", "1020", "1120", "1130", "1140")
        )
    )
    query = job.start(feed.stream, processingTime="0 seconds")
    try:
        query.processAllAvailable()
        assert to_sorted_tuples(job.read(), "reports") == [(3,), (3,)]
        feed.land(
            report(valid="202610011050", state="GA"),
            report(valid="202610011000"),
            report(valid="209901010000"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(job.read()) == [
        ("QAA", at("2026-10-01 10:00"), at("2026-10-01 11:40"), 7, 2)
    ]
    assert job.seen.table.read().count() == 8


def test_late_row_is_appended_and_fragmented_partitions_are_compacted(
    spark, tmp_path, feed
):
    job = CurrentReports(spark, str(tmp_path / "job"))
    job.reports.max_fragments, table = 2, job.reports.table
    feed.land(
        *(report(valid=f"202610{day}1530") for day in range(10, 30)),
        report(valid="202611010000"),
    )
    job.catch_up(feed.stream)
    initial_locations = table.locations()

    feed.land(report(valid="202610101530", source="late"))
    job.catch_up(feed.stream)
    *existing_paths, new_path = table.locations()["2026-10"]
    assert (
        existing_paths == initial_locations["2026-10"]
        and spark.read.parquet(new_path).count() == 1
    )

    feed.land(report(valid="202610101530", source="later"))
    job.catch_up(feed.stream)
    assert (
        table.read().count() == 21
        and table.locations()["2026-11"] == initial_locations["2026-11"]
    )
    assert to_sorted_tuples(job.read().filter("copies > 1"), "source", "copies") == [
        ("later", 3)
    ]


def test_late_row_does_not_rewrite_bursts_for_other_offices(spark, tmp_path, feed):
    job = ReportBursts(spark, str(tmp_path / "job"))
    feed.land(
        *(
            report(valid=f"2026100110{minute}0", wfo=wfo)
            for minute in range(3)
            for wfo in ("QAA", "Q/B")
        )
    )
    job.catch_up(feed.stream)
    initial_locations = job.bursts.locations()
    feed.land(report(valid="202610010950"), report(valid="202610011000", wfo="Q/B"))
    with stopped_before_commit("seen"):
        job.catch_up(feed.stream)
    job.catch_up(feed.stream)
    assert to_sorted_tuples(job.read(), "wfo", "reports") == [("Q/B", 3), ("QAA", 4)]
    assert (
        sum(
            paths == initial_locations[office]
            for office, paths in job.bursts.locations().items()
        )
        == 1
    )


def test_raw_log_appends_nothing_without_new_files(spark, tmp_path, confirmed):
    job = RawConfirmedLog(spark, str(tmp_path / "job"), DEFAULTS)
    confirmed.land(
        detail(event_id="1"), detail(event_id="1"), detail(event_type="Hail")
    )
    for _ in range(2):
        job.catch_up(confirmed.stream)
        assert to_sorted_tuples(job.read(), "event_id", "state") == [
            ("1", "AL"),
            ("1", "AL"),
        ]


def test_fact_table_matches_reference_sql_after_each_batch(
    spark, tmp_path, confirmed, feed
):
    listing = [
        {"file_name": file_name(2020)},
        {"file_name": file_name(2020, "20210101")},
    ]
    static_dfs = read_inputs(
        spark,
        write_inputs(tmp_path / "known", bulk_files=listing),
        "bulk_files",
        "intensity_ratings",
    )
    job = CurrentEvents(spark, str(tmp_path / "job"), *static_dfs, DEFAULTS)
    step_ids = count()

    def run_and_verify():
        job.catch_up(confirmed.stream, feed.stream)
        inputs = {
            "storm_details": confirmed.rows,
            "storm_reports": feed.rows,
            "bulk_files": listing,
        }
        assert_matches_sql(
            job.read(),
            write_inputs(tmp_path / f"step{next(step_ids)}", **inputs),
            build_statement("event_fact"),
        )
        return [
            source
            for (source,) in to_sorted_tuples(job.read(), "source_attribution")
            if source
        ]

    feed.land(
        report(valid="202605010000", source="may"),
        report(valid="202607010000", source="july"),
    )
    assert run_and_verify() == []
    superseded = detail(
        begin_date_time="01-DEC-26 10:00:00", file_name=file_name(2020, "20210101")
    )
    confirmed.land(detail(begin_date_time="01-APR-26 10:00:00"), superseded)
    stop_after_storing(job, confirmed.stream, feed.stream)
    assert run_and_verify() == ["july", "may"]
    confirmed.land(detail(begin_date_time="01-JUN-26 10:00:00"))
    feed.land(
        report(valid="202607010000", source="resent"),
        report(valid="202607010000", source="old", arrival_seq=0),
    )
    with stopped_before_commit("events"):
        job.catch_up(confirmed.stream, feed.stream)
    assert run_and_verify() == ["resent"]

    revised_listing = make_input_df(
        spark, "bulk_files", [{"file_name": file_name(2020, "20270202")}]
    )
    with pytest.raises(Refusal, match="other yearly files"):
        CurrentEvents(spark, job.path, revised_listing, job.ratings, DEFAULTS)


def test_fact_table_rewrites_only_partitions_affected_by_new_rows_or_cutoff(
    spark, tmp_path, confirmed, feed
):
    static_dfs = read_inputs(
        spark,
        write_inputs(tmp_path, storm_details=[detail()]),
        "bulk_files",
        "intensity_ratings",
    )
    job = CurrentEvents(spark, str(tmp_path / "job"), *static_dfs, DEFAULTS)
    confirmed.land(detail())
    feed.land(
        *(
            report(valid=f"2026100{day}{time}")
            for day in range(1, 5)
            for time in ("0100", "2300")
        )
    )
    job.catch_up(confirmed.stream, feed.stream)
    initial_locations = [table.locations() for table in (job.table, job.waiting)]

    confirmed.land(detail(begin_date_time="02-OCT-26 06:00:00"))
    feed.land(report(valid="202610041200"))
    job.catch_up(confirmed.stream, feed.stream)
    assert (
        job.read().filter("record_status = 'preliminary'").count()
        == job.waiting.read().count()
        == 6
    )
    for table, initial_paths in zip(
        (job.table, job.waiting), initial_locations, strict=True
    ):
        assert [
            day
            for day, paths in table.locations().items()
            if paths == initial_paths[day]
        ] == ["2026-10-03"]


def test_batch_size_is_limited_by_bytes(spark, tmp_path, feed):
    for _ in range(3):
        feed.land(report())
    job = CurrentReports(spark, str(tmp_path / "job"))
    job.catch_up(read_landing(spark, str(feed.folder), "storm_reports", batch_bytes=1))
    assert job.reports.table.notes()["batch"] == 2 and to_sorted_tuples(
        job.read(), "copies"
    ) == [(3,)]


def test_batch_scan_prunes_nested_columns(spark, tmp_path, capsys, confirmed, feed):
    static_dfs = read_inputs(
        spark,
        write_inputs(tmp_path, storm_details=[detail()]),
        "bulk_files",
        "intensity_ratings",
    )
    job = CurrentEvents(spark, str(tmp_path / "job"), *static_dfs, DEFAULTS)
    confirmed.land(detail())
    with patch.object(
        job,
        "store",
        lambda batch_df, _: batch_df.select("event.state").explain("formatted"),
    ):
        job.catch_up(confirmed.stream, feed.stream)
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<event:struct<state:string>>" in plan
        and "InMemoryTableScan" not in plan
    )
    assert not list((tmp_path / "job").rglob("*.parquet"))


def test_backfill_rerun_ingests_new_rows_and_rejects_changed_history(spark, tmp_path):
    def run_backfill(name, rows):
        data_dir = write_inputs(tmp_path / name, storm_reports=rows)
        return to_sorted_tuples(
            stream_upsert_reports(spark, data_dir, str(tmp_path / "job")),
            "remark",
            "copies",
        )

    rows = [report(remark=remark) for remark in "abb"]
    assert run_backfill("first", rows[:1]) == [("a", 1)]
    assert (
        run_backfill("grown", rows)
        == run_backfill("same", rows)
        == [("a", 1), ("b", 2)]
    )
    with pytest.raises(Refusal, match="has changed"):
        run_backfill("changed", rows[1:])


def test_interrupted_backfill_resumes(spark, tmp_path, odd_dir):
    with stopped_before_commit("reports", after=1):
        stream_upsert_reports(spark, odd_dir, str(tmp_path))
    resumed_df = stream_upsert_reports(spark, odd_dir, str(tmp_path))
    assert_matches_sql(resumed_df, odd_dir, build_statement("stream_upsert_reports"))
