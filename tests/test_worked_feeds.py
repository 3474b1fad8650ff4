"""Tests for storm detail and storm report feed jobs, using small inputs and hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta

from stormledger.settings import Settings
from tests.builders import at, detail, file_name, report


def test_report_ids_are_stable_and_ignore_surrounding_whitespace_and_source(run_job):
    reports = [
        report(arrival_seq=1),
        report(arrival_seq=2, city="\t2 N Millbeck\xa0", source="Radar"),
    ]
    reports += [report(arrival_seq=3, remark=None), report(arrival_seq=4, remark=" ")]
    # The SHA-1 of "202610011530|QAA|TORNADO|2 N Millbeck|Ashgrove|AL|32.50|-86.50|" with and without the remark.
    assert run_job("report_identity", storm_reports=reports) == [
        (1, "iem_lsr_f393eefcf3a72924"),
        (2, "iem_lsr_f393eefcf3a72924"),
        (3, "iem_lsr_e32a35a1faccbb39"),
        (4, "iem_lsr_e32a35a1faccbb39"),
    ]


def test_source_row_accounting_assigns_first_matching_outcome(run_job):
    old_file = file_name(2020, "20210101")
    new_file = file_name(2020)
    details = [
        detail(),
        detail(),
        detail(file_name=old_file, event_type="Hail"),
        detail(event_type=None, state="OHIO"),
    ]
    details += [
        detail(state="OHIO", event_id=""),
        detail(state="al"),
        detail(event_id="", begin_date_time=None),
    ]
    assert run_job(
        "source_row_accounting",
        storm_details=[*details, detail(begin_date_time="31-FEB-20 10:00:00")],
    ) == [
        (old_file, "unused_file", 1),
        (new_file, "loaded", 2),
        (new_file, "loaded_undated", 1),
        (new_file, "loaded_without_id", 1),
        (new_file, "other_state", 1),
        (new_file, "other_type", 1),
        (new_file, "state_spelling", 1),
    ]


def test_incremental_windows_are_half_open_except_last_includes_current_time(run_job):
    times = [
        "202612010000",
        "2026-12-01 00:00:01",
        "202701010000",
        "2027-01-01 00:00:01",
        *["202701050000"] * 2,
    ]
    reports = [report(valid=time) for time in (*times, "202701050001")]
    details = [detail(begin_date_time="30-NOV-26 18:00:00")]
    cutoff = at("2026-12-01")
    assert run_job(
        "incremental_report_window", storm_details=details, storm_reports=reports
    ) == [
        (1, cutoff, at("2026-12-01 00:00:01"), at("2027-01-01 00:00:01"), 2, 2),
        (2, cutoff, at("2027-01-01 00:00:01"), at("2027-01-05"), 2, 3),
    ]


def test_explicit_report_window_begins_one_second_after_configured_start(run_job):
    times = [
        "2026-03-01 00:00:00",
        "2026-03-01 00:00:01",
        "2026-04-01 00:00:00",
        "2026-04-01 00:00:01",
    ]
    settings = Settings(report_start=at("2026-03-01"), report_end=at("2026-04-01"))
    loaded = run_job(
        "ingest_preliminary",
        "valid_at",
        settings=settings,
        storm_reports=[report(valid=t) for t in times],
    )
    assert loaded == [("2026-03-01T00:00:01+00:00",), ("2026-04-01T00:00:00+00:00",)]


def test_flags_utc_offsets_more_than_one_hour_from_county_mode(run_job):
    zones = ["CST-6", "CST", "CST-6", "CDT", "PST-8"]
    details = [
        detail(event_id=str(i), cz_timezone=zone) for i, zone in enumerate(zones)
    ]
    details += [
        detail(event_id=zone, cz_name="OXLEY", cz_timezone=zone)
        for zone in ("EST", "MST")
    ]
    details += [
        detail(cz_name=None, cz_timezone="HST-10"),
        detail(begin_date_time=None, cz_timezone="HST-10"),
    ]
    assert run_job("check_unusual_offsets", storm_details=details) == [
        ("4", "AL", "ASHGROVE", "-08:00", "-06:00", 0.6, -120),
        ("MST", "AL", "OXLEY", "-07:00", "-05:00", 0.5, -120),
    ]


def test_backfill_uses_only_data_received_before_each_run_date(run_job):
    details = [
        detail(
            file_name=file_name(2026, "20261001"), begin_date_time="31-AUG-26 18:00:00"
        ),
        detail(
            file_name=file_name(2026, "20261215"), begin_date_time="14-OCT-26 18:00:00"
        ),
        detail(file_name=file_name(2026, "20261215"), begin_date_time=None),
    ]
    reports = [
        report(),
        report(),
        report(valid="202610200000", fetched_at=at("2026-11-01")),
        report(valid="202609010000"),
    ]
    runs = sorted(
        run_job("coverage_backfill", storm_details=details, storm_reports=reports)
    )
    assert len(runs) == 24 and runs[-4:] == [
        (date(2026, 10, 1), None, 0, 0),
        (date(2026, 11, 1), at("2026-09-01"), 1, 1),
        (date(2026, 12, 1), at("2026-09-01"), 1, 2),
        (date(2027, 1, 1), at("2026-10-15"), 2, 1),
    ]


def test_global_cutoff_excludes_reports_from_lagging_states(run_job):
    details = [
        detail(begin_date_time="31-AUG-26 18:00:00"),
        detail(state="IA", begin_date_time="31-MAY-26 18:00:00"),
    ]
    times_by_state = {
        "AL": ["202609010000", "202609010001"],
        "IA": ["202606010000", "202606010001", "202609010000"],
    }
    reports = [
        report(state=state, valid=time)
        for state, times in times_by_state.items()
        for time in times
    ]
    reports.append(report(state="TX", valid="202001010000"))
    assert run_job(
        "cutoff_blind_spots", storm_details=details, storm_reports=reports
    ) == [
        ("AL", at("2026-09-01"), at("2026-09-01"), 1, 1, 0),
        ("IA", at("2026-06-01"), at("2026-09-01"), 0, 1, 2),
        ("TX", None, at("2026-09-01"), 0, 0, 1),
    ]


def test_resending_an_old_remark_does_not_make_it_current(run_job):
    fetch_times = [at(f"2026-10-0{day}") for day in (2, 3, 4)]
    reports = [
        report(fetched_at=fetch_times[0]),
        report(remark="", fetched_at=fetch_times[1]),
        report(fetched_at=fetch_times[2]),
    ]
    versions = run_job(
        "report_corrections", storm_reports=[*reports, report(city="Oxley")]
    )
    assert sorted(versions, key=lambda row: row[2]) == [
        ("iem_lsr_f393eefcf3a72924", "iem_lsr_e32a35a1faccbb39", 1, 2, fetch_times[0]),
        ("iem_lsr_e32a35a1faccbb39", "iem_lsr_e32a35a1faccbb39", 2, 2, fetch_times[1]),
    ]


def test_verification_matches_within_thirty_minutes_and_skips_reports_after_cutoff(
    run_job,
):
    details = [
        detail(begin_date_time="01-OCT-26 09:30:00"),
        detail(begin_date_time="01-DEC-26 09:30:00"),
    ]
    reports = [
        report(),
        report(valid="202610011600", source=" PUBLIC"),
        report(valid="202610011601"),
        report(lat="33.50"),
    ]
    reports += [
        report(valid="202611010000", wfo="", source=None),
        report(valid="202612020000"),
        report(lat="x"),
    ]
    assert run_job(
        "report_verification", storm_details=details, storm_reports=reports
    ) == [
        ("QAA", "PUBLIC", 4, 2, 1, 0.5, 0.0),
        ("UNKNOWN", "UNKNOWN", 1, 0, 0, 0.0, None),
    ]


def test_report_matches_event_from_previous_day(run_job):
    details = [detail(event_id="eve", begin_date_time="30-SEP-26 17:50:00")]
    details.append(detail(begin_date_time="01-DEC-26 09:30:00"))
    tables = {"storm_details": details, "storm_reports": [report(valid="202610010010")]}
    assert run_job(
        "match_reports_to_events", "event_id", "seconds_apart", **tables
    ) == [("eve", 1200.0)]


def test_long_chain_and_dense_group_of_reports_each_form_one_cluster(run_job):
    times = (at("2026-10-01") + timedelta(minutes=10 * step) for step in range(300))
    chained_reports = [
        report(valid=f"{time:%Y%m%d%H%M}", lat=f"{10 + step / 25:.2f}")
        for step, time in enumerate(times)
    ]
    dense_reports = [
        report(lat=f"40.0{step % 9}", lon=f"-86.0{step % 7}", remark=str(step))
        for step in range(200)
    ]
    sizes = run_job(
        "report_clusters",
        "cluster_size",
        storm_reports=[*chained_reports, *dense_reports, report()],
    )
    assert Counter(sizes) == {(300,): 300, (200,): 200, (1,): 1}


def test_frequent_places_normalize_names_and_exclude_rare_and_unnamed_places(run_job):
    towns = (
        ["Millbeck"] * 1000
        + [" MILLBECK "] * 496
        + ["Oxley"] * 3
        + ["Thornby", "", None]
    )
    assert run_job(
        "frequent_places", storm_details=[detail(begin_location=town) for town in towns]
    ) == [
        ("ALABAMA", "ASHGROVE", "MILLBECK", 1496, 1500),
        ("ALABAMA", "ASHGROVE", "OXLEY", 3, 1500),
    ]
