"""Tests for event table jobs, using small inputs and hand-computed expected results."""

import math
from datetime import date, timedelta

from stormledger.quality.event_rules import find_invalid_months
from tests.builders import RATINGS, at, event, rating

PRELIMINARY_FIELDS = {"record_status": "preliminary"}
KANSAS = {
    "state": "KS",
    "is_alabama": False,
    "is_dixie_cohort": False,
    "is_tornado_cohort": True,
}


def make_event_at(latitude, longitude, **overrides):
    return event(begin_latitude=latitude, begin_longitude=longitude, **overrides)


def test_seasonality_counts_alabama_in_both_cohorts_and_keeps_undated_rows(run_job):
    events = [
        event("2019-12-31 23:30", "EF2"),
        event("2020-12-01", "EF5", **PRELIMINARY_FIELDS),
        event(occurred_at=None, **KANSAS),
    ]
    events += [
        event("2020-01-01", record_status=None, **KANSAS),
        event(is_alabama=None, is_dixie_cohort=False),
    ]
    assert run_job("monthly_seasonality", stored_events=events) == [
        ("alabama", 12, "Dec", 1, 1, 1),
        ("dixie", 12, "Dec", 1, 1, 1),
        ("tornado", 1, "Jan", 0, 0, 0),
        ("tornado", None, None, 1, 0, 0),
    ]


def test_unique_grain_check_is_null_safe_and_case_sensitive(run_job):
    null_county_event = event(county=None)
    events = [
        event(),
        event(),
        event(event_key=None),
        event(county="Ashgrove"),
        null_county_event,
        null_county_event,
    ]
    assert run_job("check_unique_grain", stored_events=events) == [
        ("AL", "ASHGROVE", at("2020-04-12 20:30"), 32.5, -86.5, 3, 2),
        ("AL", None, at("2020-04-12 20:30"), 32.5, -86.5, 2, 1),
    ]


def test_derived_column_check_reports_each_mismatch_and_skips_unknown_values(run_job):
    def make_keyed_event(number, **overrides):
        return event(
            **{"event_id": str(number), "event_key": f"ncei_storm_events:{number}"}
            | overrides
        )

    events = [
        make_keyed_event(1, event_key=None),
        make_keyed_event(2, occurred_at_utc_offset="-05:00"),
        make_keyed_event(3, state="al", rating_value=2),
    ]
    events += [
        make_keyed_event(4, occurred_at_utc_offset="CST", state=None, event_id=None),
        make_keyed_event(5, rating_value=9, **PRELIMINARY_FIELDS),
    ]
    assert run_job(
        "check_derived_columns",
        stored_events=[*events, make_keyed_event(6, code="Unknown")],
    ) == [
        ("ncei_storm_events:2", "utc"),
        ("ncei_storm_events:3", "flags"),
        ("ncei_storm_events:3", "rating"),
        (None, "key"),
    ]


def test_quality_checks_pass_valid_ratings_and_return_one_row_per_violation(run_job):
    valid_events = [
        event(),
        event(code="Unknown"),
        event(rating_value=9, **PRELIMINARY_FIELDS),
        event(occurred_at=None),
    ]
    for check in (
        "check_intensity_definitions",
        "check_dimension_complete",
        "check_month_domain",
    ):
        assert run_job(check, stored_events=valid_events) == []

    ratings = [
        *RATINGS[2:-1],
        rating("Unknown") | {"rating_value": 0},
        rating("F1") | {"wind_estimate_low_mph": -1},
    ]
    events = [
        event(rating_value=6),
        event(rating_value=6),
        event(code="F0", wind_estimate_high_mph=59),
    ]
    tables = {"stored_events": events, "intensity_ratings": ratings}
    columns = ("rating_code", "rules", "row_count")
    assert run_job("check_dimension_complete", **tables) == [("F0", 1)]
    assert run_job("check_intensity_definitions", "table_name", *columns, **tables) == [
        ("intensity_ratings", "F1", "negative_wind", 1),
        ("intensity_ratings", "Unknown", "unrated_with_value", 1),
        ("stored_events", "EF1", "value_off_scale", 2),
        ("stored_events", "F0", "reversed_winds", 1),
    ]


def test_month_check_rejects_zero_and_thirteen_and_allows_null(spark):
    monthly_df = spark.sql(
        "SELECT * FROM VALUES 0, 1, 12, 13, NULL AS mart(month_number)"
    )
    assert find_invalid_months(monthly_df).collect() == [(0,), (13,)]


def test_trends_fill_missing_years_and_require_ten_years_for_rolling_mean(run_job):
    events = [
        event("2000-05-01", "F2"),
        event("2000-12-31 23:30"),
        event("2009-05-01"),
        event("2010-05-01", **KANSAS),
    ]
    rows = run_job(
        "annual_trends",
        stored_events=[*events, event("2020-05-01", **PRELIMINARY_FIELDS)],
    )
    assert len(rows) == 33 and [rows[i] for i in (0, 1, 8, 9, 10, 32)] == [
        ("alabama", 2000, 2, 1, 0.5, None, None),
        ("alabama", 2001, 0, 0, None, -2, None),
        ("alabama", 2008, 0, 0, None, 0, None),
        ("alabama", 2009, 1, 0, 0.0, 1, 0.3),
        ("alabama", 2010, 0, 0, None, -1, 0.1),
        ("tornado", 2010, 1, 0, 0.0, 1, 0.1),
    ]


def test_ytd_pace_maps_leap_day_to_march_first_and_counts_preliminary_separately(
    run_job,
):
    days = [
        "1995-01-01",
        "1996-01-01",
        *["1996-02-29"] * 3,
        *["2025-02-28"] * 3,
        "2026-03-01",
    ]
    events = map(event, days)
    rows = sorted(
        run_job(
            "year_to_date_pace",
            stored_events=[*events, event("2026-02-28 23:30", **PRELIMINARY_FIELDS)],
        )
    )
    assert len(rows) == 3 * 365 and rows[57:60] == [
        ("alabama", date(2026, 2, 27), 0, 0, 1 / 30, 1),
        ("alabama", date(2026, 2, 28), 0, 1, 4 / 30, 3),
        ("alabama", date(2026, 3, 1), 1, 1, 7 / 30, 4),
    ]


def test_hourly_profile_uses_local_time_and_ignores_negative_fatalities(run_job):
    events = [
        event("2020-04-12 23:59", "EF3", fatalities=3),
        event("2021-01-01 23:00", fatalities=-2),
    ]
    events += [
        event("2021-01-01 23:30", fatalities=1),
        event("2020-04-13", fatalities=None),
        event(**PRELIMINARY_FIELDS),
    ]
    assert run_job(
        "hourly_profile", stored_events=[row | KANSAS for row in events]
    ) == [
        ("tornado", 0, 1, 0, 0, 0, 0.25),
        ("tornado", 23, 3, 1, 2, 4, 0.75),
    ]


def test_county_name_uses_most_frequent_spelling_and_breaks_ties_by_code_point(run_job):
    events = [
        make_event_at(32.0, -86.0, county="Oxley", local="1974-04-03"),
        make_event_at(33.0, -87.0, county="OXLEY", state=" al"),
    ]
    events += [
        make_event_at(95.0, -86.0, county="Oxley"),
        make_event_at(32.0, None, county="OXLEY"),
    ]
    events += [
        make_event_at(None, 1.0, county=" oxley"),
        make_event_at(None, None, occurred_at=None),
        event(county=" "),
    ]
    assert run_job("geography_dimension", stored_events=events) == [
        ("AL", "ASHGROVE", "ASHGROVE", 1, 1, None, None, None, None),
        ("AL", "OXLEY", "OXLEY", 3, 5, 1974, 2020, 32.5, -86.5),
    ]


def test_return_intervals_break_longest_gap_ties_by_earliest_start(run_job):
    events = [
        event(f"2020-01-{day}", "EF2")
        for day in ("01", "01 23:00", "03", "13", "23", "25")
    ]
    events += [
        event("2020-01-08"),
        event("2020-01-09", "EF2", **PRELIMINARY_FIELDS),
        event("2020-01-01", "F5", county="Oxley"),
    ]
    assert run_job("county_return_intervals", stored_events=events) == [
        (
            "AL",
            "ASHGROVE",
            5,
            date(2020, 1, 1),
            date(2020, 1, 25),
            6.0,
            10,
            date(2020, 1, 3),
        ),
        ("AL", "OXLEY", 1, date(2020, 1, 1), date(2020, 1, 1), None, None, None),
    ]


def test_density_tile_indices_round_toward_negative_infinity(run_job):
    events = [
        make_event_at(32.0, -0.1, code="EF3"),
        make_event_at(32.25, -0.25, code="EF5", **PRELIMINARY_FIELDS),
        make_event_at(90.1, 0.0),
    ]
    assert run_job("map_density_tiles", stored_events=events) == [
        (1000, 32, -1, 1, 1, 1, 3),
        (250, 128, -1, 1, 0, 1, 3),
        (250, 129, -1, 0, 1, 0, None),
        (4000, 8, -1, 1, 1, 1, 3),
    ]


def test_hotspots_connect_diagonal_cells_at_density_threshold(run_job):
    counts = {(0, 1): 3, (1, 0): 3, (9, 9): 3, (0, 0): 1, (2, 1): 1, (5, 5): 1}
    events = [
        make_event_at(row / 4, column / 4)
        for (row, column), count in counts.items()
        for _ in range(count)
    ]
    assert run_job(
        "hotspot_regions",
        stored_events=[*events, make_event_at(0.0, 0.0, **PRELIMINARY_FIELDS)],
    ) == [
        (0, 1, 3, 0, 1, 2, 6),
        (1, 0, 3, 0, 1, 2, 6),
        (9, 9, 3, 9, 9, 1, 3),
    ]


def test_long_diagonal_of_dense_cells_forms_one_region(run_job):
    events = [
        make_event_at(step / 4, step / 4) for step in range(300) for _ in range(4)
    ]
    events += [make_event_at(-step / 2, 100.0) for step in range(1, 181)] + [
        make_event_at(0.0, -step / 2) for step in range(2, 200)
    ]
    regions = run_job(
        "hotspot_regions",
        "region_row",
        "region_cells",
        "region_tornadoes",
        stored_events=events,
    )
    assert regions == [(0, 300, 1200)] * 300


def test_long_track_and_high_fan_out_hub_each_form_one_chain(run_job):
    def make_segment(key, minutes, begin, end):
        local_time = str(at("2020-04-12") + timedelta(minutes=minutes))
        return make_event_at(
            *begin,
            local=local_time,
            event_key=key,
            end_latitude=end[0],
            end_longitude=end[1],
            injuries=1,
        )

    track = [
        make_segment(
            f"track{step:03}", 60 * step, (1.0, step / 4), (1.0, (step + 1) / 4)
        )
        for step in range(400)
    ]
    branches = [
        make_segment(f"hub{step:03}", 1 + step % 60, (5.0, 5.0), (6.0, step / 4))
        for step in range(400)
    ]
    events = [*track, *branches, make_segment("hub", 0, (4.0, 4.0), (5.0, 5.0))]
    chains = run_job(
        "segment_chains", "chain_key", "segments", "injuries", stored_events=events
    )
    assert chains == [("hub", 401, 401), ("track000", 400, 400)]


def test_rollup_includes_all_subtotals_and_distinguishes_zero_from_null(run_job):
    events = [
        event("2019-12-31 23:30", injuries=4, property_damage_usd=0.0),
        event(injuries=-1, fatalities=None),
    ]
    totals_2010s = (1, 4, 0, 0.0, None, 1)
    totals_2020s = (1, -1, None, None, None, 0)
    grand_totals = (2, 3, 0, 0.0, None, 1)
    assert run_job(
        "impact_rollup",
        stored_events=[*events, event(state=None), event(**PRELIMINARY_FIELDS)],
    ) == [
        (state, decade, intensity, *totals)
        for state in ("AL", None)
        for decade, totals in (
            (2010, totals_2010s),
            (2020, totals_2020s),
            (None, grand_totals),
        )
        for intensity in ("Weak", None)
    ]


def test_top_impact_events_deduplicate_by_key_and_rank_nulls_last(run_job):
    events = [event(event_key=key) for key in "abcdefghiZ"] + [
        event(event_key="A", fatalities=None, injuries=99)
    ]
    events += [event(event_key="i", fatalities=1), event(event_key="h", injuries=1)]
    events += [event(event_key="g", property_damage_usd=0.0)]
    ranked = sorted(
        run_job("top_impact_events", "impact_rank", "event_key", stored_events=events)
    )
    assert ranked == list(enumerate("ihgZabcdef", start=1))


def test_event_search_uses_inclusive_bounds_and_sorts_latest_first(run_job):
    def make_search_event(key, local_time, **overrides):
        return event(
            local_time,
            **{"code": "EF2", "event_key": key, "narrative": "A ROOF was lost."}
            | overrides,
        )

    events = [
        make_search_event("b", "2000-01-01"),
        make_search_event("a", "2000-01-01", narrative=None, end_location="Fireproof"),
    ]
    events += [
        make_search_event("c", "2026-12-31 23:59"),
        make_search_event("d", "2010-01-01", occurred_at_utc=None),
    ]
    events += [
        make_search_event("early", "1999-12-31 23:59"),
        make_search_event("weak", "2010-01-01", code="EF1"),
    ]
    events += [
        make_search_event("west", "2010-01-01", **KANSAS),
        make_search_event("mute", "2010-01-01", narrative="r.of"),
    ]
    assert run_job(
        "explorer_event_search", "position", "event_key", stored_events=events
    ) == list(enumerate("cabd", 1))


def test_hazard_counts_tornado_once_when_both_endpoints_are_near_grid_point(run_job):
    events = [
        make_event_at(
            0.0,
            0.0,
            local="2011-04-27",
            code="EF2",
            end_latitude=0.0,
            end_longitude=0.25,
        )
    ]
    events += [
        make_event_at(
            None, None, local="2011-04-27 09:00", end_latitude=0.0, end_longitude=0.0
        )
    ]
    events += [
        make_event_at(0.0, 0.0, local="2011-05-01"),
        make_event_at(None, None, local="2020-01-01"),
        make_event_at(0.0, 0.0, **PRELIMINARY_FIELDS),
    ]
    totals_by_point = {
        row[:2]: row[2:] for row in run_job("tornado_day_hazard", stored_events=events)
    }
    # A quarter degree is 17.3 miles, so a grid point's search radius extends only to its eight neighbours.
    expected_by_column = {
        **dict.fromkeys((-1, 0, 1), (3, 2, 1, 0.1)),
        2: (1, 1, 1, 0.1),
    }
    assert totals_by_point == {
        (row, column): totals
        for row in (-1, 0, 1)
        for column, totals in expected_by_column.items()
    }


def test_hazard_grid_wraps_across_antimeridian_and_around_pole(run_job):
    grid_points = run_job(
        "tornado_day_hazard",
        "lat_step",
        "lon_step",
        stored_events=[make_event_at(0.0, 180.0), make_event_at(90.0, 5.0)],
    )
    assert {column for row, column in grid_points if row == 0} == {719, -720, -719}
    assert len(grid_points) == 9 + 2 * 1440


def test_column_profile_distinguishes_null_from_empty_and_normalizes_negative_zero(
    run_job,
):
    lengths = [0.0, -0.0, math.nan, math.nan, math.inf, -3.5, None]
    names = ["a", "A", " ", "", "a", None, None]
    events = [
        event(path_length_miles=miles, county=name)
        for miles, name in zip(lengths, names, strict=True)
    ]
    profile = {
        row[2]: row for row in run_job("event_column_profile", stored_events=events)
    }
    assert len(profile) == 36
    assert profile["path_length_miles"] == (
        "confirmed",
        2020,
        "path_length_miles",
        7,
        1,
        4,
        2,
        -3.5,
        0.0,
    )
    assert profile["county"] == ("confirmed", 2020, "county", 7, 2, 4, None, None, None)
    assert profile["end_latitude"][3:] == (7, 7, 0, 0, None, None)
