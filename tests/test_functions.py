"""Check column expressions against hand-computed values, with and without ANSI mode."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from stormledger.functions import geo, times
from stormledger.functions.feed_times import zone_offset
from stormledger.functions.numbers import parse_double, parse_dollars, parse_integer
from stormledger.functions.text import WHITESPACE_CHARS, sql_text, strip
from stormledger.ingest.confirmed import with_local_time
from stormledger.ingest.reports import with_report_time
from stormledger.schemas import DOUBLE, INT, STRING, TIMESTAMP, struct
from stormledger.sources.literals import literal_table
from stormledger.warehouse.intensity import normalize_rating
from tests.builders import at, detail, make_input_df, report


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(configure, request):
    configure({"spark.sql.ansi.enabled": request.param})


def assert_expression_results(spark, expression, cases, input_type=STRING):
    input_df = literal_table(
        spark, enumerate(cases), struct(n=INT, x=input_type)
    ).repartition(2)
    results = dict(input_df.select("n", expression).collect())
    assert {input_value: results[i] for i, input_value in enumerate(cases)} == cases


def test_strip_removes_only_unicode_whitespace(spark):
    cases = {f"{space}a b{space}": "a b" for space in WHITESPACE_CHARS} | {
        f"a{space}": "a" for space in WHITESPACE_CHARS
    }
    unchanged = {text: text for text in ("", "~", "~a", "é", "​a", "à", None)}
    assert_expression_results(
        spark, strip("x"), cases | unchanged | {WHITESPACE_CHARS: ""}
    )


def test_sql_text_escapes_special_characters(spark):
    texts = ["it's", "back\\slash\\", "line\nbreak", "%_", "${spark.master}", "'; --"]
    assert list(spark.range(1).selectExpr(*map(sql_text, texts)).first()) == texts


def test_parse_double_accepts_only_finite_decimals(spark):
    valid = {"1.5": 1.5, " -.5\xa0": -0.5, "5.": 5.0, "+1E2": 100.0}
    invalid = dict.fromkeys(
        [
            None,
            "",
            ".",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x1p3",
            "1_0",
            "1,200",
            "1 2",
            "٣",
        ]
    )
    assert_expression_results(spark, parse_double("x"), valid | invalid)


def test_parse_integer_rounds_half_away_from_zero(spark):
    cases = {
        "12.5": 13,
        "-12.5": -13,
        "0.49": 0,
        "400.0": 400,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
    }
    assert_expression_results(
        spark, parse_integer("x"), cases | {"-3e9": None, "1e999": None, "x": None}
    )


def test_parse_dollars_applies_magnitude_suffixes(spark):
    valid = {
        "1.5K": 1500.0,
        "1,250k": 1.25e6,
        "2.5 K": 2500.0,
        " 2M\t": 2e6,
        "1.50B": 1.5e9,
        "0": 0.0,
        "-1K": -1e3,
    }
    invalid = dict.fromkeys(
        [None, "", "UNK", "K", "5H", "5KK", "$900", "NaN", "1e308B"]
    )
    assert_expression_results(spark, parse_dollars("x"), valid | invalid)


def test_time_zone_labels_map_to_utc_offsets(spark):
    named = {"CST": "-06:00", " edt\n": "-04:00", "AKST": "-09:00", "HST": "-10:00"}
    with_offset = {
        "EST-5": "-05:00",
        "CST-7": "-07:00",
        "gst+10 ": "+10:00",
        "X+99": "+99:00",
    }
    unknown = dict.fromkeys([None, "", "GMT", "GST10", "-5", "EST-123"], "-06:00")
    assert_expression_results(spark, zone_offset("x"), named | with_offset | unknown)


def test_normalize_rating(spark):
    unknown = dict.fromkeys([None, "", "EFU", "F6", "EF2\t", "EF2\n"], "Unknown")
    assert_expression_results(
        spark, normalize_rating("x"), {"ef2": "EF2", " F0 ": "F0"} | unknown
    )


def test_local_time_parsing_preserves_wall_clock_time_and_infers_century(spark):
    valid = {
        "05-Apr-68 14:30:00": "1968-04-05T14:30:00",
        "5-APR-69 4:3:2 gmt": "1969-04-05T04:03:02",
        "31-DEC-27 23:59:59": "2027-12-31T23:59:59",
        "01-JAN-28 00:00:00": "1928-01-01T00:00:00",
        "29-FEB-00\xa0 12:00:00": "2000-02-29T12:00:00",
        " 3/14/2021 02:30:00\n": "2021-03-14T02:30:00",
        "04/05/2068 14:30:00": "1968-04-05T14:30:00",
    }
    invalid = [
        None,
        "",
        "29-FEB-01 12:00:00",
        "01-JAN-20 24:00:00",
        "01-JAN-20 10:00:60",
        "01-JAN-20 10:00",
    ]
    invalid += [
        "01-XXX-20 10:00:00",
        "01/01/0000 10:00:00",
        "2020-01-01 10:00:00",
        "01/01/2020 10:00:00 UTC",
    ]
    invalid += ["02/29/2100 10:00:00", "02/29/2400 10:00:00"]
    details_df = make_input_df(
        spark,
        "storm_details",
        [detail(begin_date_time=text) for text in (*valid, *invalid)],
    )
    actual = dict(
        with_local_time(details_df, 2027)
        .select("begin_date_time", "occurred_at")
        .collect()
    )
    assert actual == {
        text: f"{local_time}-06:00" for text, local_time in valid.items()
    } | dict.fromkeys(invalid)


def test_report_times_are_converted_to_utc(spark):
    valid = {
        "202604021535": "2026-04-02 15:35",
        "2026/4/2 5:35": "2026-04-02 05:35",
        "2026-4-2 5:3:1": "2026-04-02 05:03:01",
        "20260402": "2026-04-02 00:00",
        "2026-04-02T15": "2026-04-02 15:00",
        "\t2026-03-08T02:30:00Z\xa0": "2026-03-08 02:30",
        "2026-04-02T23:30-0530": "2026-04-03 05:00",
        "2026-04-02T00:10-00:30": "2026-04-02 00:40",
        "20260402 153501.1234569+05": "2026-04-02 10:35:01.123456",
    }
    invalid = [
        None,
        "",
        "2026",
        "2026-04",
        "12:30",
        "2026-W14-4",
        "2026-02-30",
        "202604022400",
        "2026-0402",
    ]
    invalid += [
        "2026-04-02T15:35+24:00",
        "2026-04-02T15:35.5",
        "2026-04-02T15:3501",
        "2026-04-02Z",
        "2026-4-2 5:35",
    ]
    reports_df = make_input_df(
        spark, "storm_reports", [report(valid=text) for text in (*valid, *invalid)]
    )
    actual = dict(with_report_time(reports_df).select("valid", "valid_at").collect())
    assert actual == {
        text: at(utc_time) for text, utc_time in valid.items()
    } | dict.fromkeys(invalid)


def test_time_arithmetic_ignores_session_time_zone_dst_gap(spark):
    in_dst_gap = at("2021-03-14 02:30:00.250")
    pre_epoch = at("1969-12-31 23:59:59.500")
    time_col = col("x")
    iso_cases = {
        in_dst_gap: "2021-03-14T02:30:00.250000Z",
        at("2020-01-01"): "2020-01-01T00:00:00Z",
        None: None,
    }
    assert_expression_results(
        spark, times.format_iso_timestamp(time_col, lit("Z")), iso_cases, TIMESTAMP
    )
    assert_expression_results(
        spark,
        times.to_utc(time_col, lit("-06:30")),
        {in_dst_gap: at("2021-03-14 09:00:00.250")},
        TIMESTAMP,
    )
    assert_expression_results(
        spark,
        times.hour_start(time_col),
        {in_dst_gap: at("2021-03-14 02:00")},
        TIMESTAMP,
    )
    assert_expression_results(
        spark,
        times.epoch_micros(time_col),
        {in_dst_gap: 1_615_689_000_250_000, pre_epoch: -500_000},
        TIMESTAMP,
    )
    assert_expression_results(
        spark,
        times.time_bucket(times.epoch_micros(time_col), timedelta(seconds=2)),
        {pre_epoch: -2_000_000},
        TIMESTAMP,
    )


def test_distances_and_bearings(spark):
    quarter_circle = math.pi / 2 * geo.EARTH_RADIUS_MILES
    cases = {
        (0, 0, 90, 0): (quarter_circle, 0),
        (0, 135, 0, -135): (quarter_circle, 90),
        (0, 0, 0, -90): (quarter_circle, 270),
    }
    input_df = literal_table(
        spark, cases, struct(**dict.fromkeys([*geo.BEGIN_POINT, *geo.END], DOUBLE))
    )
    actual = input_df.select(
        geo.haversine_miles(geo.BEGIN_POINT, geo.END),
        geo.bearing_degrees(geo.BEGIN_POINT, geo.END),
    ).collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(expected, abs=1e-6) for expected in cases.values()
    ]
