"""Test that data quality checks detect violations injected into each table and match reference SQL counts."""

from collections import Counter
from datetime import timedelta

import duckdb
import pytest

from stormledger import schemas
from stormledger.errors import CheckFailedError
from stormledger.publishing.site import validated_counts
from stormledger.quality import checks
from stormledger.quality.event_rules import CONFIRMED_ONLY_COLUMNS
from stormledger.quality.quarantine import Quarantine
from stormledger.quality.queries import quality_report, quarantine_events
from stormledger.quality.suite import WAREHOUSE_TESTS, QualityReport, run_tests
from stormledger.sources.inputs import read_input
from stormledger.sources.literals import literal_table
from stormledger.statements import build_statement
from stormledger.warehouse.store import Warehouse
from tests.builders import (
    CLOCK,
    RATINGS,
    detail,
    event,
    make_input_df,
    report,
    write_inputs,
)
from tests.comparing import assert_same_rows, to_sorted_tuples

ACCEPTED_VALUES = {
    "event_type": "'Tornado'",
    "report_type": "'TORNADO'",
    "region": "'alabama', 'dixie', 'tornado'",
    "scale_system": "'F', 'EF', 'Unknown'",
    "record_status": "'confirmed', 'preliminary'",
    "source_system": "'ncei_storm_events', 'iem_lsr'",
}


def build_violations_sql(table, test_name, column):
    if test_name in ("event_domains", "preliminary_cutoff", "preliminary_unset"):
        return build_statement(f"check_{test_name}")
    return {
        "not_null": f"FROM {table} WHERE {column} IS NULL",
        "unique": f"SELECT {column} FROM {table} GROUP BY 1 HAVING count({column}) > 1",
        "accepted_values": f"SELECT DISTINCT {column} FROM {table} WHERE {column} NOT IN ({ACCEPTED_VALUES.get(column)})",
        "non_negative": f"FROM {table} WHERE {column} < 0",
        "unique_grain": f"SELECT 1 FROM {table} GROUP BY state, county HAVING count(*) > 1",
        "month_domain": f"FROM {table} WHERE month_number < 1 OR month_number > 12",
        "is_missing": f"FROM ({build_statement('intensity_dimension')}) WHERE is_missing",
        "is_invalid": f"FROM ({build_statement('intensity_dimension')}) WHERE is_invalid",
        "annual_reconciles": f"""
            SELECT 1 FROM {table} AS mart
            FULL JOIN ({build_statement("annual_counts")}) AS recount ON mart.year = recount.year
            WHERE mart IS DISTINCT FROM recount
        """,
    }[test_name]


def test_suite_has_57_distinct_checks():
    counts_by_type = Counter(
        test.name if test.column != "*" else "table" for test in WAREHOUSE_TESTS
    )
    assert counts_by_type == {
        "not_null": 23,
        "unique": 8,
        "accepted_values": 6,
        "non_negative": 12,
        "table": 8,
    }
    assert len({test[:3] for test in WAREHOUSE_TESTS}) == 57


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_results_match_sql_counts_and_are_stored_with_summary(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    warehouse = Warehouse(spark)
    results = quality_report(spark, data_dir, warehouse.path).collect()
    relations = warehouse.relations() | {
        "intensity_ratings": read_input(spark, data_dir, "intensity_ratings")
    }
    with duckdb.connect() as connection:
        for name, df in (
            relations | {"stored_events": relations["fct_events"]}
        ).items():
            connection.register(name, df.toArrow())
        for *test, failures, status in results:
            expected = len(connection.sql(build_violations_sql(*test)).fetchall())
            assert (test, failures, status) == (
                test,
                expected,
                "fail" if expected else "pass",
            )

    stored_report = QualityReport(warehouse)
    num_passed = sum(result.status == "pass" for result in results)
    assert (
        stored_report.table.notes()["tests"],
        stored_report.table.notes()["passed"],
    ) == (57, num_passed)
    with pytest.raises(CheckFailedError, match="fct_events.unique.event_key"):
        stored_report.require_pass()


def test_every_check_detects_violations(spark):
    def make_invalid_df(schema, *rows):
        return literal_table(
            spark,
            ([row.get(name) for name in schema.names] for row in (*rows, *rows, {})),
            schema,
        )

    negative_counts = dict.fromkeys(
        [*schemas.COUNT_COLUMNS, "injuries", "fatalities"], -1
    )
    invalid_events = [
        event(record_status="preliminary"),
        event(record_status="?", source_system="?", **negative_counts),
    ]
    events_df = make_invalid_df(schemas.EVENTS, event(), *invalid_events)
    ratings_df = make_invalid_df(
        schemas.INTENSITIES,
        RATINGS[0] | {"scale_system": "?", "wind_estimate_low_mph": -1},
    )
    relations = {
        "raw_confirmed": make_invalid_df(
            schemas.RAW_CONFIRMED, {"event_id": "1", "event_type": "Hail"}
        ),
        "raw_preliminary": make_invalid_df(
            schemas.RAW_PRELIMINARY, {"report_id": "1", "report_type": "HAIL"}
        ),
        **dict.fromkeys(["stg_confirmed", "stg_preliminary", "fct_events"], events_df),
        **dict.fromkeys(["intensity_ratings", "dim_intensities"], ratings_df),
        "agg_annual": make_invalid_df(
            schemas.ANNUAL, {"year": 2020, **negative_counts}
        ),
        "agg_county": make_invalid_df(
            schemas.COUNTY, {"state": "AL", **negative_counts}
        ),
        "agg_monthly": make_invalid_df(
            schemas.MONTHLY, {"region": "?", "month_number": 13, **negative_counts}
        ),
    }
    failures = {result[:3]: result.failures for result in run_tests(relations)}
    assert [test for test, count in failures.items() if not count] == []
    assert failures["fct_events", "unique", "event_key"] == 3
    assert failures["fct_events", "accepted_values", "record_status"] == 1
    assert failures["fct_events", "non_negative", "injuries"] == 2
    assert failures["dim_intensities", "is_missing", "*"] == 12


def test_quality_report_applies_only_to_tested_table_versions(spark, tmp_path):
    warehouse = Warehouse(spark)
    with pytest.raises(CheckFailedError, match="have not been run"):
        QualityReport(warehouse).require_pass()
    quality_report(
        spark, write_inputs(tmp_path, storm_details=[detail()]), warehouse.path
    )
    QualityReport(warehouse).require_pass()
    warehouse.fct_events.append(make_input_df(spark, "stored_events", [event()]))
    with pytest.raises(CheckFailedError, match="have not been run"):
        QualityReport(warehouse).require_pass()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_quarantine_preserves_all_rows_and_valid_rows_pass_event_checks(
    spark, request, tmp_path, folder
):
    events_df = read_input(spark, request.getfixturevalue(folder), "stored_events")
    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.screen(events_df)
    valid_df = quarantine.sound()
    assert_same_rows(
        valid_df.union(quarantine.held().drop("reasons")).collect(), events_df.collect()
    )
    results = run_tests(
        {"fct_events": valid_df},
        [test for test in WAREHOUSE_TESTS if test.table == "fct_events"],
    )
    assert {result.status for result in results} == {"pass"} and validated_counts(
        valid_df, budget=None
    )


def test_quarantines_only_invalid_rows_and_excludes_them_from_cutoff(spark, tmp_path):
    def make_preliminary_event(local_time, key):
        null_fields = dict.fromkeys(CONFIRMED_ONLY_COLUMNS)
        return event(
            local_time,
            event_key=key,
            record_status="preliminary",
            source_system="iem_lsr",
            **null_fields,
        )

    rows = [
        event("2020-05-01"),
        event("2099-01-01", event_key="typo", injuries=-1, state="XX"),
    ]
    rows += [
        make_preliminary_event("2020-05-01", "displaced"),
        make_preliminary_event("2021-01-01", "kept"),
        *[event(event_key="twice")] * 2,
    ]
    assert to_sorted_tuples(
        quarantine_events(spark, write_inputs(tmp_path, stored_events=rows)),
        "event_key",
        "reasons",
    ) == [
        ("displaced", "before_cutoff"),
        ("twice", "repeated_key"),
        ("twice", "repeated_key"),
        ("typo", "negative_casualties,outside_domain"),
    ]


def test_freshness_thresholds_are_exclusive(spark):
    epsilon = timedelta(microseconds=1)
    ages = [
        -epsilon,
        timedelta(days=2),
        timedelta(days=2) + epsilon,
        timedelta(days=7),
        timedelta(days=7) + epsilon,
    ]
    freshness_df = checks.check_freshness(
        make_input_df(spark, "storm_reports", [report(fetched_at=CLOCK)]),
        [CLOCK + age for age in ages],
    )
    assert [
        status
        for _, status in sorted(to_sorted_tuples(freshness_df, "checked_at", "status"))
    ] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]
