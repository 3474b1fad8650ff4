"""End-to-end tests for the daily rebuild and the incremental refresh."""

import json

import pytest

from stormledger.errors import MissingSourceYearsError
from stormledger.plans.daily import daily_refresh
from stormledger.plans.incremental import IncrementalFact, incremental_refresh
from stormledger.publishing.site import Site
from stormledger.settings import DEFAULTS, Settings
from stormledger.sources.inputs import Feeds
from stormledger.statements import build_statement
from stormledger.warehouse.store import Warehouse
from tests.builders import (
    RATINGS,
    detail,
    file_name,
    make_file_listing,
    report,
    write_inputs,
)
from tests.comparing import assert_matches_sql, to_sorted_tuples
from tests.stopping import stopped_before_commit

DETAILS = [
    detail(
        file_name=file_name(1974),
        begin_date_time="03-APR-74 20:50:00",
        tor_f_scale="F5",
    ),
    detail(
        file_name=file_name(1974),
        begin_date_time="08-JUN-74 15:00:00",
        state="OKLAHOMA",
    ),
    detail(file_name=file_name(2026, "20260915"), begin_date_time="31-AUG-26 21:00:00"),
]
REPORTS = [
    report(valid="202608151200"),
    report(valid="202610011530"),
    report(valid="202701020100"),
]
EXPECTED_YEAR_COUNTS = [(1974, 1, 0, 1), (2026, 1, 1, 0), (2027, 0, 1, 0)]


@pytest.fixture
def sound_dir(tmp_path):
    return write_inputs(
        tmp_path / "sound", storm_details=DETAILS, storm_reports=REPORTS
    )


def test_valid_feeds_are_published_and_invalid_feeds_only_rebuild_tables(
    spark, sound_dir, tmp_path
):
    output = str(tmp_path / "out")
    site = Site(spark, str(tmp_path / "out" / "site"))
    assert daily_refresh(spark, sound_dir, output).collect() == [
        (*counts, True) for counts in EXPECTED_YEAR_COUNTS
    ]
    release = site.folder.history.latest()
    index = json.loads(site.live().read_text("index.json"))
    assert [tuple(entry.values()) for entry in index["eventYearIndex"]] == [
        (2027, 1),
        (2026, 2),
        (1974, 2),
    ]

    duplicates_dir = write_inputs(
        tmp_path / "repeated", storm_details=[*DETAILS, DETAILS[0] | {"row_id": 0}]
    )
    assert daily_refresh(spark, duplicates_dir, output).collect() == [
        (1974, 2, 0, 2, False),
        (2026, 1, 0, 0, False),
    ]
    assert daily_refresh(
        spark, sound_dir, output, Settings(shard_budget=900)
    ).collect() == [(*counts, False) for counts in EXPECTED_YEAR_COUNTS]
    assert (
        site.folder.history.latest(),
        json.loads(site.live().read_text("index.json")),
    ) == (release, index)


def test_daily_refresh_recovers_from_interruption_at_each_step(spark, sound_dir):
    warehouse = Warehouse(spark)
    for folder, allowed_commits in (
        ("raw_confirmed", 1),
        ("raw_preliminary", 0),
        ("fct_events", 0),
        ("agg_county", 0),
        ("site/_history", 0),
    ):
        with stopped_before_commit(folder, allowed_commits):
            daily_refresh(spark, sound_dir, warehouse.path)
    assert daily_refresh(spark, sound_dir, warehouse.path).collect() == [
        (*counts, True) for counts in EXPECTED_YEAR_COUNTS
    ]
    assert warehouse.raw_confirmed.read().count() == len(DETAILS)


def test_strict_mode_rejects_missing_source_years_before_writing(
    spark, sound_dir, tmp_path
):
    with pytest.raises(MissingSourceYearsError, match="2025"):
        daily_refresh(spark, sound_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_refreshed_tables_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    warehouse = Warehouse(spark)
    result_df = daily_refresh(spark, data_dir, warehouse.path)
    assert_matches_sql(
        warehouse.raw_confirmed.read(), data_dir, build_statement("ingest_confirmed")
    )
    assert_matches_sql(
        warehouse.raw_preliminary.read(),
        data_dir,
        build_statement("ingest_preliminary"),
    )
    assert_matches_sql(
        warehouse.fct_events.read(), data_dir, build_statement("event_fact")
    )
    annual_counts_sql = f"""
        SELECT year(occurred_at)::INT AS year,
            count(*) FILTER (record_status = 'confirmed') AS confirmed_tornadoes,
            count(*) FILTER (record_status = 'preliminary') AS preliminary_tornado_reports,
            count(*) FILTER (rating_value >= 2) AS significant_tornadoes,
            false AS published
        FROM ({build_statement("event_fact")}) WHERE is_alabama GROUP BY 1
    """
    assert_matches_sql(result_df, data_dir, annual_counts_sql)


def test_only_changed_years_are_reloaded_and_cutoff_advances_or_rolls_back(
    spark, sound_dir, tmp_path
):
    fact = IncrementalFact(spark, str(tmp_path / "fact"))
    assert fact.refresh(Feeds.read(spark, sound_dir), DEFAULTS) == [1974, 2026]
    original_1974_files = fact.table.read([1974]).inputFiles()

    revised = [
        *DETAILS,
        detail(
            file_name=file_name(2026, "20261215"), begin_date_time="30-NOV-26 10:00:00"
        ),
    ]
    empty_revision_listing = make_file_listing(revised, file_name(2026, "20261231"))
    for scenario, listing, expected_report_count in (
        ("later", make_file_listing(revised), 1),
        ("emptied", empty_revision_listing, 3),
        ("gone", empty_revision_listing[:1], 3),
    ):
        data_dir = write_inputs(
            tmp_path / scenario,
            storm_details=revised,
            storm_reports=REPORTS,
            bulk_files=listing,
        )
        with stopped_before_commit("fact"):
            fact.refresh(Feeds.read(spark, data_dir), DEFAULTS)
        assert fact.refresh(Feeds.read(spark, data_dir), DEFAULTS) == [2026]
        assert (
            fact.table.read().filter("record_status = 'preliminary'").count()
            == expected_report_count
        )
        assert_matches_sql(fact.table.read(), data_dir, build_statement("event_fact"))
    assert fact.table.read([1974]).inputFiles() == original_1974_files


def test_rating_definition_change_reloads_every_year(spark, sound_dir, tmp_path):
    fact = IncrementalFact(spark, str(tmp_path / "fact"))
    fact.refresh(Feeds.read(spark, sound_dir), DEFAULTS)
    ratings = [rating | {"wind_estimate_note": "Reworded."} for rating in RATINGS]
    data_dir = write_inputs(
        tmp_path / "reworded", storm_details=DETAILS, intensity_ratings=ratings
    )
    assert fact.refresh(Feeds.read(spark, data_dir), DEFAULTS) == [1974, 2026]
    assert_matches_sql(fact.table.read(), data_dir, build_statement("event_fact"))


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    incremental_refresh(spark, odd_dir, str(tmp_path))
    rerun_df = incremental_refresh(spark, odd_dir, str(tmp_path))
    assert set(
        to_sorted_tuples(
            rerun_df.selectExpr(
                "rows_after - rows_before", "keys_added", "keys_removed"
            )
        )
    ) == {(0, 0, 0)}
    assert_matches_sql(
        IncrementalFact(spark, str(tmp_path)).table.read(),
        odd_dir,
        build_statement("event_fact"),
    )
