"""The cutoff between confirmed and preliminary data, and catalog registration of warehouse tables."""

from unittest.mock import patch

import pytest

from stormledger.errors import MissingSourceYearsError, Refusal
from stormledger.ingest.queries import (
    ingest_confirmed,
    ingest_preliminary,
    missing_source_years,
)
from stormledger.plans.daily import daily_refresh
from stormledger.settings import DEFAULTS, Settings
from stormledger.sources.inputs import read_input
from stormledger.warehouse import queries
from stormledger.warehouse.catalog import Catalog
from stormledger.warehouse.store import Warehouse
from tests.builders import RATINGS, at, detail, event, file_name, report, write_inputs
from tests.comparing import to_sorted_tuples

# The Georgia event is later in local time but earlier in UTC, so the Texas event sets the cutoff at 18:00 UTC.
CONFIRMED = [
    detail(begin_date_time="01-SEP-26 12:30:00", cz_timezone="EST-5", state="GA"),
    detail(begin_date_time="01-SEP-26 11:00:00", cz_timezone="MST-7", state="TX"),
]


def make_reports_at(*timestamps):
    return [report(valid=ts, remark=ts) for ts in timestamps]


def test_fact_table_includes_reports_from_one_second_after_cutoff_through_current_time(
    spark, tmp_path
):
    in_range = ["2026-09-01T18:00:01", "2027-01-05T00:00:00"]
    out_of_range = [
        "2026-09-01T17:59:59",
        "2026-09-01T18:00:00",
        "2026-09-01T18:00:00.5",
        "2027-01-05T00:00:01",
    ]
    data_dir = write_inputs(
        tmp_path,
        storm_details=CONFIRMED,
        storm_reports=make_reports_at(*in_range, *out_of_range),
    )
    reports = queries.event_fact(spark, data_dir).filter(
        "record_status = 'preliminary'"
    )
    assert to_sorted_tuples(reports, "narrative", "injuries", "rating_code") == [
        (ts, None, None) for ts in in_range
    ]


def test_reports_are_ingested_but_excluded_from_fact_table_without_confirmed_timestamp(
    spark, tmp_path
):
    reports = make_reports_at("202612312359", "202701010000")
    data_dir = write_inputs(
        tmp_path,
        storm_details=[detail(begin_date_time="unknown")],
        storm_reports=reports,
    )
    assert to_sorted_tuples(ingest_preliminary(spark, data_dir), "valid_at") == [
        ("2027-01-01T00:00:00+00:00",)
    ]
    assert to_sorted_tuples(
        queries.event_fact(spark, data_dir), "record_status", "occurred_at"
    ) == [("confirmed", None)]


def test_report_start_overrides_cutoff_and_each_load_overwrites_table(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        storm_details=CONFIRMED,
        storm_reports=make_reports_at("202608010000", "202610010000"),
    )
    warehouse = Warehouse(spark)
    reports = read_input(spark, data_dir, "storm_reports")
    ingest_confirmed(spark, data_dir, warehouse.path)
    for start, expected_count in (
        (at("2026-01-01"), 2),
        (None, 1),
        (DEFAULTS.clock, 0),
    ):
        warehouse.load_reports(reports, Settings(report_start=start))
        assert warehouse.raw_preliminary.read().count() == expected_count


def test_fact_table_read_prunes_partitions_by_local_year(spark, tmp_path):
    details = [
        detail(begin_date_time="31-DEC-19 23:30:00"),
        detail(begin_date_time="01-JAN-20 00:30:00"),
    ]
    warehouse = Warehouse(spark)
    queries.event_fact(
        spark, write_inputs(tmp_path, storm_details=details), warehouse.path
    )
    year_df = warehouse.fct_events.read([2019])
    assert (
        to_sorted_tuples(year_df, "occurred_at_utc") == [(at("2020-01-01 05:30"),)]
        and len(year_df.inputFiles()) == 1
    )


def test_missing_source_file_is_allowed_only_for_current_year(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        bulk_files=[{"file_name": file_name(year)} for year in (2023, 2025, 2026)],
    )
    statuses = missing_source_years(
        spark, data_dir, Settings(first_year=2025), strict=True
    )
    assert to_sorted_tuples(statuses, "file_year", "status") == [
        (2025, "found"),
        (2026, "found"),
        (2027, "skipped"),
    ]
    with pytest.raises(MissingSourceYearsError, match="2022, 2024$"):
        missing_source_years(spark, data_dir, Settings(first_year=2022), strict=True)


def test_county_impact_breaks_rating_ties_by_code_and_excludes_preliminary_injuries(
    spark, tmp_path
):
    events = [
        event(code="EF3", injuries=2),
        event(code="F3"),
        event(code="Unknown", county="OXLEY"),
    ]
    events.append(
        event(code="EF5", county="Oxley", record_status="preliminary", injuries=9)
    )
    assert queries.county_impact(
        spark, write_inputs(tmp_path, stored_events=events)
    ).collect() == [
        ("AL", "ASHGROVE", 2, 0, 2, 2, "F3"),
        ("AL", "OXLEY", 1, 0, 0, 0, None),
        ("AL", "Oxley", 0, 1, 0, None, None),
    ]


def test_marts_are_registered_in_catalog_and_replaced_on_rebuild(spark, tmp_path):
    for name, details in (
        ("first", [detail(), detail()]),
        ("second", [detail(), detail(begin_date_time=None)]),
    ):
        data_dir = write_inputs(tmp_path / name, storm_details=details)
        queries.materialize_marts(
            spark, data_dir, str(tmp_path / "warehouse"), database="rebuilt"
        )
    assert to_sorted_tuples(
        spark.sql("SELECT year, count(*) FROM rebuilt.fct_events GROUP BY year")
    ) == [(2020, 1), (None, 1)]
    assert spark.sql("SELECT confirmed_tornadoes FROM rebuilt.agg_county").first() == (
        2,
    )
    assert spark.sql("SELECT * FROM stg_confirmed").count() == 2
    assert all(
        column.description for column in spark.catalog.listColumns("rebuilt.fct_events")
    )


def test_refresh_updates_catalog_and_registered_locations_are_never_superseded(
    spark, tmp_path
):
    warehouse = Warehouse(spark)
    initial_dir = write_inputs(
        tmp_path / "first", storm_details=[detail()], intensity_ratings=RATINGS[1:]
    )
    queries.materialize_marts(spark, initial_dir, warehouse.path, database="followed")
    details = [
        detail(begin_date_time="03-JUN-74 20:50:00", cz_name="OXLEY"),
        *CONFIRMED,
    ]
    updated_dir = write_inputs(
        tmp_path / "second", storm_details=details, storm_reports=[report()]
    )
    daily_refresh(spark, updated_dir, warehouse.path)

    expected = {
        f"followed.{name}": to_sorted_tuples(table.read())
        for name, table in warehouse.mart_tables().items()
    }
    expected |= {
        name: to_sorted_tuples(df) for name, df in warehouse.staging_views().items()
    }
    for name, rows in expected.items():
        assert (
            rows
            and [row[: len(rows[0])] for row in to_sorted_tuples(spark.table(name))]
            == rows
        )
    single_year_plan = (
        spark.sql("EXPLAIN SELECT county FROM followed.fct_events WHERE year = 1974")
        .first()
        .plan
    )
    assert "PartitionFilters: [isnotnull(year" in single_year_plan

    (registered_path,) = warehouse.agg_county.locations()["*"]
    with patch.object(Catalog, "follow"):
        daily_refresh(spark, initial_dir, warehouse.path)
    superseded = warehouse.agg_county.superseded_folders()
    assert len(superseded) == 1 and registered_path not in superseded


def test_warehouse_does_not_overwrite_catalog_tables_reassigned_to_another_warehouse(
    spark, tmp_path, empty_dir
):
    old_warehouse = Warehouse(spark)
    data_dir = write_inputs(tmp_path, storm_details=[detail()])
    queries.materialize_marts(spark, empty_dir, old_warehouse.path, database="handed")
    queries.materialize_marts(spark, data_dir, database="handed")
    queries.event_fact(spark, empty_dir, old_warehouse.path)
    assert spark.table("handed.fct_events").count() == 1


def test_existing_managed_table_is_never_dropped(spark, tmp_path, empty_dir):
    spark.sql(f"CREATE DATABASE taken LOCATION '{tmp_path}'")
    spark.range(3).write.saveAsTable("taken.dim_intensities")
    with pytest.raises(Refusal, match="not an external table"):
        queries.materialize_marts(spark, empty_dir, database="taken")
    assert spark.table("taken.dim_intensities").count() == 3
