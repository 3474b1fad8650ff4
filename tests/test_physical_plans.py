"""Test physical plan properties that determine performance at scale but don't show up in results on small data."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from stormledger.jobs import discover_jobs
from stormledger.quality.checks import find_duplicate_keys

JOBS = discover_jobs()
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def capture_plan(job_or_df, mode="formatted"):
        (
            JOBS[job_or_df](spark, tiny_dir)
            if isinstance(job_or_df, str)
            else job_or_df
        ).explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plans_stored_by(spark, tiny_dir, plan_of):
    def capture_write_plans(job):
        with patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy:
            JOBS[job](spark, tiny_dir)
        return [plan_of(call.args[0]._df) for call in write_spy.call_args_list]

    return capture_write_plans


def steps(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def count_column_shuffles(plan, column):
    return len(
        re.findall(rf"^\(\d+\) Exchange\nInput .*\b{column}#", plan, re.MULTILINE)
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("stage_confirmed", 0),
        ("check_event_domains", 0),
        ("read_published_events", 0),
        ("dedupe_reports", 1),
        ("stage_preliminary", 1),
        ("revision_changes", 1),
        ("monthly_seasonality", 2),
        ("impact_rollup", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs_or_joins(
    plan_of, job, shuffles
):
    plan = plan_of(job)
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (1, shuffles)
    assert not re.search("Python|Pandas|Arrow|Join", plan)


def test_file_name_and_event_type_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of("stage_confirmed"))
    assert (
        "In(file_name" in pushed_filters
        and "EqualTo(event_type,Tornado)" in pushed_filters
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            "confirmed_cutoff",
            {"file_name", "event_type", "state", "begin_date_time", "cz_timezone"},
        ),
        (
            "annual_counts",
            {"occurred_at", "rating_value", "is_alabama", "record_status"},
        ),
    ],
)
def test_scan_prunes_unused_columns(plan_of, job, columns):
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan_of(job))
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "job", ["audit_published_output", "check_index_reconciles", "source_header_drift"]
)
def test_file_contents_are_read_once(plan_of, job):
    assert len(re.findall("ReadSchema: .*file_(text|bytes)", plan_of(job))) == 1


def test_release_writes_shards_from_input_with_one_shuffle(spark, tiny_dir, plan_of):
    with patch.object(
        DataFrameWriter, "text", autospec=True, side_effect=DataFrameWriter.text
    ) as write_spy:
        JOBS["publish_year_shards"](spark, tiny_dir)
    lines_df = write_spy.call_args.args[0]._df
    assert steps(plan_of(lines_df), "Exchange") == 1
    assert {"stored_events.parquet" in path for path in lines_df.inputFiles()} == {True}


@pytest.mark.usefixtures("many_tasks")
def test_revision_history_shuffles_events_once_after_map_side_deduplication(
    plans_stored_by,
):
    (plan,) = plans_stored_by("event_revision_history")
    assert count_column_shuffles(plan, "event_id") == 1
    assert (
        plan.index("partial_max_by")
        < re.search(r"hashpartitioning\(file_year#\d+, event_id#", plan).start()
    )


def test_each_merge_shuffles_and_sorts_once(plans_stored_by):
    plans = plans_stored_by("merge_revised_years")
    assert {(steps(plan, "Exchange"), steps(plan, "Sort")) for plan in plans} == {
        (1, 1)
    }


def test_frequent_places_reuses_exchange_for_total(spark, tiny_dir, plan_of):
    places_df = JOBS["frequent_places"](spark, tiny_dir)
    places_df.collect()
    assert "ReusedExchange" in plan_of(places_df)


def test_rank_limit_applies_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_impact_events"))


def test_report_time_filter_does_not_reparse_timestamp(plan_of):
    assert plan_of("stage_preliminary").count("regexp_replace") == plan_of(
        "parse_report_times"
    ).count("regexp_replace")


@pytest.mark.parametrize(
    "job", ["stage_confirmed", "stage_preliminary", "dedupe_reports"]
)
def test_generated_methods_stay_below_jit_size_limit(plan_of, configure, job):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = map(
        int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(job, "codegen"))
    )
    assert max(method_sizes) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.usefixtures("many_tasks")
def test_duplicate_key_check_uses_skew_join_for_hot_key(spark, plan_of, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).select(
        "id", expr("IF(id % 20 = 0, id, 1) AS key")
    )
    duplicates_df = find_duplicate_keys(skewed_df, "key")
    assert duplicates_df.collect() == [(1, 95_000, 95_000)]
    assert "skew=true" in plan_of(duplicates_df)
