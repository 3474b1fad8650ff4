"""Every job with a SQL equivalent must match that query's results on sample, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stormledger.jobs import discover_jobs
from stormledger.statements import build_statement, statement_names
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in statement_names()]
MAX_CONCURRENT_JOBS = 4


@pytest.fixture(
    scope="class", params=["sample_dir", "gappy_dir", "odd_dir", "empty_dir"]
)
def comparisons(spark, request):
    """Run the selected comparisons for one dataset concurrently on the shared Spark session, which saves minutes."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    job_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)

    def compare_to_sql(name):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, build_statement(name))

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {name: pool.submit(compare_to_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


class TestStatedJobs:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_sql_return_same_schema_for_edge_case_and_empty_input(
    spark, odd_dir, empty_dir, name
):
    edge_case_schema, empty_schema = (
        JOBS[name](spark, data_dir).toArrow().schema
        for data_dir in (odd_dir, empty_dir)
    )
    assert (edge_case_schema.names, edge_case_schema.types) == (
        empty_schema.names,
        empty_schema.types,
    )


@pytest.mark.parametrize(
    "wrong", ["SELECT 2 AS n", "SELECT 1::BIGINT AS n", "SELECT unnest([1, 1]) AS n"]
)
def test_sql_comparison_detects_value_type_and_row_count_mismatches(
    spark, empty_dir, wrong
):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS n"), empty_dir, wrong)
