"""Check that sketch-based estimates stay within their error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from stormledger.analytics.impact import QUANTILES, SIZE_MEASURES
from stormledger.analytics.queries import (
    approx_distinct_places,
    approx_impact_quantiles,
)
from tests.builders import event, write_inputs
from tests.comparing import query_duckdb, read_input_rows

EXACT_DISTINCT_COUNTS_SQL = """
    SELECT state, year(occurred_at) // 10 * 10 AS decade, count(*) AS tornadoes,
        count(DISTINCT [state, upper(trim(county, ' ')), upper(trim(begin_location, ' '))])
            FILTER (trim(county, ' ') != '' AND trim(begin_location, ' ') != '') AS distinct_places,
        count(DISTINCT occurred_at::DATE) AS distinct_days
    FROM stored_events
    WHERE record_status = 'confirmed' AND state IS NOT NULL AND occurred_at IS NOT NULL
    GROUP BY CUBE (state, decade)
"""


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with enough distinct values in one state to exceed the sketches' capacity."""
    rng = random.Random(3)
    days = [
        f"{rng.randrange(1950, 2020)}-{rng.randrange(1, 13):02d}-{rng.randrange(1, 29):02d}"
        for _ in range(60_000)
    ]
    events = [
        event(
            day,
            begin_location=str(rng.randrange(40_000)),
            path_length_miles=rng.expovariate(),
        )
        for day in days
    ]
    return write_inputs(tmp_path_factory.mktemp("crowded"), stored_events=events)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in read_input_rows(data_dir, "stored_events"):
        for measure in SIZE_MEASURES:
            if (
                row["record_status"] == "confirmed"
                and row["state"] is not None
                and 0 < (row[measure] or 0) < math.inf
            ):
                groups[row["state"], measure].append(row[measure])
    estimates = approx_impact_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.value_count for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for row in estimates:
        values = sorted(groups[row[:2]])
        for column, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(values, row[column]) + 1,
                bisect_right(values, row[column]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        (row["state"], row["decade"]): row
        for row in query_duckdb(data_dir, EXACT_DISTINCT_COUNTS_SQL).to_pylist()
    }
    estimates = approx_distinct_places(spark, data_dir).collect()
    assert {row[:2]: row.tornadoes for row in estimates} == {
        key: row["tornadoes"] for key, row in exact.items()
    }
    for row in estimates:
        for column in ("distinct_places", "distinct_days"):
            assert row[column] == pytest.approx(exact[row[:2]][column], rel=0.05, abs=2)
