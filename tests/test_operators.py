"""Test the generic operators against brute-force references, using skewed data spread across many tasks."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lit

from stormledger.functions.geo import EARTH_RADIUS_MILES
from stormledger.operators.asof import asof_join_previous
from stormledger.operators.components import connected_components
from stormledger.operators.handoffs import handoff_edges
from stormledger.operators.nearest import (
    _assign_tasks,
    _TargetScan,
    join_nearest_in_time,
)
from stormledger.operators.ordering import (
    with_global_row_number,
    partition_by_range,
    running_aggregate,
)
from stormledger.operators.percentiles import binned_percentiles, exact_percentiles
from stormledger.operators.proximity import cluster_by_proximity
from stormledger.operators.runs import (
    summarize_slots,
    aggregate_global_runs,
    aggregate_runs,
)
from stormledger.schemas import DOUBLE, INT, STRING, TIMESTAMP, struct
from stormledger.sources.literals import literal_table
from tests.builders import at
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

START = at("1969-12-31 22:00")
MINUTE = timedelta(minutes=1)
PLACES = {"plains": (35.0, -97.0), "date line": (0.0, 179.95), "pole": (89.9, 0.0)}


@pytest.fixture
def dice():
    return random.Random(11)


def random_skewed_key(rng):
    return "hot" if rng.random() < 0.6 else rng.choice("abcxyz")


def find_connected_components(edges):
    """Return the connected components as a set of frozensets of nodes."""
    components = {}
    for a, b in edges:
        if components.setdefault(a, {a}) is not components.setdefault(b, {b}):
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {frozenset(members) for members in components.values()}


def haversine_miles(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, point[-2:]) for point in (a, b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_MILES * math.asin(math.sqrt(haversine))


def random_point_near(rng, center, degrees):
    lon_scale = min(1 / math.cos(math.radians(center[0])), 180 / degrees)
    latitude, longitude = (
        value + rng.uniform(-degrees, degrees) * scale
        for value, scale in zip(center, (1, lon_scale), strict=True)
    )
    return min(latitude, 90.0), (longitude + 180) % 360 - 180


def make_points_df(spark, points, id_col):
    return literal_table(
        spark,
        points,
        struct(**{id_col: STRING}, time=TIMESTAMP, latitude=DOUBLE, longitude=DOUBLE),
    )


def test_range_partitioning_spreads_identical_keys(spark):
    same_key_df = spark.range(0, 8000, 1, 32).select(lit("same").alias("key"))
    sizes = [
        row["count"]
        for row in partition_by_range(same_key_df, ["key"], "slice")
        .groupBy("slice")
        .count()
        .collect()
    ]
    assert max(sizes) < 2000


def test_row_numbers_follow_sort_order_across_partitions(spark, dice):
    values = [dice.choice([5, 5, None, dice.randrange(100)]) for _ in range(500)]
    numbered_df = with_global_row_number(
        literal_table(spark, zip(values), struct(x=INT)),
        [desc_nulls_last("x")],
        "position",
    )
    sorted_values = sorted(values, key=lambda value: (value is None, -(value or 0)))
    assert_same_rows(
        numbered_df.select("position", "x").collect(), enumerate(sorted_values, start=1)
    )


def test_tied_row_numbers_are_stable_after_executor_loss(spark):
    df = spark.range(0, 3000, 1, 4).distinct().selectExpr("id", "id % 2 AS tie")
    numbered_df = with_global_row_number(df, ["tie"], "position")
    before = numbered_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(numbered_df.collect(), before)


def test_running_sums_accumulate_across_partitions(spark, dice):
    rows = [
        (random_skewed_key(dice), step, dice.randrange(-5, 10)) for step in range(600)
    ]
    totals, expected = Counter(), []
    for key, step, value in rows:
        totals[key] += value
        expected.append((key, step, totals[key]))
    df = literal_table(
        spark, dice.sample(rows, len(rows)), struct(key=STRING, step=INT, value=INT)
    )
    assert_same_rows(
        running_aggregate(df, ["key"], ["step"], "value", F.sum).collect(), expected
    )


def test_percentiles_match_numpy(spark, dice):
    rows = [
        (random_skewed_key(dice), dice.choice([None, 1.0, dice.random() * 9]))
        for _ in range(900)
    ] + [("one", 4.0)]
    df = literal_table(spark, rows, struct(key=STRING, x=DOUBLE))
    values = defaultdict(list)
    for key, value in rows:
        values[key] += [] if value is None else [value]
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    expected = [
        (key, *np.quantile(group, list(quantiles.values())).tolist())
        for key, group in values.items()
    ]
    assert_same_rows(
        exact_percentiles(df, ["key"], "x", **quantiles).collect(), expected
    )
    for key, median in binned_percentiles(df, ["key"], "x", 0.1, median=0.5).collect():
        assert median == pytest.approx(
            np.quantile(values[key], 0.5, method="inverted_cdf"), abs=0.0501
        )


def test_asof_join_matches_strictly_earlier_record_and_breaks_ties_by_smallest_label(
    spark, dice
):
    def generate_rows(count):
        times = [None, *(START + MINUTE * step for step in range(0, 300, 5))]
        return [
            (
                dice.choice([None, *[random_skewed_key(dice)] * 9]),
                dice.choice(times),
                dice.choice("Zaé"),
            )
            for _ in range(count)
        ]

    def find_previous(key, time):
        earlier = [
            record
            for record in right_rows
            if key and time and record[0] == key and record[1] and record[1] < time
        ]
        return (
            min(earlier, key=lambda record: (time - record[1], record[2]))[1:]
            if earlier
            else (None, None)
        )

    left_rows = generate_rows(500)
    right_rows = generate_rows(60)
    schema = struct(key=STRING, time=TIMESTAMP, label=STRING)
    joined_df = asof_join_previous(
        literal_table(spark, left_rows, schema),
        literal_table(spark, right_rows, schema),
        ["key"],
        "time",
        "label",
    )
    expected = [(*row, *find_previous(*row[:2])) for row in left_rows]
    assert_same_rows(
        joined_df.select(*schema.names, "previous.time", "previous.label").collect(),
        expected,
    )


@pytest.mark.parametrize("slots_per_era", [1, 5, 1000])
def test_run_gap_threshold_is_inclusive(spark, dice, slots_per_era):
    gap = 30 * MINUTE
    rows = [
        (
            random_skewed_key(dice),
            dice.choice("pq"),
            START + 10 * MINUTE * dice.randrange(400),
        )
        for _ in range(400)
    ]
    runs = []
    for key, time in sorted((key, time) for key, _, time in rows):
        if runs and runs[-1][0] == key and time - runs[-1][2] <= gap:
            runs[-1][2:] = time, runs[-1][3] + 1
        else:
            runs.append([key, time, time, 1])
    df = literal_table(spark, rows, struct(key=STRING, detail=STRING, time=TIMESTAMP))
    slots_df = summarize_slots(
        df, ["key", "detail"], "time", gap, F.count("*").alias("rows")
    )
    assert_same_rows(
        aggregate_runs(slots_df, ["key"], gap, F.sum("rows")).collect(), runs
    )
    global_runs_df = aggregate_global_runs(
        slots_df.filter("key = 'hot'"), gap, F.sum("rows"), slots_per_era=slots_per_era
    )
    assert_same_rows(
        global_runs_df.collect(), [run[1:] for run in runs if run[0] == "hot"]
    )


def test_connected_components_of_chain_star_and_random_graphs(spark, dice):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)] + [
        ("hub", f"spoke{n}") for n in range(300)
    ]
    edges += [
        (f"n{a}", f"n{b}") for a, b in (dice.sample(range(300), 2) for _ in range(140))
    ]
    edges_df = literal_table(
        spark, [*edges, *edges[:20], ("self", "self")], struct(a=STRING, b=STRING)
    )
    labels = connected_components(edges_df).collect()
    assert find_connected_components(labels) == find_connected_components(edges)
    assert len(labels) == sum(map(len, find_connected_components(edges)))
    assert len({label for _, label in labels}) == len(find_connected_components(edges))


@pytest.mark.parametrize("steps", [12, 150, 1500])
def test_handoff_edges_match_all_pairs_connectivity(spark, dice, steps):
    gap, places = 60 * MINUTE, [0, 0, 0, *range(12)]
    rows = [
        (
            n,
            START + 15 * MINUTE * dice.randrange(steps),
            dice.choice(places),
            dice.choice(places),
        )
        for n in range(400)
    ]
    df = literal_table(
        spark, rows, struct(node=INT, time=TIMESTAMP, begin=INT, end=INT)
    )
    ends_df, starts_df = (
        df.selectExpr("node", "time", f"{side} AS place") for side in ("end", "begin")
    )
    edges = handoff_edges(ends_df, starts_df, ["place"], gap).collect()
    reference_edges = [
        (a[0], b[0])
        for a, b in product(rows, rows)
        if a[3] == b[2] and a[1] < b[1] <= a[1] + gap
    ]
    assert reference_edges and find_connected_components(
        edges
    ) == find_connected_components(reference_edges)
    assert len(edges) <= 4 * len(rows)


def assert_clusters_match_all_pairs(spark, observations):
    gap = 10 * MINUTE
    points = [(f"p{n}", *observation) for n, observation in enumerate(observations)]
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if abs(a[1] - b[1]) <= gap and haversine_miles(a, b) <= 3
    ]
    clusters = find_connected_components([*edges, *zip(points, points, strict=True)])
    expected = [
        (p[0], min(cluster)[0], len(cluster), min(q[1] for q in cluster))
        for cluster in clusters
        for p in cluster
    ]
    assert_same_rows(
        cluster_by_proximity(make_points_df(spark, points, "id"), gap, 3).collect(),
        expected,
    )
    return len(clusters)


@pytest.mark.parametrize("place", PLACES)
def test_clusters_scattered_points(spark, dice, place):
    points = [
        (
            START + 5 * MINUTE * dice.randrange(60),
            *random_point_near(dice, PLACES[place], 0.15),
        )
        for _ in range(400)
    ]
    assert 1 < assert_clusters_match_all_pairs(spark, points + points[:1] * 200) < 400


def test_clusters_dense_groups_near_distance_threshold(spark, dice):
    points = []
    for pair in range(12):
        for center in ((35.0, -97.0), (35.0 + 0.0438 + 0.0003 * pair, -97.0)):
            times = (
                START + MINUTE * (100 * pair + dice.randrange(15)) for _ in range(40)
            )
            points += [
                (time, *random_point_near(dice, center, 0.001)) for time in times
            ]
    assert 12 < assert_clusters_match_all_pairs(spark, points) < 24


@pytest.mark.parametrize(
    ("place", "rows_per_task"), [*product(PLACES, [10_000]), ("plains", 40)]
)
def test_joins_nearest_target_in_time_within_radius(spark, dice, place, rows_per_task):
    gap, center = 30 * MINUTE, PLACES[place]

    def make_points(count, degrees, steps):
        return [
            (
                START + 10 * MINUTE * dice.randrange(steps),
                *random_point_near(dice, center, degrees),
            )
            for _ in range(count)
        ]

    dense_targets = [
        (dice.choice(["same", f"crowd{n}"]), *point)
        for n, point in enumerate(make_points(700, 0.02, 2))
    ]
    targets = (
        [(dice.choice("Zaé"), *point) for point in make_points(80, 0.5, 30)]
        + dense_targets
        + dense_targets[:50]
    )
    probes = [
        (f"p{n}", *point)
        for n, point in enumerate(
            make_points(200, 0.5, 30)
            + make_points(150, 0.25, 4)
            + make_points(1, 0.1, 1) * 100
        )
    ]

    def find_nearest(probe):
        candidates = [
            (abs(probe[1] - target[1]), target[0], haversine_miles(probe, target))
            for target in targets
        ]
        best = min(
            (
                candidate
                for candidate in candidates
                if candidate[0] <= gap and candidate[2] <= 10
            ),
            default=None,
        )
        return (
            (best[1], best[0].total_seconds(), best[2]) if best else (None, None, None)
        )

    input_dfs = make_points_df(spark, probes, "probe"), make_points_df(
        spark, targets, "target_id"
    )
    joined_df = join_nearest_in_time(*input_dfs, gap, 10, rows_per_task).select(
        "probe", "target_id", "seconds_apart", "miles_apart"
    )
    assert_same_rows(
        joined_df.collect(), [(probe[0], *find_nearest(probe)) for probe in probes]
    )


def test_dense_tiles_are_balanced_across_search_tasks(spark):
    tile_expr = "CASE WHEN id < 2000 THEN -1 WHEN id < 20000 THEN id div 200 ELSE id div 70 END AS tile"
    point_exprs = ("id AS micros", "0D AS latitude", "0D AS longitude")
    points_df = spark.range(30_000).selectExpr(
        tile_expr, "id % 2 = 0 AS is_probe", "'t' AS target_id", *point_exprs
    )
    assigned_df = _assign_tasks(points_df, 100)
    assert assigned_df.select("micros").distinct().count() == 30_000
    assert (
        max(row["count"] for row in assigned_df.groupBy("task").count().collect())
        <= 250
    )


def test_target_scan_memory_is_bounded_with_many_probes_and_long_strides():
    num_probes, num_misses = 200_000, 30
    probes = np.zeros((num_probes, 3))
    targets = np.zeros((num_misses + 2, 3))
    probes[::2, 0], targets[:num_misses, 0], targets[-1, 0] = 10, 5, 10
    limits = (np.full(num_probes, value) for value in (0, len(targets), -1, 1.0))
    scan = _TargetScan(probes, targets, np.arange(len(targets)), *limits)
    tracemalloc.start()
    scan.finish()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert scan.best.tolist() == [num_misses + 1, num_misses] * (num_probes // 2)
    assert peak_bytes < 100 * num_probes
