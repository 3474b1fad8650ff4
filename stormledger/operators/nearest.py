"""Spatiotemporal join: match each probe to the target nearest in time within a maximum distance.

A range join would enumerate every nearby pair, which grows quadratically with the row count on a busy
day. Instead, Spark deduplicates points, replicates each target to the space-time tiles within its range,
and splits skewed tiles into chunks of bounded size. Within a chunk, each probe scans forward and
backward in time and stops at the first target within the distance limit.
"""

from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod, xxhash64

from stormledger.functions.geo import (
    EARTH_RADIUS_MILES,
    Point,
    to_cartesian,
    chord_miles,
)
from stormledger.functions.times import MICROSECOND, epoch_micros
from stormledger.sources.scratch import materialize

AXES = ["x", "y", "z"]
POINT_COLUMNS = ["micros", "latitude", "longitude"]
ROWS_PER_TASK = 200_000
TILE_SIZE_MULTIPLIER = 4
# Most probes stop within their first few targets. Strides grow when few probes remain, to amortize NumPy overhead.
STRIDES = (1, 4, 16)
MIN_COMPARISONS = 8192
# Each comparison needs about 100 bytes of temporary memory, so large sets of probes are processed in batches.
MAX_COMPARISONS = 65_536


def join_nearest_in_time(
    probes: DataFrame,
    targets: DataFrame,
    max_gap: timedelta,
    max_miles: float,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``target_id``, ``seconds_apart`` and ``miles_apart`` to each probe, or nulls if no target is in range.

    Both inputs need a ``time`` and a valid ``latitude`` and ``longitude``; targets also need a string
    ``target_id``. Time ties are broken by smallest ID, then by shortest distance. Reads ``probes`` twice.
    """
    gap_micros = max_gap // MICROSECOND
    max_chord = chord_miles(max_miles)
    timed_probes, timed_targets = (
        df.withColumn("micros", epoch_micros(col("time"))) for df in (probes, targets)
    )
    points = materialize(
        _assign_tiles(timed_probes, timed_targets, gap_micros, max_chord)
    )

    def match_group(table: pa.Table) -> pa.Table:
        probes = table.filter(table["is_probe"])
        targets = table.filter(pc.invert(table["is_probe"]))
        return pa.concat_tables(
            _match_in_direction(probes, targets, direction, gap_micros, max_chord)
            for direction in (1, -1)
        )

    match_schema = "micros bigint, latitude double, longitude double, apart bigint, target_id string, chord double"
    nearest_df = (
        _assign_tasks(points, rows_per_task)
        .withColumns(to_cartesian(Point()))
        .groupBy("task")
        .applyInArrow(match_group, match_schema)
        .groupBy(POINT_COLUMNS)
        .agg(expr("min(struct(apart, target_id, chord)) AS best"))
    )
    # Materialize so that Spark can split a skewed join key when many probes share the same point.
    return timed_probes.join(materialize(nearest_df), POINT_COLUMNS, "left").selectExpr(
        *probes.columns,
        "best.target_id",
        "best.apart / 1e6 AS seconds_apart",
        f"{2 * EARTH_RADIUS_MILES}D * asin(best.chord / {2 * EARTH_RADIUS_MILES}D) AS miles_apart",
    )


def _assign_tiles(
    probes: DataFrame, targets: DataFrame, gap_micros: int, max_chord: float
) -> DataFrame:
    """Return each tile's distinct probes (with a null ``target_id``) and the distinct targets within its range.

    Tiles are keyed by hash. Colliding tiles are searched together, which does not affect the result.
    """
    # The margin prevents floating-point error from dropping a target that is exactly at the limit.
    radius_by_axis = {
        "micros": 1.001 * gap_micros + 1000,
        **dict.fromkeys(AXES, 1.001 * max_chord),
    }

    def tile_index_sql(axis: str, offset: int) -> str:
        return f"floor(({axis} + {offset * radius_by_axis[axis]}D) / {TILE_SIZE_MULTIPLIER * radius_by_axis[axis]}D)"

    probes = probes.select(POINT_COLUMNS).withColumns(to_cartesian(Point()))
    targets = targets.select(*POINT_COLUMNS, "target_id").withColumns(
        to_cartesian(Point())
    )
    probes = probes.selectExpr(
        "*", *(f"{tile_index_sql(axis, 0)} AS tile_{axis}" for axis in radius_by_axis)
    )
    for axis in radius_by_axis:
        targets = targets.selectExpr(
            "*",
            f"explode(sequence({tile_index_sql(axis, -1)}, {tile_index_sql(axis, 1)})) AS tile_{axis}",
        )
    tile = xxhash64(*(f"tile_{axis}" for axis in radius_by_axis)).alias("tile")
    return (
        targets.unionByName(probes, allowMissingColumns=True)
        .groupBy(tile, col("target_id").isNull().alias("is_probe"), *POINT_COLUMNS)
        .agg(F.min("target_id").alias("target_id"))
    )


def _assign_tasks(points: DataFrame, rows_per_task: int) -> DataFrame:
    """Assign a ``task`` to each point, combining small tiles and splitting skewed tiles across tasks.

    Both sides of a skewed tile are salted, and each pair of probe and target salts gets its own task. Small
    tiles are packed into tasks sequentially. This limits each task to roughly twice ``rows_per_task`` points.
    """
    num_buckets = points.sparkSession.sparkContext.defaultParallelism
    small_tile_rows = expr(
        f"IF(probes + targets <= {rows_per_task}, probes + targets, NULL)"
    )
    row_offset = (
        F.sum(small_tile_rows).over(Window.partitionBy("lane").orderBy("tile"))
        - small_tile_rows
    )
    tiles = materialize(
        points.groupBy("tile")
        .agg(
            expr("count_if(is_probe) AS probes"),
            expr("count_if(NOT is_probe) AS targets"),
        )
        .filter("probes > 0 AND targets > 0")
        .selectExpr(
            "*",
            *(
                f"ceil({side}s / {rows_per_task}) AS {side}_pieces"
                for side in ("probe", "target")
            ),
        )
        .withColumn("lane", pmod("tile", lit(num_buckets)))
        .withColumn("turn", floor(row_offset / rows_per_task))
    )
    salted_task_sql = (
        "xxhash64(tile, IF(is_probe, own, other), IF(is_probe, other, own))"
    )
    return (
        points.join(tiles, "tile")
        .selectExpr(
            "*",
            f"pmod(xxhash64({', '.join(POINT_COLUMNS)}), IF(is_probe, probe_pieces, target_pieces)) AS own",
            "explode(sequence(0L, IF(is_probe, target_pieces, probe_pieces) - 1)) AS other",
        )
        .selectExpr(
            f"IF(turn IS NULL, {salted_task_sql}, xxhash64(lane, turn)) AS task",
            "is_probe",
            "target_id",
            *POINT_COLUMNS,
        )
    )


def _coordinates(points: pa.Table) -> np.ndarray:
    return np.column_stack([points[axis].to_numpy() for axis in AXES])


def _match_in_direction(
    probes: pa.Table,
    targets: pa.Table,
    direction: int,
    gap_micros: int,
    max_chord: float,
) -> pa.Table:
    """Return each probe's best target at or after its time (direction 1), or at or before it (direction -1)."""
    probe_times, target_times = (
        direction * points["micros"].to_numpy() for points in (probes, targets)
    )
    id_ranks = pc.rank(targets["target_id"], tiebreaker="dense").to_numpy()
    sort_idx = np.lexsort((id_ranks, target_times))
    target_times = target_times[sort_idx]
    id_ranks = id_ranks[sort_idx]
    scan = _TargetScan(
        probes=_coordinates(probes),
        targets=_coordinates(targets)[sort_idx],
        preference=np.cumsum(
            (target_times != np.roll(target_times, 1))
            | (id_ranks != np.roll(id_ranks, 1))
        ),
        cursor=target_times.searchsorted(probe_times),
        stop=target_times.searchsorted(probe_times + gap_micros, "right"),
        best=np.full(len(probes), -1),
        reach=np.full(len(probes), max_chord),
    )
    scan.finish()
    has_match = scan.best >= 0
    best_idx = scan.best[has_match]
    match_cols = {
        "apart": target_times[best_idx] - probe_times[has_match],
        "target_id": targets["target_id"].take(sort_idx[best_idx]),
    }
    return pa.table(
        {name: probes[name].filter(has_match) for name in POINT_COLUMNS}
        | match_cols
        | {"chord": scan.reach[has_match]}
    )


class _TargetScan(NamedTuple):
    """State of a vectorized scan over targets sorted by ``preference``, a dense rank shared by tied targets.

    Each probe's unscanned targets run from ``cursor`` to ``stop``. A target within the search radius ``reach``
    becomes the probe's ``best`` match, and can then only be replaced by a closer target of the same rank.
    """

    probes: np.ndarray
    targets: np.ndarray
    preference: np.ndarray
    cursor: np.ndarray
    stop: np.ndarray
    best: np.ndarray
    reach: np.ndarray

    def finish(self) -> None:
        """Run the scan to completion. Probes still active after all strides are bisected spatially, and each half
        keeps only targets near its bounding box. This prunes dense clusters just out of range without scanning them.
        """
        stack = [(np.arange(len(self.probes)), np.arange(len(self.targets)))]
        while stack:
            active, candidates = stack.pop()
            if not len(active):
                continue
            points = self.targets[candidates]
            bbox = (self.probes[active].min(axis=0), self.probes[active].max(axis=0))
            candidates = candidates[
                np.linalg.norm(points - points.clip(*bbox), axis=1)
                <= self.reach[active].max()
            ]
            for stride in STRIDES:
                batches = np.array_split(
                    active, 1 + len(active) * stride // MAX_COMPARISONS
                )
                active = np.concatenate(
                    [self._advance(batch, candidates, stride) for batch in batches]
                )
            sorted_probes = active[
                self.probes[active, np.ptp(bbox, axis=0).argmax()].argsort()
            ]
            stack += [(half, candidates) for half in np.array_split(sorted_probes, 2)]

    def _advance(
        self, active: np.ndarray, candidates: np.ndarray, stride: int
    ) -> np.ndarray:
        """Check the next few ``candidates`` for each active probe, and return the probes that had any to check."""
        start, stop = candidates.searchsorted(
            self.cursor[active]
        ), candidates.searchsorted(self.stop[active])
        active, start, stop = (values[start < stop] for values in (active, start, stop))
        if not len(active):
            return active
        width = min(max(stride, MIN_COMPARISONS // len(active)), (stop - start).max())
        target_idx = candidates[
            np.minimum(start[:, None] + np.arange(width), stop[:, None] - 1)
        ]
        self.cursor[active] = target_idx[:, -1] + 1

        distances = np.linalg.norm(
            self.targets[target_idx] - self.probes[active, None], axis=2
        )
        ranks = np.where(
            distances <= self.reach[active, None], self.preference[target_idx], np.inf
        )
        best_rank = ranks.min(axis=1)
        has_match = np.isfinite(best_rank)
        closest = np.where(
            ranks[has_match] == best_rank[has_match, None], distances[has_match], np.inf
        ).argmin(axis=1)
        matched = active[has_match]
        self.best[matched], self.reach[matched] = (
            target_idx[has_match, closest],
            distances[has_match, closest],
        )
        self.stop[matched] = self.preference.searchsorted(
            self.preference[self.best[matched]], "right"
        )
        return active
