"""Exact single-linkage clustering of points by time and distance.

To avoid pairwise comparisons, points are assigned to grid cells small enough that all points in a cell are
linked. It then only remains to check each pair of neighbouring cells for a link. The check uses the bounding
boxes of their subcells, of which a cell has at most 64 regardless of its point count. Boxes entirely within
range confirm a link, and boxes entirely out of range rule it out. The rare unresolved pairs of subcells are
subdivided and checked in the same way.
"""

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
)

from stormledger.functions.geo import Point, to_cartesian, chord_miles
from stormledger.functions.times import MICROSECOND, epoch_micros, time_bucket
from stormledger.operators.components import connected_components
from stormledger.sources.scratch import materialize

AXES = ("x", "y", "z")
CELL_KEY_COLUMNS = ["slot", *(f"cell_{axis}" for axis in AXES)]
SUBCELLS_PER_AXIS = 4
# Cells at this level are finer than double-precision resolution, so their bounding boxes are single points.
FINEST_LEVEL = 21


@dataclass(frozen=True)
class _Grid:
    """Grid for given time and distance limits. Its SQL predicates assume the first bounding box is not in a later slot."""

    gap_micros: int
    chord: float

    @property
    def side(self) -> float:
        """Cell side length, just short enough that the cell diagonal is within the distance limit."""
        return 0.999 * self.chord / math.sqrt(3)

    def addressed(self, points: DataFrame, level: int) -> DataFrame:
        scale = SUBCELLS_PER_AXIS**level
        return points.withColumns(
            {
                f"cell_{axis}": expr(f"floor({axis} / {self.side}D * {scale}L)")
                for axis in AXES
            }
        )

    def may_link(self, box_a: str, box_b: str) -> str:
        return self._in_reach(
            box_a,
            box_b,
            "greatest({a}.low_{v} - {b}.high_{v}, {b}.low_{v} - {a}.high_{v}, 0)",
        )

    def must_link(self, box_a: str, box_b: str) -> str:
        return self._in_reach(
            box_a,
            box_b,
            "greatest({a}.high_{v} - {b}.low_{v}, {b}.high_{v} - {a}.low_{v})",
        )

    def _in_reach(self, box_a: str, box_b: str, distance_template: str) -> str:
        squared_distance = " + ".join(
            f"pow({distance_template.format(a=box_a, b=box_b, v=axis)}, 2)"
            for axis in AXES
        )
        return f"{box_b}.low_micros - {box_a}.high_micros <= {self.gap_micros}L AND {squared_distance} <= {self.chord**2}D"


def cluster_by_proximity(
    points: DataFrame, max_gap: timedelta, max_miles: float
) -> DataFrame:
    """Return ``id``, ``cluster_id`` (the smallest member ID), ``cluster_size`` and ``cluster_started_at`` per point.

    ``points`` needs a unique ``id``, a ``time`` and a valid ``latitude`` and ``longitude``, and is read
    several times. Two points are linked if they are at most ``max_gap`` and ``max_miles`` apart.
    """
    grid = _Grid(max_gap // MICROSECOND, chord_miles(max_miles))
    coords_df = points.withColumns(
        {"micros": epoch_micros(col("time")), **to_cartesian(Point())}
    )
    coords_df = coords_df.withColumn("slot", time_bucket(col("micros"), max_gap))
    cells = materialize(
        _build_cells(coords_df, grid, 0).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    labelled_cells = cells.join(
        connected_components(_build_cell_edges(cells, coords_df, grid)), "node", "left"
    )
    labelled_cells = labelled_cells.withColumn(
        "component", coalesce("component", "node")
    )
    clusters = labelled_cells.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        F.sum("size").alias("cluster_size"),
        F.min("time").alias("cluster_started_at"),
    )
    cell_clusters = labelled_cells.select(*CELL_KEY_COLUMNS, "component").join(
        materialize(clusters), "component"
    )
    return (
        grid.addressed(coords_df, 0)
        .join(cell_clusters, CELL_KEY_COLUMNS)
        .select("id", *clusters.columns[1:])
    )


def _build_cells(points: DataFrame, grid: _Grid, level: int) -> DataFrame:
    """Return non-empty cells at ``level`` with their bounding ``box``, up to 64 subcells (``parts``) and aggregates."""
    bounds = [
        (f"{bound}_{axis}", agg_func, axis)
        for axis in ("micros", *AXES)
        for bound, agg_func in (("low", "min"), ("high", "max"))
    ]
    min_exprs = [F.min("id").alias("id"), F.min("time").alias("time")]
    subcell_bbox = ", ".join(
        f"{agg_func}({axis}) AS {name}" for name, agg_func, axis in bounds
    )
    cell_bbox = ", ".join(
        f"{agg_func}(part.{name}) AS {name}" for name, agg_func, _ in bounds
    )
    parent_keys = (
        expr(
            f"({name} - pmod({name}, {SUBCELLS_PER_AXIS})) div {SUBCELLS_PER_AXIS} AS {name}"
        )
        for name in CELL_KEY_COLUMNS[1:]
    )
    return (
        grid.addressed(points, level + 1)
        .groupBy(CELL_KEY_COLUMNS)
        .agg(
            expr(f"struct({', '.join(CELL_KEY_COLUMNS)}, {subcell_bbox}) AS part"),
            count("*").alias("size"),
            *min_exprs,
        )
        .groupBy("slot", *parent_keys)
        .agg(
            expr(f"struct({cell_bbox}) AS box"),
            collect_list("part").alias("parts"),
            F.sum("size").alias("size"),
            *min_exprs,
        )
    )


def _find_candidate_pairs(cells: DataFrame, grid: _Grid) -> DataFrame:
    """Return each candidate cell pair once, with ``linked`` set if the bounding boxes alone confirm a link.

    The join key is a spatial block, which holds at most a few hundred cells.
    """
    block_size = 4 * grid.chord
    block_keys = (f"floor(box.low_{axis} / {block_size}D) AS {axis}" for axis in AXES)
    indexed_cells = cells.selectExpr("node AS b", "box AS box_b", "slot", *block_keys)
    slots_sql = (
        f"posexplode(array(slot, slot + {grid.gap_micros}L)) AS (slots_ahead, slot)"
    )
    replicated_cells = cells.selectExpr("node AS a", "box AS box_a", slots_sql)
    for axis in AXES:
        first_block = (
            f"floor((box_a.low_{axis} - {grid.chord + grid.side}D) / {block_size}D)"
        )
        last_block = f"floor((box_a.high_{axis} + {grid.chord}D) / {block_size}D)"
        replicated_cells = replicated_cells.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS {axis}"
        )
    pairs = replicated_cells.join(indexed_cells, ["slot", *AXES]).filter(
        "slots_ahead > 0 OR a < b"
    )
    is_linked = expr(grid.must_link("box_a", "box_b")).alias("linked")
    return pairs.filter(grid.may_link("box_a", "box_b")).select("a", "b", is_linked)


def _compare_cell_pairs(pairs: DataFrame, grid: _Grid, level: int) -> DataFrame:
    """Return the cell pairs that are confirmed as ``linked`` or have unresolved subcell pairs in ``open``."""
    may_link_sql = grid.may_link("p", "q")
    must_link_sql = grid.must_link("p", "q") if level < FINEST_LEVEL else may_link_sql
    subcell_pairs_sql = f"transform(filter(parts_b, q -> {may_link_sql}), q -> named_struct('p', p, 'q', q))"
    return (
        pairs.withColumn(
            "linked",
            expr(f"exists(parts_a, p -> exists(parts_b, q -> {must_link_sql}))"),
        )
        .withColumn(
            "open",
            expr(
                f"IF(linked, array(), flatten(transform(parts_a, p -> {subcell_pairs_sql})))"
            ),
        )
        .selectExpr(
            "inline(filter(array(struct(a, b, linked, open)), pair -> pair.linked OR size(pair.open) > 0))"
        )
    )


def _build_cell_edges(cells: DataFrame, points: DataFrame, grid: _Grid) -> DataFrame:
    """Return the edges ``a``-``b`` between linked cells."""
    candidates = materialize(_find_candidate_pairs(cells, grid))
    pairs = candidates.filter("NOT linked")
    edge_dfs = [candidates.filter("linked").select("a", "b")]
    for side in "ab":
        pairs = pairs.join(
            cells.selectExpr(f"node AS {side}", f"parts AS parts_{side}"), side
        )
    for level in range(1, FINEST_LEVEL + 1):
        compared_df = materialize(_compare_cell_pairs(pairs, grid, level))
        edge_dfs.append(compared_df.filter("linked").select("a", "b"))
        unresolved_df = compared_df.filter("size(open) > 0")
        if unresolved_df.isEmpty():
            break
        pairs = _expand_subcell_pairs(
            unresolved_df.join(edge_dfs[-1], ["a", "b"], "left_anti"),
            points,
            grid,
            level,
        )
    return reduce(DataFrame.union, edge_dfs)


def _expand_subcell_pairs(
    unresolved_df: DataFrame, points: DataFrame, grid: _Grid, level: int
) -> DataFrame:
    """Expand unresolved subcell pairs into pairs of cells at ``level``, each with its own subcells."""
    pairs = unresolved_df.selectExpr("a", "b", "inline(open)")
    cell_keys_df = materialize(
        pairs.selectExpr("inline(array(p, q))").select(CELL_KEY_COLUMNS).distinct()
    )
    cells = _build_cells(
        grid.addressed(points, level).join(cell_keys_df, CELL_KEY_COLUMNS, "left_semi"),
        grid,
        level,
    )
    for subcell_col, children_col in (("p", "parts_a"), ("q", "parts_b")):
        keyed_pairs = pairs.selectExpr(
            "*", *(f"{subcell_col}.{name}" for name in CELL_KEY_COLUMNS)
        )
        pairs = keyed_pairs.join(
            cells.selectExpr(*CELL_KEY_COLUMNS, f"parts AS {children_col}"),
            CELL_KEY_COLUMNS,
        ).drop(*CELL_KEY_COLUMNS)
    return pairs
