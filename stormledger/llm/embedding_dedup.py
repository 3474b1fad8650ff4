"""Near-duplicate detection for embeddings: a subspace pigeonhole join finds every pair above a cosine threshold.

Unit vectors with cosine similarity >= t are within a squared distance of 2 - 2t. After rotating them and
splitting them into n equal blocks, at least one block is within a squared distance of (2 - 2t) / n. Each block is
therefore range-joined on a grid using that bound, and all candidates are verified with the exact cosine similarity.

The range join shuffles only a few short integers per block; full vectors are joined back only for rows that have
a candidate. Identical vectors are deduplicated first, skewed grid cells are split into bounded tiles, and each
tile emits link counts and a spanning forest instead of individual pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sqrt,
    transform,
)

from stormledger.llm.buckets import tile_buckets, union_find, with_component_ids
from stormledger.llm.texts import to_arrow_lists, to_matrix
from stormledger.sources.scratch import materialize

# Rotated coordinates are quantized to integers at this scale. This makes distances exact, so all tasks agree
# on which block finds a pair first, and each pair is counted once.
QUANTIZATION_SCALE = 32767
CELL_WIDTH_IN_RADII = 4
JOIN_BATCH_ROWS = 128


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    block_size: int = 8,
    grid_axes: int = 4,
    tile_rows: int = 2048,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Reads ``vec_id``, ``label`` and ``embedding``; other columns are ignored. Two rows are linked if they have the
    same non-null label, the same dimensionality, and a double-precision cosine similarity of at least
    ``threshold``. Null, empty and zero vectors, and vectors with null or non-finite values, are never linked.
    Duplicate rows are linked to each other. ``component_id`` is the smallest id in the connected component, and
    the row with that id is marked ``kept``. Empty input produces empty output.

    The remaining parameters only tune performance and do not affect the result. Increasing ``grid_axes`` creates
    more, smaller cells, which helps when a label has many millions of vectors.
    """
    if not (-1 <= threshold <= 1 and 1 <= grid_axes <= block_size):
        raise ValueError(
            "the threshold must be a cosine, and the grid must have from one to all axes of a block"
        )
    rows = vectors.select("vec_id", "label", "embedding")
    by_vector = rows.filter(_is_comparable()).groupBy("label", "embedding")
    points = materialize(
        by_vector.agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies")
        ).withColumns(
            {
                "node": monotonically_increasing_id(),
                "rotated": _rotate_and_quantize(block_size),
            }
        )
    )

    cell_keys = [
        "label",
        "dimensions",
        "block",
        *(f"cell{axis}" for axis in range(grid_axes)),
    ]
    tiles = tile_buckets(
        _assign_grid_cells(points, threshold, block_size, grid_axes),
        cell_keys,
        "node",
        tile_rows,
    )
    candidates = materialize(
        tiles.groupBy(*cell_keys, "tile").applyInArrow(
            _filter_candidate_rows, tiles.schema
        )
    )
    by_tile = candidates.join(
        points.select("node", "copies", "rotated", "embedding"), "node"
    ).groupBy(*cell_keys, "tile")
    links = materialize(
        by_tile.applyInArrow(
            lambda tile: _verify_candidates(tile, threshold),
            "node long, links long, root long",
        )
    )

    components = with_component_ids(
        points.drop("rotated"), links.selectExpr("node AS a", "root AS b")
    )
    with_link_counts = components.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(with_link_counts, ["label", "embedding"], "left").select(
        "vec_id",
        expr("nvl(links, 0) + nvl(copies - 1, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _rescale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert vectors to doubles and scale each by a power of two, which is exact, so squaring cannot overflow."""
    matrix = to_matrix(embeddings).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _build_rotation_matrix(size: int) -> np.ndarray:
    """Build an orthogonal matrix that spreads a vector across all axes: random signs, then a Hartley transform."""
    angles = 2 * np.pi / size * (np.outer(np.arange(size), np.arange(size)) % size)
    signs = np.random.default_rng(size).choice([-1, 1], (size, 1))
    return signs * (np.cos(angles) + np.sin(angles)) / np.sqrt(size)


def _rotate_and_quantize(block_size: int) -> Column:
    """Normalize each embedding, pad it to a multiple of ``block_size``, rotate it and quantize it to int16."""

    def rotate(embeddings: pa.Array) -> pa.Array:
        dimensions = embeddings.value_lengths().to_numpy()
        quantized_groups = []
        for size in np.unique(dimensions).tolist():
            matrix = _rescale_vectors(embeddings.filter(dimensions == size))
            rotation = _build_rotation_matrix(size + -size % block_size)[:size]
            rotated = matrix @ rotation / np.linalg.norm(matrix, axis=1, keepdims=True)
            quantized_groups.append(
                to_arrow_lists(np.rint(QUANTIZATION_SCALE * rotated).astype(np.int16))
            )
        return pa.concat_arrays(quantized_groups).take(
            np.argsort(np.argsort(dimensions, kind="stable"))
        )

    return arrow_udf(rotate, "array<short>")("embedding")


def _assign_grid_cells(
    points: DataFrame, threshold: float, block_size: int, grid_axes: int
) -> DataFrame:
    """Assign each block of each point to its grid cell, and replicate it to higher cells within ``radius``.

    Two blocks within range then share the cell containing their element-wise maximum. ``away`` is a bitmask of
    the axes along which a row was replicated; that cell is the only shared one where their masks are disjoint.
    The radius is padded to allow for quantization error.
    """
    n_blocks = (F.size("rotated") / block_size).cast("int")
    radius = ceil(
        QUANTIZATION_SCALE * sqrt((2 - 2 * threshold) / n_blocks) + block_size**0.5 + 1
    ).cast("int")
    starts = sequence(lit(1), F.size("rotated"), lit(block_size))
    blocks = transform(starts, lambda start: F.slice("rotated", start, block_size))
    cells = points.select(
        "node",
        "label",
        F.size("embedding").alias("dimensions"),
        radius.alias("radius"),
        lit(0).alias("away"),
        posexplode(blocks).alias("block", "coordinates"),
    )
    for axis in range(grid_axes):
        base_cell, max_cell = (
            f"int(floor((coordinates[{axis}] + {offset}) / ({CELL_WIDTH_IN_RADII} * radius)))"
            for offset in ("0", "radius")
        )
        cells = cells.withColumn(
            f"cell{axis}", expr(f"explode(sequence({base_cell}, {max_cell}))")
        )
        cells = cells.withColumn("away", expr(f"2 * away + cell{axis} - {base_cell}"))
    return cells


def _within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    return (
        left @ (2 * right.T) - (right**2).sum(axis=1)
        >= (left**2).sum(axis=1, keepdims=True) - radius**2
    )


def _range_join(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Range-join a tile in batches, yielding left row indices, right row indices and a mask of candidate pairs."""
    coordinates = to_matrix(tile["coordinates"]).astype(np.float64)
    radius = tile["radius"][0].as_py()
    side = tile["side"].to_numpy()
    replica_bits = tile["away"].to_numpy()
    left_indices = np.flatnonzero(side <= 0)
    right_indices = np.flatnonzero(side >= 0)
    for start in range(0, len(left_indices), JOIN_BATCH_ROWS):
        left = left_indices[start : start + JOIN_BATCH_ROWS]
        right = right_indices if side[0] else right_indices[start:]
        is_candidate = _within_radius(coordinates[left], coordinates[right], radius) & (
            replica_bits[left, None] & replica_bits[right] == 0
        )
        is_candidate = is_candidate if side[0] else np.triu(is_candidate, 1)
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        yield left[row_mask], right[column_mask], is_candidate[row_mask][:, column_mask]


def _filter_candidate_rows(tile: pa.Table) -> pa.Table:
    has_candidate = np.zeros(len(tile), bool)
    for left, right, _ in _range_join(tile):
        has_candidate[left] = has_candidate[right] = True
    return tile.filter(has_candidate)


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify candidates by exact cosine similarity and return each linked row's link count and union-find root.

    Link counts include duplicate vectors. Pairs already found by an earlier block are skipped.
    """
    block = tile["block"][0].as_py()
    radius = tile["radius"][0].as_py()
    blocks = (
        to_matrix(tile["rotated"])
        .astype(np.float64)
        .reshape(len(tile), -1, len(tile["coordinates"][0]))
    )
    vectors = _rescale_vectors(tile["embedding"])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    squared_norms = (vectors**2).sum(axis=1)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, is_linked in _range_join(tile):
        for earlier_block in range(block):
            if is_linked.any():
                is_linked &= ~_within_radius(
                    blocks[left, earlier_block], blocks[right, earlier_block], radius
                )
        if is_linked.any():
            is_linked &= (
                vectors[left]
                @ vectors[right].T
                / np.sqrt(squared_norms[left, None] * squared_norms[right])
                >= threshold
            )
            link_counts[left] += is_linked @ copies[right]
            link_counts[right] += copies[left] @ is_linked
            rows, columns = np.nonzero(is_linked)
            roots = union_find(roots, left[rows], right[columns])
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )
