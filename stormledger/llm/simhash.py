"""Near-duplicate detection with SimHash (Charikar, 2002), using deletion-variant signatures for exact search.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs by at
most one bit. Each distinct fingerprint is therefore indexed under 64 signatures, each a segment with one
wildcard bit. Fingerprints are bucketed by signature, then verified against their full Hamming distance.

Fingerprints are deduplicated before indexing, skewed buckets are split into bounded tiles, and each task emits
a spanning forest of its verified edges instead of every pair. Tasks also avoid all-pairs comparison: matching
fingerprints must agree on one of d + 1 blocks of their remaining bits, so each block serves as a blocking key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, posexplode, struct

from stormledger.llm.buckets import (
    find_group_starts,
    get_shuffle_partitions,
    tile_buckets,
    union_find,
    rebatch_by_key,
    with_component_ids,
)
from stormledger.llm.texts import as_bytes, apply_text_udf
from stormledger.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
_SIGNATURE_COLUMNS = ["wildcard", "variant"]
_TILE_COLUMNS = [*_SIGNATURE_COLUMNS, "tile"]


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is counted. Text with
    fewer than ``shingle_words`` words forms a single shingle, and null or blank text has a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.lower().split(), shingle_words)
            for text in as_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return apply_text_udf(fingerprint_batch, "long")


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id
    in the connected component. Texts are never truncated, and null or blank texts are clustered like any other.
    Duplicate rows are preserved, and ``component_id`` is null only if every id in the component is null. Empty
    input produces empty output, and columns other than ``doc_id`` and ``text`` are ignored.

    ``tile_rows`` limits the work per task and does not affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"a shingle needs a word, and the distance must be from 0 to {FINGERPRINT_BITS - 1}"
        )
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(shingle_words).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    segments = np.array_split(np.arange(FINGERPRINT_BITS), max_distance // 2 + 1)
    tiles = tile_buckets(
        _explode_signatures(nodes, segments), _SIGNATURE_COLUMNS, "node", tile_rows
    )
    find_edges = partial(
        _find_verified_edges, max_distance=max_distance, segments=segments
    )
    edges = (
        tiles.repartition(*_TILE_COLUMNS)
        .sortWithinPartitions(*_TILE_COLUMNS, "side")
        .mapInArrow(find_edges, "a long, b long")
    )
    components = materialize(
        with_component_ids(nodes, edges).select("node", "component_id")
    )
    return fingerprints.join(components, "node").select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    For duplicate ids, the row whose text sorts last is kept. Rows with a null id are dropped.
    """
    canonical_ids = (
        cluster_by_simhash(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    return (
        rows.withColumn("place", row_number)
        .filter("place = 1")
        .join(canonical_ids, "doc_id", "semi")
        .select("row.*")
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _explode_signatures(
    fingerprints: DataFrame, segments: list[np.ndarray]
) -> DataFrame:
    """Explode each fingerprint into 64 signatures, repartitioning first because the small input files yield too few tasks."""
    repartitioned_df = fingerprints.select("node").repartition(
        get_shuffle_partitions(fingerprints), "node"
    )
    masks = [
        _build_bitmask(segment[segment != bit])
        for segment in segments
        for bit in segment
    ]
    exploded_df = repartitioned_df.select(
        "node", posexplode(lit(masks).cast("array<long>")).alias("wildcard", "mask")
    )
    return exploded_df.selectExpr("node", "wildcard", "node & mask AS variant")


def _find_verified_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int, segments: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Self-join the sorted signatures with a merge join and yield a spanning forest of pairs within ``max_distance``."""
    first_bits = [segment[0] for segment in segments]
    outer_block_masks = _build_outer_block_masks(segments, max_distance)
    for table in rebatch_by_key(batches, _TILE_COLUMNS):
        tile = _find_group_ends(table, _TILE_COLUMNS)
        has_candidates = np.bincount(tile)[tile] > 1
        fingerprints, wildcard, side = (
            np.int64(table[name].to_numpy()[has_candidates])
            for name in ("node", "wildcard", "side")
        )
        # Identical segments match under every wildcard, so all but the first require the wildcard bit to differ.
        required_diff = np.where(np.isin(wildcard, first_bits), 0, 1 << wildcard)
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for masks in outer_block_masks:
            for left, right in _iter_candidate_pairs(
                tile[has_candidates], fingerprints & masks[wildcard], side
            ):
                diff_bits = fingerprints[left] ^ fingerprints[right]
                is_match = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
                is_match &= (required_diff[left] & ~diff_bits) == 0
                roots = union_find(
                    roots, node_indices[left[is_match]], node_indices[right[is_match]]
                )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _build_outer_block_masks(
    segments: list[np.ndarray], max_distance: int
) -> np.ndarray:
    """Build [block, wildcard] masks that split the bits outside each segment so any matching pair agrees on a block."""
    outer_bits = (
        np.setdiff1d(np.arange(FINGERPRINT_BITS), segment)
        for segment in segments
        for _ in segment
    )
    return np.array(
        [
            list(map(_build_bitmask, np.array_split(bits, max_distance + 1)))
            for bits in outer_bits
        ]
    ).T


def _build_bitmask(bits: np.ndarray) -> int:
    return int(np.bitwise_or.reduce(1 << bits))


def _iter_candidate_pairs(
    tile: np.ndarray, block: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs with the same tile and block. The nth vectorised batch pairs each row with its nth candidate."""
    order = np.lexsort((side, block, tile))
    rows = pa.table({"tile": tile, "block": block, "side": side}).take(order)
    block_end = _find_group_ends(rows, ["tile", "block"])
    side_end = _find_group_ends(rows, rows.column_names)
    left = np.arange(len(rows))
    right = np.where(side[order] == 0, left + 1, side_end)
    while (in_block := right < block_end[left]).any():
        left, right = left[in_block], right[in_block]
        yield order[left], order[right]
        right = right + 1


def _find_group_ends(table: pa.Table, keys: list[str]) -> np.ndarray:
    bounds = np.r_[find_group_starts(table, keys), len(table)]
    return np.repeat(bounds[1:], np.diff(bounds))
