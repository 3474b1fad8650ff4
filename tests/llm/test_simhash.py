"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import pytest
import xxhash
from pyspark.sql.functions import col

from stormledger.llm import simhash
from stormledger.llm.queries import simhash_duplicates
from tests.comparing import assert_same_rows, read_input_rows, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_component_ids,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(doc_ids, fingerprints, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(range(len(doc_ids)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return get_component_ids(doc_ids, edges)


@pytest.mark.parametrize("folder", ["tiny_dir", "gappy_dir"])
def test_simhash_duplicates_matches_brute_force(spark, request, folder):
    rows = read_input_rows(request.getfixturevalue(folder), "documents")
    doc_ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    expected = zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        reference_groups(doc_ids, fingerprints, 4),
        strict=True,
    )
    assert_same_rows(
        simhash_duplicates(spark, request.getfixturevalue(folder)).collect(), expected
    )


@pytest.mark.parametrize("distance", [0, 4, 5])
def test_handles_chains_dense_clusters_and_threshold_pairs_with_small_tiles(
    spark, configure, distance
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    fingerprints += [
        flip_random_bits(value, distance + index % 2)
        for index, value in enumerate(fingerprints)
    ]
    fingerprints += [flip_random_bits(fingerprints[0], 6, range(22)) for _ in range(80)]
    for _ in range(12):
        fingerprints.append(flip_random_bits(fingerprints[-1], distance))
    doc_ids = rng.sample(range(-500, 500), len(fingerprints))
    docs_df = documents(
        spark,
        zip(
            doc_ids,
            (str(value - (value >> 63 << 64)) for value in fingerprints),
            strict=True,
        ),
    )
    with patch.object(simhash, "fingerprint", lambda _: col("text").cast("long")):
        clusters_df = simhash.cluster_by_simhash(
            docs_df, max_distance=distance, tile_rows=16
        )
    expected = zip(
        doc_ids, reference_groups(doc_ids, fingerprints, distance), strict=True
    )
    assert_same_rows(to_sorted_tuples(clusters_df, "doc_id", "component_id"), expected)


def test_links_all_pairs_at_hamming_distance_four_and_none_at_five(spark):
    rng = random.Random(7)
    originals = [rng.getrandbits(64) for _ in range(6000)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), 4 + index % 2))
        for index in range(len(originals))
    ]
    fingerprints = [
        value ^ mask * is_copy
        for value, mask in zip(originals, flip_masks, strict=True)
        for is_copy in (0, 1)
    ]
    docs_df = documents(
        spark, enumerate(str(value - (value >> 63 << 64)) for value in fingerprints)
    )
    with patch.object(simhash, "fingerprint", lambda _: col("text").cast("long")):
        duplicates_df = simhash.cluster_by_simhash(docs_df).filter(
            "doc_id != component_id"
        )
    expected = [
        (original_id + 1, original_id) for original_id in range(0, len(fingerprints), 4)
    ]
    assert_same_rows(
        to_sorted_tuples(duplicates_df, "doc_id", "component_id"), expected
    )


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    base_text = generate_text(random.Random(1), 2000)
    rows = [
        *EDGE_CASE_ROWS,
        (7, base_text),
        (3, base_text.upper() + " more"),
        (8, "MUSEN\x0brika"),
        (9, "musen\xa0rika"),
    ]
    docs_df = documents(spark, rows, "node", "row", "place", "component_id")
    clusters_df = simhash.cluster_by_simhash(docs_df)
    assert dict(to_sorted_tuples(clusters_df, "doc_id", "component_id")) == {
        **{3: 3, 7: 3, 8: 8, 9: 9, None: 8},
        **{9001: 9001, 9002: 9001, 9003: 9001, 9004: 9004, 9005: 9005},
    }
    assert (
        clusters_df.count() == len(rows)
        and clusters_df.filter("fingerprint = 0").count() == 3
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "row") == [
        (doc_id, "mine") for doc_id in (3, 8, 9, 9001, 9004, 9005)
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
