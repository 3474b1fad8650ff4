"""Tests for embedding deduplication, checked against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from stormledger.llm.embedding_dedup import cluster_embeddings
from stormledger.llm.queries import embedding_duplicates
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.corpora import get_component_ids, run_reference_sql

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("folder", ["tiny_dir", "gappy_dir"])
def test_job_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        embedding_duplicates(spark, data_dir).collect(),
        run_reference_sql(data_dir, "embedding_duplicates"),
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(64, 0.98), (13, 0.9), (2, 0.9999)]
)
def test_dense_clusters_near_threshold_match_brute_force_with_small_tiles(
    spark, dimensions, threshold
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(40, dimensions))[
        np.r_[np.zeros(150, int), rng.integers(0, 40, 250)]
    ]
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids + rng.normal(size=centroids.shape) * math.sqrt(
        (1 - threshold) / dimensions
    )
    vectors = np.concatenate(
        [vectors * rng.uniform(0.1, 9, (400, 1)), *[vectors[:10]] * 3]
    )
    labels = rng.integers(0, 2, len(vectors))
    ids = rng.permutation(len(vectors)).tolist()

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = get_component_ids(ids, np.argwhere(adjacency).tolist())
    df = spark.createDataFrame(
        zip(ids, vectors.tolist(), labels.tolist(), strict=True), VECTOR_SCHEMA
    )
    actual = cluster_embeddings(df, threshold, grid_axes=2, tile_rows=32)
    assert adjacency.sum() > 1000
    expected = zip(ids, adjacency.sum(axis=1).tolist(), component_ids, strict=True)
    assert_same_rows(actual.collect(), [(*row, row[0] == row[2]) for row in expected])


def test_edge_case_vectors_are_singletons_and_magnitude_is_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [
        (100 + index, vector, 1) for index, vector in enumerate(invalid_vectors)
    ]
    singletons += [
        (120, [1.0, 2.0], None),
        (121, [1.0, 2.0], None),
        (122, [1.0, 2.0], 2),
        (123, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (2, [1e300, 2e300], 1),
        (1, [1e-300, 2e-300], 1),
        *[(3, [1.0, 2.0], 1)] * 2,
        (None, [2.0, 4.0], 1),
    ]
    df = spark.createDataFrame(singletons + duplicates, VECTOR_SCHEMA).selectExpr(
        "*", "'mine' AS node", "'mine' AS n_links"
    )
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 4, 1, row[0] == 1) for row in duplicates
    ]
    assert_same_rows(cluster_embeddings(df).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        to_sorted_tuples(cluster_embeddings(spark.createDataFrame([], VECTOR_SCHEMA)))
        == []
    )
