"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass maps every node to whichever of itself and its neighbours has the smallest hash, until no edges remain.
Each new hash eliminates a constant fraction of the nodes regardless of topology, so long chains converge in few
passes. A pass uses only an aggregation and joins, so the neighbours of high-degree nodes are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from stormledger.sources.scratch import materialize

# Reusing a hash lets the minimum-hash node absorb neighbours one hop further out in each pass, so stars
# and other small-diameter components converge quickly.
PASSES_PER_HASH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the undirected edges ``a``-``b``, using a member node as the component ID.

    Nodes must be non-null strings or integers. Nodes with only self-loops are omitted.
    """
    remaining_edges = materialize(edges.select("a", "b").filter("a != b"))
    mappings = []
    while not remaining_edges.isEmpty():
        mappings.append(
            materialize(
                _choose_targets(remaining_edges, seed=len(mappings) // PASSES_PER_HASH)
            )
        )
        remaining_edges = materialize(_contract_edges(remaining_edges, mappings[-1]))

    labels = remaining_edges.limit(0).toDF("node", "component")
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = joined_df.select(
            "node", coalesce("component", "target").alias("component")
        )
    return materialize(labels)


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), name) for name in ("node", "neighbour")
    )
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = neighbours.groupBy("node").agg(
        min_by("neighbour", neighbour_hash).alias("neighbour")
    )
    return min_neighbours.select(
        "node",
        when(neighbour_hash < node_hash, col("neighbour"))
        .otherwise(col("node"))
        .alias("target"),
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    mapped_edges = edges.join(mapping_df.toDF("a", "new_a"), "a").join(
        mapping_df.toDF("b", "new_b"), "b"
    )
    undirected_edges = mapped_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return undirected_edges.filter("a != b").distinct()
