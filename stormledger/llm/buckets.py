"""Utilities for splitting skewed buckets into bounded partitions and clustering the duplicates found in them."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, pmod, xxhash64

from stormledger.operators.components import connected_components
from stormledger.sources.scratch import materialize


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_buckets(
    df: DataFrame,
    keys: list[str],
    salt_by: str,
    capacity: int,
    weight: Column | None = None,
) -> DataFrame:
    """Salt buckets into partitions of about ``capacity``, adding ``parts`` (partition count) and ``part`` (row salt).

    Bucket size is the row count, or the sum of ``weight`` if given. Keys must not be null.
    """
    size = count("*") if weight is None else F.sum(weight)
    skewed_keys_df = (
        df.groupBy(*keys)
        .agg(ceil(size / capacity).cast("int").alias("parts"))
        .filter("parts > 1")
    )
    joined_df = df.join(materialize(skewed_keys_df), keys, "left").fillna({"parts": 1})
    return joined_df.withColumn(
        "part", pmod(xxhash64(salt_by), col("parts")).cast("int")
    )


def tile_buckets(
    df: DataFrame, keys: list[str], salt_by: str, capacity: int
) -> DataFrame:
    """Replicate rows across tiles so that every pair of rows in a bucket can be compared in one ``tile``.

    A tile pairs two salted partitions of a bucket (``side`` -1 and 1), or one partition with itself (``side`` 0).
    """
    salted_df = salt_buckets(df, keys, salt_by, capacity)
    replicated_df = salted_df.withColumn(
        "other", expr("explode(sequence(0, parts - 1))")
    )
    tile = expr("bigint(least(part, other)) * parts + greatest(part, other)")
    return replicated_df.select(
        *df.columns,
        tile.alias("tile"),
        expr("tinyint(sign(part - other))").alias("side"),
    )


def find_group_starts(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return the start index of each group in a non-empty table sorted by the numeric ``keys``."""
    columns = [np.asarray(table[key]) for key in keys]
    return np.flatnonzero(
        np.r_[True, np.any([column[1:] != column[:-1] for column in columns], axis=0)]
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no key group is split across batches. Cheap even for millions of small groups."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch]).combine_chunks()
        last_group_start = int(find_group_starts(table, keys)[-1])
        pending_batches = table.slice(last_group_start).to_batches()
        if last_group_start:
            yield table.slice(0, last_group_start)
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the pairs and return each element's root, so a tile can emit one edge per row instead of all pairs."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each ``node``'s connected component over edges ``a``-``b``."""
    labels = connected_components(edges)
    members = labels.join(nodes.select("node", "first_id"), "node")
    min_ids_df = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    mapping_df = labels.join(min_ids_df, "component").drop("component")
    return nodes.join(mapping_df, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
