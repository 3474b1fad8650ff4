"""Handoff edges: link rows where one ends at the location where another starts shortly afterwards.

A pairwise join would produce a near-quadratic number of edges at a busy location. The edges built here give
the same connected components with at most four edges per row.

Time is bucketed into slots the length of the maximum gap. An end links to a later start in the same slot, and
to a start in the next slot with an equal or smaller offset into its slot. Each of these two cases, for a given
location and slot, forms a group. Within a group the matches are nested: the lowest-ranked end links to every
start that any end links to, and likewise for the highest-ranked start. All linked rows in a group are therefore
connected, and the minimum end rank and maximum start rank are enough to identify them.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stormledger.functions.times import MICROSECOND, epoch_micros, time_bucket
from stormledger.sources.scratch import materialize


def handoff_edges(
    ends_df: DataFrame,
    starts_df: DataFrame,
    location_cols: Sequence[str],
    max_gap: timedelta,
) -> DataFrame:
    """Return edges ``a``-``b`` connecting each end to the starts that are strictly later by at most ``max_gap``.

    Both inputs must have non-null values in ``node``, ``time`` and ``location_cols``.
    """
    # Ranks are defined so that an end links to a start in its group if and only if the end's rank is lower.
    group_ranks_sql = f"""stack(2,
        'same', slot, micros - slot,
        'next', IF(is_end, slot, slot - {max_gap // MICROSECOND}L), slot - micros + IF(is_end, 0, 1)
    ) AS (reach, slot, rank)"""
    endpoints_df = (
        ends_df.withColumn("is_end", lit(True))
        .unionByName(starts_df.withColumn("is_end", lit(False)))
        .withColumn("micros", epoch_micros(col("time")))
        .withColumn("slot", time_bucket(col("micros"), max_gap))
        .selectExpr("node", "is_end", *location_cols, group_ranks_sql)
    )
    group_keys = [*location_cols, "reach", "slot"]
    linked_groups = (
        endpoints_df.groupBy(*group_keys)
        .agg(
            expr("min(IF(is_end, rank, NULL)) AS best_end"),
            expr("max(IF(is_end, NULL, rank)) AS best_beginning"),
            expr("min_by(node, IF(is_end, rank, NULL)) AS hub"),
        )
        .filter("best_end < best_beginning")
    )
    return (
        endpoints_df.join(materialize(linked_groups), group_keys)
        .filter("IF(is_end, rank < best_beginning, best_end < rank)")
        .selectExpr("node AS a", "hub AS b")
    )
