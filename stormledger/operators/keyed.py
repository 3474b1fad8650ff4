"""Per-key operations that use aggregates instead of windows, so hot keys are partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    first,
    max_by,
    struct,
    when,
)

from stormledger.sources.scratch import materialize


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    among: Sequence[Column] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each key. ``aggregates`` add or replace columns.

    ``among`` takes a few conditions and finds the latest row per key for each one in a single shuffle. The remaining
    columns are then returned as arrays with one element per condition, null where no row for the key matches.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if among:
        # Aggregate each column separately so that Spark can prune unused columns before the shuffle.
        order_exprs = [when(condition, col(order_col)) for condition in among]
        latest_values = struct(
            *(
                array(*(max_by(name, expr) for expr in order_exprs)).alias(name)
                for name in value_cols
            )
        )
    else:
        latest_values = max_by(struct(*value_cols), order_col)
    latest_df = rows.groupBy(*keys).agg(latest_values.alias("_latest"), *agg_exprs)
    return latest_df.select(*keys, "_latest.*", *aggregates)


def rows_with_unique_key(
    rows: DataFrame, key: str, keep: Column, **columns: Column
) -> DataFrame:
    """Return ``key`` and ``columns`` for rows that satisfy ``keep`` and have a non-null key unique within ``rows``."""
    value_exprs = [
        first(when(keep, column)).alias(name) for name, column in columns.items()
    ]
    grouped_df = (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("_rows"), count_if(keep).alias("_kept"), *value_exprs)
    )
    return grouped_df.filter("_rows = 1 AND _kept = 1").drop("_rows", "_kept")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], having: str = "true", **aggregates: Column
) -> DataFrame:
    """Join each group's ``aggregates`` onto its rows, keeping groups that satisfy ``having``. Reads ``rows`` twice.

    Unlike a window, a join lets Spark split a skewed group. Spark only does so when it adds no extra shuffle, which
    the null-safe join condition guarantees: no downstream step can rely on this join's partitioning.
    """
    groups_df = (
        rows.groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .filter(having)
    )
    group_keys = {key: f"_group_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {group_key}" for key, group_key in group_keys.items())
    )
    return rows.join(
        materialize(groups_df.withColumnsRenamed(group_keys)), join_condition
    ).drop(*group_keys.values())
