"""Row numbers and running aggregates over groups of any size.

A window function processes each group in a single task. These operators range-partition the rows evenly,
process the partitions in parallel, and use one summary row per partition to carry results forward.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from stormledger.sources.scratch import materialize

Order = Sequence[Column | str]


def partition_by_range(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and add the partition ID as ``output_col``.

    The input partition ID breaks ties, so rows with equal sort keys can still span several partitions.
    """
    partitioned_df = df.withColumn(output_col, spark_partition_id()).repartitionByRange(
        *order_by, output_col
    )
    return partitioned_df.withColumn(output_col, spark_partition_id())


def _materialize_sorted_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort ``df`` and add a partition ID (``_slice``) and an ID that increments within each partition (``_ordinal``).

    The result is materialized because range boundaries are sampled and could change on recomputation.
    """
    sorted_df = partition_by_range(df, order_by, "_slice").sortWithinPartitions(
        *order_by
    )
    return materialize(sorted_df.withColumn("_ordinal", monotonically_increasing_id()))


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number over the whole DataFrame, ordered by ``order_by``."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(count("*"), F.max("_ordinal")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    cumulative_count = 0
    for partition_id, row_count, last_ordinal in partition_stats:
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - last_ordinal
    row_number = expr(f"_ordinal + array({', '.join(map(str, offsets))})[_slice]")
    return sorted_df.withColumn(output_col, row_number).drop("_slice", "_ordinal")


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Replace ``value_col`` with its running aggregate per key, up to and including the current row.

    ``agg_func`` must be able to merge its own partial results, as ``sum``, ``min`` and ``max`` can.
    """
    sorted_df = _materialize_sorted_partitions(df, [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, agg_func(value_col).over(preceding_window))
        .filter(col(value_col).isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(asc_nulls_first("_ordinal"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sorted_df.unionByName(prefix_df, allowMissingColumns=True)
        .withColumn(value_col, agg_func(value_col).over(running_window))
        .filter("_ordinal IS NOT NULL")
        .drop("_slice", "_ordinal")
    )
