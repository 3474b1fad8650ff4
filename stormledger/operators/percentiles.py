"""Percentiles that, unlike the built-in ``percentile``, never hold all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from stormledger.operators.keyed import with_group_totals
from stormledger.operators.ordering import running_aggregate
from stormledger.sources.scratch import materialize


def _interpolate_percentile(quantile: float) -> Column:
    """Interpolate over a histogram where each ``value`` spans sorted positions ``through - copies`` to ``through - 1``."""
    position = f"{quantile}D * (total - 1)"
    lower, upper = (
        f"max(CASE WHEN {round_func}({position}) BETWEEN through - copies AND through - 1 THEN value END)"
        for round_func in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Return one column per quantile, interpolated at ``quantile * (n - 1)`` over each key's non-null values.

    Keys with only null values are omitted.
    """
    values_df = rows.select(*keys, col(value).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    histogram = materialize(
        values_df.groupBy(*keys, "value").agg(count("*").alias("copies"))
    )
    counts_df = with_group_totals(histogram, keys, total=F.sum("copies")).withColumn(
        "through", col("copies")
    )
    cumulative_df = running_aggregate(counts_df, keys, ["value"], "through", F.sum)
    return cumulative_df.groupBy(*keys).agg(
        *(
            _interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def binned_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, step: float, **quantiles: float
) -> DataFrame:
    """Return one column per quantile, to the nearest ``step``, for bounded values such as logarithms or degrees.

    Each key has one row per non-empty bin, so its window partition is small. Unlike a quantile sketch, the
    result does not depend on row order.
    """
    bin_centre = expr(f"floor({value} / {step}D + 0.5D) * {step}D AS value")
    histogram = rows.filter(isnotnull(value)).groupBy(*keys, bin_centre).count()
    window = Window.partitionBy(*keys)
    return (
        histogram.withColumn(
            "share",
            F.sum("count").over(window.orderBy("value")) / F.sum("count").over(window),
        )
        .groupBy(*keys)
        .agg(
            *(
                expr(f"min(IF(share >= {quantile}D, value, NULL)) AS {name}")
                for name, quantile in quantiles.items()
            )
        )
    )
