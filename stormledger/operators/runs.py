"""Sessionization: group rows into runs in which consecutive rows are at most a given gap apart.

Time is bucketed into slots the length of the gap. A run cannot break within a slot, so each slot only needs its
first and last timestamp. Runs are then computed over slots, whose count is bounded by the time range rather than
the row count. Slot summaries are mergeable, so a streaming job can update them incrementally.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag

from stormledger.functions.times import MICROSECOND, epoch_micros, interval, time_bucket
from stormledger.sources.scratch import materialize

SLOTS_PER_ERA = 1024


def summarize_slots(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Return ``first_at``, ``last_at`` and ``aggregates``, grouped by ``keys`` and time ``slot``."""
    slot = time_bucket(epoch_micros(col(time_col)), max_gap).alias("slot")
    return df.groupBy(*keys, slot).agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *aggregates
    )


def _with_run_start(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, last_start_col: str
) -> DataFrame:
    """Add ``continues`` (whether a span extends the preceding run) and ``started_at`` (the start of its last run).

    ``last_start_col`` holds the start of that last run when the span is considered in isolation.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = expr(
        f"IF(continues AND {last_start_col} = first_at, NULL, {last_start_col})"
    )
    flagged_df = spans.withColumn(
        "continues", col("first_at") <= previous_end + interval(max_gap)
    )
    return flagged_df.withColumn("started_at", F.max(new_run_start).over(window))


def aggregate_runs(
    slots: DataFrame, keys: Sequence[str], max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge slot summaries into runs per key, returning ``started_at``, ``ended_at`` and ``aggregates``."""
    runs = _with_run_start(slots, keys, max_gap, "first_at").groupBy(
        *keys, "started_at"
    )
    return runs.agg(F.max("last_at").alias("ended_at"), *aggregates)


def aggregate_global_runs(
    slots: DataFrame,
    max_gap: timedelta,
    *aggregates: Column,
    slots_per_era: int = SLOTS_PER_ERA,
) -> DataFrame:
    """Like ``aggregate_runs``, but across all slots, where there is no key to partition by.

    Runs are computed in parallel per era (a range of slots), then merged across boundaries using one row per era.
    """
    era = expr(f"slot div {slots_per_era * (max_gap // MICROSECOND)}L")
    partial_runs = materialize(
        _with_run_start(slots.withColumn("era", era), ["era"], max_gap, "first_at")
    )
    era_summaries = partial_runs.groupBy("era").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.max("started_at").alias("last_start"),
    )
    start_corrections = (
        _with_run_start(era_summaries, [], max_gap, "last_start")
        .withColumn("true_start", lag("started_at").over(Window.orderBy("first_at")))
        .filter("continues")
        .selectExpr("first_at AS started_at", "true_start")
    )
    return (
        partial_runs.join(start_corrections, "started_at", "left")
        .groupBy(coalesce("true_start", "started_at").alias("started_at"))
        .agg(F.max("last_at").alias("ended_at"), *aggregates)
    )
