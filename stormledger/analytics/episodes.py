"""Group related events into outbreaks and multi-segment tornado tracks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from stormledger.functions.events import IS_CONFIRMED, IS_SIGNIFICANT, count_where
from stormledger.functions.geo import BEGIN_POINT, END, Point
from stormledger.functions.numbers import positive_total
from stormledger.operators.components import connected_components
from stormledger.operators.handoffs import handoff_edges
from stormledger.operators.keyed import rows_with_unique_key
from stormledger.operators.runs import summarize_slots, aggregate_global_runs
from stormledger.sources.scratch import materialize

OUTBREAK_MAX_GAP = timedelta(hours=6)
OUTBREAK_MIN_TORNADOES = 6
SEGMENT_MAX_GAP = timedelta(minutes=60)


def detect_outbreaks(
    events: DataFrame,
    max_gap: timedelta = OUTBREAK_MAX_GAP,
    min_tornadoes: int = OUTBREAK_MIN_TORNADOES,
) -> DataFrame:
    """Sessionize confirmed tornadoes across all states and return runs of at least ``min_tornadoes``.

    A gap longer than ``max_gap`` between consecutive tornadoes starts a new run.
    """
    slots = summarize_slots(
        events.filter(f"{IS_CONFIRMED} AND occurred_at_utc IS NOT NULL"),
        ["state"],
        "occurred_at_utc",
        max_gap,
        count("*").alias("tornadoes"),
        count_where(IS_SIGNIFICANT, "significant"),
        F.max("rating_value").alias("rating_value"),
        positive_total("fatalities"),
        positive_total("injuries"),
    )
    return aggregate_global_runs(
        slots,
        max_gap,
        F.sum("tornadoes").alias("tornadoes"),
        F.sum("significant").alias("significant_tornadoes"),
        count_distinct("state").alias("state_count"),
        F.max("rating_value").alias("max_rating_value"),
        F.sum("fatalities").alias("fatalities"),
        F.sum("injuries").alias("injuries"),
    ).filter(col("tornadoes") >= min_tornadoes)


def segment_chains(
    events: DataFrame, max_gap: timedelta = SEGMENT_MAX_GAP
) -> DataFrame:
    """Merge linked segments into full tornado tracks using connected components.

    A segment links to another if it starts exactly at that segment's end point, at most ``max_gap`` after that
    segment's start time. Duplicate keys can't identify a single segment, so all of their rows are excluded.
    """
    sum_columns = ("path_length_miles", "injuries", "fatalities")
    columns = {
        name: col(name) for name in (*BEGIN_POINT, *END, "rating_value", *sum_columns)
    }
    is_dated_confirmed = expr(f"{IS_CONFIRMED} AND occurred_at_utc IS NOT NULL")
    unique_events = rows_with_unique_key(
        events, "event_key", is_dated_confirmed, time=col("occurred_at_utc"), **columns
    )
    segments = materialize(unique_events.withColumnRenamed("event_key", "node"))
    end_points, begin_points = (
        segments.filter(point.is_usable())
        .select("node", "time", *point)
        .toDF("node", "time", *Point())
        for point in (END, BEGIN_POINT)
    )
    return (
        segments.join(
            connected_components(
                handoff_edges(end_points, begin_points, Point(), max_gap)
            ),
            "node",
        )
        .groupBy("component")
        .agg(
            F.min("node").alias("chain_key"),
            count("*").alias("segments"),
            F.min("time").alias("started_at"),
            F.max("time").alias("last_segment_at"),
            F.max("rating_value").alias("max_rating_value"),
            *map(positive_total, sum_columns),
        )
        .drop("component")
    )
