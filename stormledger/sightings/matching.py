"""Match preliminary reports to confirmed tornadoes and compute verification rates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    unix_date,
    when,
)

from stormledger.functions.geo import BEGIN_POINT, Point
from stormledger.functions.text import normalize_place_name
from stormledger.functions.times import interval, timestamp
from stormledger.operators.columns import with_column_evaluated_once
from stormledger.operators.nearest import join_nearest_in_time
from stormledger.sources.scratch import materialize

MATCH_GAP = timedelta(minutes=30)
MATCH_MILES = 10.0


def match_reports(
    reports: DataFrame,
    confirmed: DataFrame,
    max_gap: timedelta = MATCH_GAP,
    max_miles: float = MATCH_MILES,
) -> DataFrame:
    """Return the eligible deduplicated reports with ``event_id``, ``seconds_apart`` and ``miles_apart`` added.

    A report is eligible if it has valid coordinates and is no later than the confirmed cutoff. It matches the
    event nearest in time among those that began within ``max_gap`` and ``max_miles``. The added columns are
    null for unmatched reports.
    """
    geolocated = materialize(reports.filter(Point().is_usable()))
    candidates = materialize(_sites_on_report_days(confirmed, geolocated, max_gap))
    cutoff = timestamp(candidates.agg(F.max("latest")).first()[0])
    eligible = geolocated.filter(col("valid_at") <= cutoff).withColumnRenamed(
        "valid_at", "time"
    )
    matched = join_nearest_in_time(
        eligible, candidates.dropna().filter(Point().is_usable()), max_gap, max_miles
    )
    return matched.withColumnsRenamed({"time": "valid_at", "target_id": "event_id"})


def _sites_on_report_days(
    confirmed: DataFrame, reports: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return candidate events from the few days within ``max_gap`` of a report.

    All other events are aggregated into one null-keyed row that keeps their maximum time in ``latest``.
    """
    day_bounds = (
        unix_date(to_date(col("valid_at") + interval(offset)))
        for offset in (-max_gap, max_gap)
    )
    days = [
        str(day)
        for (day,) in reports.select(explode(sequence(*day_bounds)))
        .distinct()
        .collect()
    ]
    events = confirmed.select("event_id", "occurred_at_utc", *BEGIN_POINT).toDF(
        "target_id", "time", *Point()
    )
    flagged = with_column_evaluated_once(
        events,
        "wanted",
        expr(f"unix_date(date(time)) IN ({', '.join(days) or 'NULL'})"),
    )
    group_keys = (when(col("wanted"), col(name)).alias(name) for name in events.columns)
    return flagged.groupBy(*group_keys).agg(F.max("time").alias("latest"))


def compute_verification_rates(matches: DataFrame) -> DataFrame:
    """Compute the match rate of eligible reports by forecast office and observer type."""
    return (
        matches.withColumns(
            {
                name: coalesce(normalize_place_name(name), lit("UNKNOWN"))
                for name in ("wfo", "source")
            }
        )
        .groupBy("wfo", "source")
        .agg(
            count("*").alias("reports"),
            count("event_id").alias("matched_reports"),
            count_distinct("event_id").alias("matched_events"),
            (count("event_id") / count("*")).alias("matched_share"),
            avg("miles_apart").alias("mean_miles_apart"),
        )
    )
