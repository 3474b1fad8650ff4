"""Detect data entry errors that pass rule-based validation: values that are valid alone but implausible together.

Each signal is a robust z-score against the event's peer group: events with the same rating for path, damage
and casualties, and events in the same county for position. Baselines use medians and quantiles, so that the
outliers being detected can't skew them. An unrated event is compared with its best-fitting rating, so it is
anomalous only if it fits none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_list,
    desc,
    expr,
    log,
    log1p,
    struct,
    when,
)

from stormledger.analytics.counties import COUNTY_KEY_COLUMNS, with_county_key
from stormledger.functions.events import IS_CONFIRMED
from stormledger.functions.geo import BEGIN_POINT, END, Point, haversine_miles
from stormledger.functions.numbers import positive_or_null
from stormledger.operators.concurrency import run_concurrently
from stormledger.operators.ordering import with_global_row_number
from stormledger.operators.percentiles import binned_percentiles
from stormledger.sources.scratch import materialize

# For a normal distribution, these quantiles are the median and one standard deviation on either side.
BASELINE_QUANTILES = {"low": 0.16, "median": 0.5, "high": 0.84}
BASELINE_RESOLUTION = 0.02
# Spreads are on a log scale. The minimums prevent inflated z-scores in peer groups with near-zero
# variance, e.g. for casualties, which are zero for most events.
MIN_SPREADS = {
    "path_length": 0.5,
    "path_width": 0.5,
    "endpoints": 0.5,
    "damage": 0.5,
    "casualties": 1.0,
}
POSITION_SPREAD = 0.5
COUNTY_RADIUS_MILES = 25.0
COUNTY_CENTRE = Point(*(f"{coordinate}_norm.median" for coordinate in BEGIN_POINT))


def _log_measures() -> dict[str, Column]:
    length = positive_or_null("path_length_miles")
    endpoint_distance = when(
        BEGIN_POINT.is_usable() & END.is_usable(), haversine_miles(BEGIN_POINT, END)
    )
    return {
        "path_length": log(length),
        "path_width": log(positive_or_null("path_width_yards")),
        "endpoints": log((length + 1) / (endpoint_distance + 1)),
        "damage": log(positive_or_null("property_damage_usd")),
        "casualties": expr(
            "log1p(double(greatest(injuries, 0)) + greatest(fatalities, 0))"
        ),
    }


def _compute_baselines(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Return one row per key, with the quantiles of each column as ``<column>_norm``."""
    unpivoted = df.unpivot(keys, columns, "measure", "value")
    quantiles = binned_percentiles(
        unpivoted,
        [*keys, "measure"],
        "value",
        BASELINE_RESOLUTION,
        **BASELINE_QUANTILES,
    )
    baseline_sql = f"struct({', '.join(BASELINE_QUANTILES)})"
    aggregations = (
        expr(f"max({baseline_sql}) FILTER (WHERE measure = '{name}') AS {name}_norm")
        for name in columns
    )
    return materialize(quantiles.groupBy(keys).agg(*aggregations))


def _deviation_sql(measure: str, baselines_column: str) -> str:
    """Build SQL for a measure's robust z-score, using the quantiles in the struct column ``baselines_column``."""
    baseline = f"{baselines_column}.{measure}_norm"
    return f"({measure} - {baseline}.median) / greatest(({baseline}.high - {baseline}.low) / 2, {MIN_SPREADS[measure]}D)"


def _with_peer_baselines(df: DataFrame, rating_baselines: DataFrame) -> DataFrame:
    """Add ``peers``, the baselines for the row's rating, or the best fit if unrated. There are at most six ratings."""
    squared_error_sql = " + ".join(
        f"coalesce(pow({_deviation_sql(name, 'norms')}, 2), 0)" for name in MIN_SPREADS
    )
    candidates_sql = "filter(all_norms, norms -> step IS NULL OR norms.step = step)"
    best_fit = expr(
        f"array_min(transform({candidates_sql}, norms -> named_struct('misfit', {squared_error_sql}, 'norms', norms))).norms"
    )
    return df.withColumn(
        "all_norms", rating_baselines.agg(collect_list(struct("*"))).scalar()
    ).withColumn("peers", best_fit)


def _anomaly_signals() -> dict[str, Column]:
    distance_in_radii = (
        when(BEGIN_POINT.is_usable(), haversine_miles(BEGIN_POINT, COUNTY_CENTRE))
        / COUNTY_RADIUS_MILES
    )
    deviations = {name: expr(_deviation_sql(name, "peers")) for name in MIN_SPREADS}
    return deviations | {"position": log1p(distance_in_radii) / POSITION_SPREAD}


def score_anomalies(events: DataFrame) -> DataFrame:
    """Return every confirmed row with its ``suspect_rank``, ``score``, ``main_signal`` and individual signals.

    The score is the L2 norm of the signals. A signal with a missing input is null and contributes nothing.
    """
    valid_rating = expr("IF(rating_value BETWEEN 0 AND 5, rating_value, NULL)")
    with_measures = with_county_key(events.filter(IS_CONFIRMED)).withColumns(
        {"step": valid_rating, **_log_measures()}
    )
    df = materialize(
        with_measures.select(
            "event_key",
            "rating_code",
            "step",
            *COUNTY_KEY_COLUMNS,
            *BEGIN_POINT,
            *MIN_SPREADS,
        )
    )
    rating_baselines, county_baselines = run_concurrently(
        events.sparkSession,
        lambda: _compute_baselines(
            df.filter("step IS NOT NULL"), ["step"], list(MIN_SPREADS)
        ),
        lambda: _compute_baselines(
            df.filter(BEGIN_POINT.is_usable()), COUNTY_KEY_COLUMNS, list(BEGIN_POINT)
        ),
    )
    signals = {f"{name}_signal": signal for name, signal in _anomaly_signals().items()}
    magnitudes = {
        name.removesuffix("_signal"): f"coalesce(abs({name}), 0)" for name in signals
    }
    magnitude_structs = ", ".join(
        f"struct({magnitude} AS size, '{name}' AS name)"
        for name, magnitude in magnitudes.items()
    )
    scored = (
        _with_peer_baselines(df, rating_baselines)
        .join(county_baselines, COUNTY_KEY_COLUMNS, "left")
        .withColumns(signals)
        .selectExpr(
            "event_key",
            "rating_code",
            f"sqrt({' + '.join(f'pow({magnitude}, 2)' for magnitude in magnitudes.values())}) AS score",
            f"greatest({magnitude_structs}).name AS main_signal",
            *signals,
        )
    )
    ranked = with_global_row_number(
        scored, [desc("score"), asc_nulls_last("event_key")], "suspect_rank"
    )
    return ranked.select("suspect_rank", *scored.columns)
