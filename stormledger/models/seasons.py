"""Tornado seasonality models: monthly count forecasts by state, and county clustering by seasonal profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    regr_slope,
    try_divide,
    when,
)

from stormledger.analytics.counties import COUNTY_KEY_COLUMNS, filter_events_with_county
from stormledger.functions.cohorts import COHORT_STATES
from stormledger.functions.events import (
    IS_CONFIRMED,
    IS_DATED_CONFIRMED,
    in_local_years,
    local_year,
)
from stormledger.functions.text import sql_in_list
from stormledger.sources.scratch import materialize

MONTHS = range(1, 13)
# Each state's seasonality is shrunk toward the pooled seasonality of all states, weighted as this many years of data.
POOLED_SEASON_YEARS = 10
SEASON_CLUSTERS = 4


def build_monthly_forecast(
    events: DataFrame, training_years: range, forecast_years: range
) -> DataFrame:
    """Return actual and expected confirmed tornado counts per cohort state for every month of ``forecast_years``.

    The expected count is the state's linear trend in yearly counts times the month's seasonal share. Both are
    fitted on ``training_years`` only, using aggregated counts rather than individual events.
    """
    years = sorted({*training_years, *forecast_years})
    counts = (
        events.filter(
            f"{IS_CONFIRMED} AND state IN {sql_in_list(COHORT_STATES)} AND {in_local_years(years[0], years[-1])}"
        )
        .groupBy(
            "state",
            local_year().alias("year"),
            F.month("occurred_at").alias("month_number"),
        )
        .agg(count("*").alias("actual_tornadoes"))
    )
    dense_counts = (
        events.sparkSession.range(MONTHS.start, MONTHS.stop, numPartitions=1)
        .selectExpr(
            "int(id) AS month_number",
            f"explode(array{sql_in_list(COHORT_STATES)}) AS state",
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, years))})) AS year")
        .join(counts, ["state", "year", "month_number"], "left")
        .fillna(0)
    )
    year = col("year")
    training_count = when(
        year.between(training_years[0], training_years[-1]), col("actual_tornadoes")
    )
    state_window = Window.partitionBy("state")
    pooled_weight = POOLED_SEASON_YEARS / (POOLED_SEASON_YEARS + len(training_years))
    fitted = dense_counts.withColumns(
        {
            "level": avg(training_count).over(state_window),
            "slope": coalesce(
                regr_slope(training_count, year).over(state_window), lit(0.0)
            ),
            "own_season": avg(training_count).over(
                Window.partitionBy("state", "month_number")
            ),
            "pooled_season": avg(training_count).over(
                Window.partitionBy("month_number")
            ),
        }
    )
    state_factor, pooled_factor = (
        coalesce(try_divide(name, avg(name).over(state_window)), lit(1.0))
        for name in ("own_season", "pooled_season")
    )
    trend = col("level") + col("slope") * (
        year - (training_years[0] + training_years[-1]) / 2
    )
    expected = greatest(trend, lit(0.0)) * (
        state_factor * (1 - pooled_weight) + pooled_factor * pooled_weight
    )
    forecast = fitted.select(
        *dense_counts.columns, expected.alias("expected_tornadoes")
    )
    return forecast.filter(year.between(forecast_years[0], forecast_years[-1]))


def cluster_counties_by_season(
    events: DataFrame, n_clusters: int = SEASON_CLUSTERS, min_tornadoes: int = 3
) -> DataFrame:
    """Cluster counties with at least ``min_tornadoes`` tornadoes, using k-means on their twelve monthly shares."""
    shares_sql = ", ".join(
        f"count_if(month(occurred_at) = {month}) / count(*)" for month in MONTHS
    )
    profiles = materialize(
        filter_events_with_county(events.filter(IS_DATED_CONFIRMED))
        .groupBy(COUNTY_KEY_COLUMNS)
        .agg(count("*").alias("tornadoes"), expr(f"array({shares_sql}) AS profile"))
        .filter(col("tornadoes") >= min_tornadoes)
        .sortWithinPartitions(COUNTY_KEY_COLUMNS)
    ).withColumn("features", array_to_vector(col("profile")))
    if len(profiles.select("profile").distinct().take(2)) < 2:
        return profiles.selectExpr(
            *COUNTY_KEY_COLUMNS, "tornadoes", "0 AS cluster", "0D AS distance"
        )

    model = KMeans(
        k=n_clusters, seed=1, tol=0.0, maxIter=100, predictionCol="cluster"
    ).fit(profiles)
    assignments = model.transform(profiles)
    centroids = assignments.groupBy("cluster").agg(
        array(*(expr(f"avg(profile[{month - 1}])") for month in MONTHS)).alias("mean")
    )
    distance_sql = "sqrt(aggregate(zip_with(profile, mean, (a, b) -> pow(a - b, 2)), 0D, (sum, square) -> sum + square))"
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        *COUNTY_KEY_COLUMNS, "tornadoes", "cluster", f"{distance_sql} AS distance"
    )
