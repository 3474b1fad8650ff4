"""Impact metrics for confirmed tornadoes: casualties, damage and path size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    get,
    isnull,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from stormledger.functions.events import IS_CONFIRMED, IS_DATED_CONFIRMED, local_decade
from stormledger.functions.numbers import positive_or_null
from stormledger.operators.percentiles import exact_percentiles
from stormledger.sources.scratch import materialize

LOSS_COLUMNS = ("injuries", "fatalities", "property_damage_usd", "crop_damage_usd")
SEVERITY_COLUMNS = ("fatalities", "injuries", "property_damage_usd")
BUCKETS_PER_RANK = 4
SIZE_MEASURES = ("property_damage_usd", "path_length_miles", "path_width_yards")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def build_impact_cube(events: DataFrame) -> DataFrame:
    """Aggregate losses by state, decade and intensity class with all subtotals; rolled-up dimensions are null.

    Events are pre-aggregated at the finest grain so that the cube doesn't expand each event into eight rows.
    """
    dimensions = ("state", "decade", "intensity_class")
    measures = ("tornadoes", *LOSS_COLUMNS, "damage_known")
    base_totals = (
        events.filter(
            f"{IS_DATED_CONFIRMED} AND state IS NOT NULL AND intensity_class IS NOT NULL"
        )
        .withColumn("decade", local_decade())
        .groupBy(*dimensions)
        .agg(
            count("*").alias("tornadoes"),
            *(F.sum(name).alias(name) for name in LOSS_COLUMNS),
            count("property_damage_usd").alias("damage_known"),
        )
    )
    return base_totals.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _prune_top_n_candidates(
    events: DataFrame, group_columns: list[str], top_n: int
) -> DataFrame:
    """Drop rows that cannot rank among their group's ``top_n`` most severe event keys.

    Keys are hashed into buckets. If ``top_n`` buckets each reach a fatality threshold, so do at least
    ``top_n`` distinct keys, and no row below that threshold can outrank them.
    """
    fatalities = expr("coalesce(double(fatalities), double('-inf'))")
    bucket = pmod(xxhash64("event_key"), lit(BUCKETS_PER_RANK * top_n))
    thresholds = (
        events.groupBy(*group_columns, bucket)
        .agg(F.max(fatalities).alias("deaths"))
        .groupBy(group_columns)
        .agg(get(sort_array(collect_list("deaths"), asc=False), top_n - 1).alias("bar"))
    )
    return events.join(materialize(thresholds), group_columns).filter(
        isnull("bar") | (fatalities >= col("bar"))
    )


def rank_worst_events(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` event keys per state and decade, ranked by fatalities, then injuries, then damage.

    Spark applies the rank limit in each task before the window's shuffle, which avoids shuffling entire groups.
    """
    group_columns = ["state", "decade"]
    severity_order = [*map(desc_nulls_last, SEVERITY_COLUMNS), "event_key"]
    candidates = events.filter(
        f"{IS_DATED_CONFIRMED} AND state IS NOT NULL AND event_key IS NOT NULL"
    )
    return (
        _prune_top_n_candidates(
            candidates.withColumn("decade", local_decade()), group_columns, top_n
        )
        .groupBy(*group_columns, "event_key")
        .agg(F.max(struct(*SEVERITY_COLUMNS)).alias("worst"))
        .select(*group_columns, "event_key", "worst.*")
        .withColumn(
            "impact_rank",
            row_number().over(
                Window.partitionBy(group_columns).orderBy(severity_order)
            ),
        )
        .filter(col("impact_rank") <= top_n)
        .select(*group_columns, "impact_rank", "event_key", *SEVERITY_COLUMNS)
    )


def _unpivot_positive_measures(
    events: DataFrame, key: str, *measures: str
) -> DataFrame:
    """Unpivot ``measures`` into (``key``, ``measure``, ``value``) rows, keeping only finite positive values."""
    values = [positive_or_null(name).cast("double").alias(name) for name in measures]
    return events.unpivot([key], values, "measure", "value").filter(
        f"{key} IS NOT NULL AND value IS NOT NULL"
    )


def compute_intensity_profile(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each rating's share of tornadoes within its scale, and exact path length and width percentiles."""
    confirmed = events.filter(IS_CONFIRMED)
    path_sizes = _unpivot_positive_measures(
        confirmed, "rating_code", "path_length_miles", "path_width_yards"
    )

    def pivot_percentile(percentile: str, measure: str, alias: str) -> Column:
        return expr(
            f"max({percentile}) FILTER (WHERE measure = '{measure}') AS {alias}"
        )

    percentiles = (
        exact_percentiles(
            path_sizes, ["rating_code", "measure"], "value", p50=0.5, p90=0.9
        )
        .groupBy("rating_code")
        .agg(
            pivot_percentile("p50", "path_length_miles", "median_length_miles"),
            pivot_percentile("p90", "path_length_miles", "p90_length_miles"),
            pivot_percentile("p50", "path_width_yards", "median_width_yards"),
        )
    )
    return (
        ratings.join(confirmed.groupBy("rating_code").count(), "rating_code", "left")
        .selectExpr("rating_code", "scale_system", "coalesce(count, 0) AS tornadoes")
        .withColumn(
            "share_of_scale",
            try_divide(
                "tornadoes", F.sum("tornadoes").over(Window.partitionBy("scale_system"))
            ),
        )
        .join(percentiles, "rating_code", "left")
    )


def compute_approx_quantiles(
    events: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate damage and path size quantiles by state in a single pass, using mergeable sketches."""
    quantiles = percentile_approx("value", list(QUANTILES.values()), accuracy)
    return (
        _unpivot_positive_measures(events.filter(IS_CONFIRMED), "state", *SIZE_MEASURES)
        .groupBy("state", "measure")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
