"""Annual, county and monthly aggregates of the event table. Empty groups are omitted, not zero-filled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, month

from stormledger.functions.cohorts import REGION_FLAGS, region_names_from_flags
from stormledger.functions.events import IS_CONFIRMED, local_year, status_counts


def explode_regions(events: DataFrame) -> DataFrame:
    """Explode each event into one row per ``region`` it belongs to, in a single scan."""
    return events.withColumn("region", explode(region_names_from_flags())).filter(
        "region IS NOT NULL"
    )


def annual_counts(events: DataFrame, region: str = "alabama") -> DataFrame:
    """Count a region's events by local year. Undated events are grouped under a null year."""
    return (
        events.filter(REGION_FLAGS[region])
        .groupBy(local_year().alias("year"))
        .agg(*status_counts())
    )


def aggregate_county_impact(events: DataFrame, region: str = "alabama") -> DataFrame:
    """Aggregate a region's counts, confirmed injuries and highest confirmed rating by unnormalized county name.

    Ties between the two scales are broken by the greater code, so F3 ranks above EF3. Pre-aggregating by
    rating lets Spark hash-aggregate the events; taking the max of a struct directly would force a sort.
    """
    count_columns = [
        "confirmed_tornadoes",
        "preliminary_tornado_reports",
        "significant_tornadoes",
        "injuries",
    ]
    has_confirmed_rating = "confirmed_tornadoes > 0 AND rating_value IS NOT NULL AND rating_code IS NOT NULL"
    return (
        events.filter(REGION_FLAGS[region])
        .groupBy("state", "county", "rating_value", "rating_code")
        .agg(
            *status_counts(),
            expr(f"sum(injuries) FILTER (WHERE {IS_CONFIRMED}) AS injuries"),
        )
        .groupBy("state", "county")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            expr(
                f"max(IF({has_confirmed_rating}, struct(rating_value, rating_code), NULL)).rating_code AS max_rating"
            ),
        )
    )


def monthly_seasonality(events: DataFrame) -> DataFrame:
    """Count events by region and local calendar month across all years."""
    return (
        explode_regions(events)
        .groupBy("region", month("occurred_at").alias("month_number"))
        .agg(*status_counts())
        .selectExpr(
            "region",
            "month_number",
            "monthname(make_date(2000, month_number, 1)) AS month",
            "* EXCEPT (region, month_number)",
        )
    )
