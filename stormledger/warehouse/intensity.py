"""Tornado intensity ratings. Ratings are never converted between the F scale and its successor, the EF scale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from stormledger.functions.text import sql_in_list
from stormledger.schemas import INTENSITIES, STRING, struct
from stormledger.sources.literals import literal_table

UNRATED = "Unknown"
SCALES = ("F", "EF")
RATED_CODES = tuple(f"{scale}{value}" for scale in SCALES for value in range(6))
RATING_CODES = (*RATED_CODES, UNRATED)

# Published wind speed ranges (mph) and intensity classes, indexed by rating value 0-5.
WIND_BANDS = {
    "F": ((40, 72), (73, 112), (113, 157), (158, 206), (207, 260), (260, 318)),
    "EF": ((65, 85), (86, 110), (111, 135), (136, 165), (166, 200), (201, None)),
}
INTENSITY_CLASSES = ("Weak", "Weak", "Strong", "Strong", "Violent", "Violent")

# Predicates that flag an invalid rating definition. Overlapping wind bands and nulls are not violations.
DEFINITION_RULES = {
    "value_off_scale": f"scale_system IN {sql_in_list(SCALES)} AND rating_value NOT BETWEEN 0 AND 5",
    "unrated_with_value": f"scale_system = '{UNRATED}' AND rating_value IS NOT NULL",
    "negative_wind": "wind_estimate_low_mph < 0",
    "reversed_winds": "wind_estimate_high_mph < wind_estimate_low_mph",
}


def build_default_ratings(spark: SparkSession) -> DataFrame:
    """Build the default rating lookup table for a new data directory."""
    rated_rows = [
        (
            f"{scale}{value}",
            scale,
            value,
            INTENSITY_CLASSES[value],
            *band,
            f"{scale}-scale winds are inferred from damage.",
        )
        for scale, bands in WIND_BANDS.items()
        for value, band in enumerate(bands)
    ]
    unrated_row = (
        UNRATED,
        UNRATED,
        None,
        UNRATED,
        None,
        None,
        "Without a rating there is no wind estimate.",
    )
    return literal_table(spark, [*rated_rows, unrated_row], INTENSITIES)


def normalize_rating(column: str) -> Column:
    """Normalize a rating to one of the twelve F/EF codes. Any other value, including null, becomes ``Unknown``."""
    code = f"upper(trim({column}))"
    return expr(f"IF({code} IN {sql_in_list(RATED_CODES)}, {code}, '{UNRATED}')")


def get_usable_definitions(dimension: DataFrame) -> DataFrame:
    """Return the rows a normalized rating can match: at most 13, regardless of the dimension's size."""
    return dimension.filter(f"rating_code IN {sql_in_list(RATING_CODES)}").selectExpr(
        *INTENSITIES.names
    )


def with_intensity(
    events: DataFrame, dimension: DataFrame, rating_column: str = "rating_code"
) -> DataFrame:
    """Replace ``rating_column`` with the seven dimension columns, which are all null for unmatched codes."""
    normalized = events.withColumn("_code", normalize_rating(rating_column)).drop(
        rating_column
    )
    return normalized.join(
        broadcast(get_usable_definitions(dimension)),
        expr("_code = rating_code"),
        "left",
    ).drop("_code")


def validate_dimension(dimension: DataFrame) -> DataFrame:
    """Return every defined or expected rating code with ``is_missing`` and ``is_invalid`` flags."""
    expected = literal_table(
        dimension.sparkSession, zip(RATING_CODES), struct(rating_code=STRING)
    )
    any_violation = " OR ".join(f"({rule})" for rule in DEFINITION_RULES.values())
    return (
        dimension.withColumn("_defined", lit(True))
        .join(expected, "rating_code", "full")
        .selectExpr(
            *INTENSITIES.names,
            "_defined IS NULL AS is_missing",
            f"({any_violation}) IS TRUE AS is_invalid",
        )
    )
