"""Place name analytics: approximate distinct counts and frequent items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trim,
    unix_date,
    upper,
    when,
    xxhash64,
)

from stormledger.functions.events import IS_DATED_CONFIRMED, local_decade
from stormledger.functions.text import normalize_place_name

# 2^14 registers give a standard error under 1%, with near-exact counts at low cardinality.
SKETCH_LOG_REGISTERS = 14
FREQUENT_ITEM_MIN_SHARE = 0.002


def distinct_places(events: DataFrame) -> DataFrame:
    """Estimate distinct places and tornado days by state and decade, with subtotals and a grand total.

    Totals merge the finest-grain HyperLogLog sketches, so a place that appears in two decades counts once.
    """
    has_place_name = expr("trim(county) != '' AND trim(begin_location) != ''")
    sketch_inputs = {
        "distinct_places": when(
            has_place_name,
            xxhash64(
                "state",
                normalize_place_name("county"),
                normalize_place_name("begin_location"),
            ),
        ),
        "distinct_days": unix_date(col("occurred_at").cast("date")),
    }
    return (
        events.filter(f"{IS_DATED_CONFIRMED} AND state IS NOT NULL")
        .groupBy("state", local_decade().alias("decade"))
        .agg(
            count("*").alias("tornadoes"),
            *(
                hll_sketch_agg(value, SKETCH_LOG_REGISTERS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .cube("state", "decade")
        .agg(
            F.sum("tornadoes").alias("tornadoes"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def frequent_places(
    details: DataFrame, min_share: float = FREQUENT_ITEM_MIN_SHARE
) -> DataFrame:
    """Return places that account for at least ``min_share`` of the source rows with a place name.

    Exact counts are cheap because partial aggregation means each task shuffles only one row per place.
    """
    place_columns = ("state", "cz_name", "begin_location")
    counts = (
        details.filter(
            " AND ".join(f"trim({column}) != ''" for column in place_columns)
        )
        .groupBy(*(upper(trim(column)).alias(column) for column in place_columns))
        .agg(count("*").alias("estimated_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(col("estimated_rows") / col("total_rows") >= min_share)
