"""Manage the rating dimension as a hand-edited CSV seed and restate stored events from it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, isnotnull, struct, when

from stormledger.errors import CheckFailedError
from stormledger.functions.events import IS_CONFIRMED
from stormledger.functions.text import sql_in_list
from stormledger.operators.keyed import latest_per_key
from stormledger.quality.checks import require_no_violations, explode_violations
from stormledger.schemas import EVENTS, INT, INTENSITIES, types_of
from stormledger.sources.csv_files import FolderFiles, header_names
from stormledger.sources.scratch import materialize
from stormledger.sources.tables import PartitionSpec
from stormledger.warehouse.intensity import (
    DEFINITION_RULES,
    SCALES,
    UNRATED,
    validate_dimension,
    with_intensity,
)
from stormledger.warehouse.store import Warehouse

log = logging.getLogger(__name__)

SEED_RULES = {
    "null_code": "rating_code IS NULL",
    "unknown_scale": f"scale_system NOT IN {sql_in_list([*SCALES, UNRATED])}",
    "unreadable_number": "unreadable",
    **DEFINITION_RULES,
}


def write_seed(ratings: DataFrame, path: str) -> None:
    """Export a rating lookup table to a new directory as a single CSV file for manual editing."""
    writer = ratings.select(INTENSITIES.names).coalesce(1).write
    verbatim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "quoteAll": True,
    }
    writer.csv(path, header=True, escape='"', **verbatim_options)


class RatingSeed:
    """A ratings CSV with a header row. Empty values and unparseable numbers become null; whitespace is preserved."""

    def __init__(self, spark: SparkSession, path: str):
        raw = FolderFiles.at(spark, path).records(header_names(INTENSITIES.names))
        int_columns = {
            name: col(name).try_cast(INT)
            for name, dtype in types_of(INTENSITIES).items()
            if dtype == INT
        }
        has_parse_error = greatest(
            *(isnotnull(name) & parsed.isNull() for name, parsed in int_columns.items())
        )
        self._lines = materialize(
            raw.withColumns({"unreadable": has_parse_error, **int_columns})
        )

    def dimension(self) -> DataFrame:
        """Deduplicate the seed by rating code, keeping the last record in the file."""
        return latest_per_key(self._lines, ["rating_code"], "record_number").select(
            INTENSITIES.names
        )

    def faults(self) -> DataFrame:
        """Return the ``rating_code`` and ``rule`` of each row-level violation, duplicate code and missing code."""
        duplicates = (
            self._lines.filter("rating_code IS NOT NULL")
            .groupBy("rating_code")
            .count()
            .filter("count > 1")
        )
        missing = validate_dimension(self.dimension()).filter("is_missing")
        return (
            explode_violations(self._lines, SEED_RULES)
            .select("rating_code", "rule")
            .union(duplicates.selectExpr("rating_code", "'repeated_code'"))
            .union(missing.selectExpr("rating_code", "'missing_code'"))
        )

    def sound_dimension(self) -> DataFrame:
        """Return the dimension, raising ``CheckFailedError`` if the seed has any violations."""
        require_no_violations(self.faults(), "the rating seed")
        return self.dimension()


def restate_events(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Refresh confirmed events' rating columns from the dimension and return all events with an ``is_changed`` flag."""
    rating = struct(*INTENSITIES.names)
    base_events = events.withColumn("_stored", rating).drop(
        *set(INTENSITIES.names) - {"rating_code"}
    )
    new_rating = when(expr(IS_CONFIRMED), rating).otherwise(col("_stored"))
    restated = with_intensity(base_events, dimension).withColumns(
        {name: new_rating[name] for name in INTENSITIES.names}
    )
    return restated.select(
        *EVENTS.names, (rating != col("_stored")).alias("is_changed")
    )


def apply_seed(
    warehouse: Warehouse, events: DataFrame, seed_path: str, strict: bool = False
) -> DataFrame:
    """Overwrite the dimension from a seed and write a restated copy of ``events``, without reloading the feeds.

    Returns the copy read back from storage, with ``is_changed``. Seed violations are logged, or, if ``strict``
    is set, raise ``CheckFailedError`` before anything is written.
    """
    seed = RatingSeed(warehouse.spark, seed_path)
    try:
        require_no_violations(seed.faults(), "the rating seed")
    except CheckFailedError as error:
        if strict:
            raise
        log.warning("%s", error)
    warehouse.dim_intensities.replace(seed.dimension())
    table = warehouse.table(
        "restated_events", EVENTS, PartitionSpec("is_changed", rebalance=False)
    )
    table.replace(restate_events(events, warehouse.dim_intensities.read()))
    changed, unchanged = (
        table.read([partition]).selectExpr("*", f"{partition} AS is_changed")
        for partition in ("true", "false")
    )
    return changed.union(unchanged)
