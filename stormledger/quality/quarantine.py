"""Quarantine invalid events so that a few bad rows don't block a whole release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stormledger.functions.events import IS_CONFIRMED, IS_PRELIMINARY
from stormledger.publishing.payloads import IS_PUBLISHABLE
from stormledger.quality import event_rules
from stormledger.quality.checks import any_rule_violated, violated_rule_names
from stormledger.schemas import EVENTS, STRING, struct, types_of
from stormledger.sources.scratch import materialize
from stormledger.sources.tables import PartitionSpec, Table

# Quarantine rules that don't depend on the cutoff.
QUARANTINE_RULES = {
    "missing_value": " OR ".join(
        f"{column} IS NULL" for column in event_rules.REQUIRED_COLUMNS
    ),
    "negative_casualties": " OR ".join(
        f"{column} < 0" for column in event_rules.CASUALTY_COLUMNS
    ),
    "outside_domain": any_rule_violated(event_rules.DOMAIN_RULES),
    "report_with_findings": any_rule_violated(event_rules.UNSET_RULES),
    "unpublishable": f"NOT ({IS_PUBLISHABLE})",
    "repeated_key": "key_uses > 1",
}


def with_quarantine_reasons(events: DataFrame) -> DataFrame:
    """Add comma-separated quarantine ``reasons`` to each row. Rows with no reasons pass all event tests.

    The cutoff is computed from valid confirmed rows only, so one invalid event can't supersede all the reports.
    """
    key_counts = (
        events.filter("event_key IS NOT NULL")
        .groupBy("event_key")
        .agg(count("*").alias("key_uses"))
    )
    with_key_counts = events.join(
        materialize(key_counts.filter("key_uses > 1")), "event_key", "left"
    )
    valid_confirmed = with_key_counts.filter(
        f"{IS_CONFIRMED} AND ({any_rule_violated(QUARANTINE_RULES)}) IS NOT TRUE"
    )
    rules = QUARANTINE_RULES | {
        "before_cutoff": f"{IS_PRELIMINARY} AND occurred_at_utc <= cutoff"
    }
    with_cutoff = with_key_counts.withColumn(
        "cutoff", valid_confirmed.agg(F.max("occurred_at_utc")).scalar()
    )
    return with_cutoff.select(
        *EVENTS.names, violated_rule_names(rules).alias("reasons")
    )


class Quarantine:
    """Stores events in valid (``sound``) and quarantined (``held``) partitions. No row is modified or dropped."""

    def __init__(self, spark: SparkSession, path: str):
        partition_spec = PartitionSpec(
            "part", "IF(reasons = '', 'sound', 'held')", rebalance=False
        )
        self.table = Table(
            spark, path, struct(**types_of(EVENTS), reasons=STRING), partition_spec
        )

    def screen(self, events: DataFrame) -> None:
        """Validate ``events`` and overwrite both partitions with the result."""
        self.table.replace(with_quarantine_reasons(events))

    def sound(self) -> DataFrame:
        return self.table.read(["sound"]).drop("reasons")

    def held(self) -> DataFrame:
        return self.table.read(["held"])
