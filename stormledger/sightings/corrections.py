"""Correction detection. Editing a remark gives a report a new id, so one sighting can be counted several times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, sha2, struct, to_json, unhex

from stormledger.ingest.reports import (
    IDENTITY_FIELDS,
    normalize_identity_fields,
    parse_report_arrivals,
)
from stormledger.operators.keyed import with_group_totals
from stormledger.operators.ordering import running_aggregate
from stormledger.sources.scratch import materialize

CORRECTION_KEY_FIELDS = tuple(field for field in IDENTITY_FIELDS if field != "remark")


def find_corrections(raw_reports: DataFrame) -> DataFrame:
    """Return reports that differ only by remark, versioned by first arrival, with the current version's id."""
    correction_key = unhex(
        sha2(to_json(normalize_identity_fields(CORRECTION_KEY_FIELDS)), 256)
    )
    first_arrivals = materialize(
        parse_report_arrivals(raw_reports, family=correction_key)
        .groupBy("report_id")
        .agg(F.min(struct("arrival_seq", "fetched_at", "family")).alias("first"))
        .select("report_id", "first.*")
    )
    aggregates = {
        "version_count": count("*"),
        "current_report_id": max_by("report_id", "arrival_seq"),
    }
    versions = with_group_totals(
        first_arrivals, ["family"], "version_count > 1", **aggregates
    )
    versions = versions.withColumn("version", lit(1))
    return running_aggregate(
        versions, ["family"], ["arrival_seq"], "version", F.sum
    ).selectExpr(
        "report_id",
        "current_report_id",
        "int(version) AS version",
        "int(version_count) AS version_count",
        "fetched_at AS first_fetched_at",
    )
