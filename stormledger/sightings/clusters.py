"""Spatiotemporal report clustering. One tornado usually has several reports, a few minutes and miles apart."""

from datetime import timedelta

from pyspark.sql import DataFrame

from stormledger.functions.geo import Point
from stormledger.ingest.reports import parse_report_arrivals
from stormledger.operators.proximity import cluster_by_proximity
from stormledger.sources.scratch import materialize

LINK_GAP = timedelta(minutes=10)
LINK_MILES = 3.0


def report_clusters(
    raw_reports: DataFrame, max_gap: timedelta = LINK_GAP, max_miles: float = LINK_MILES
) -> DataFrame:
    """Cluster reports into connected components, linking pairs within ``max_gap`` and ``max_miles``.

    A report without valid coordinates forms a singleton cluster.
    """
    # Time and coordinates are part of the id, so they are identical across all arrivals of a report.
    reports = materialize(
        parse_report_arrivals(raw_reports)
        .selectExpr("report_id AS id", "valid_at AS time", *Point())
        .distinct()
    )
    has_valid_coords = Point().is_usable().eqNullSafe(True)
    singletons = reports.filter(~has_valid_coords).selectExpr(
        "id", "id AS cluster_id", "1L AS cluster_size", "time AS cluster_started_at"
    )
    clustered = cluster_by_proximity(
        reports.filter(has_valid_coords), max_gap, max_miles
    )
    return clustered.unionByName(singletons).withColumnRenamed("id", "report_id")
