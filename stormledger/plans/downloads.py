"""Ingest daily downloads and publish the site in one run. Invalid events are quarantined and don't block the release."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stormledger.ingest.confirmed import raw_confirmed
from stormledger.plans.landing import land
from stormledger.publishing.audit import validate_site
from stormledger.publishing.site import Site
from stormledger.quality.quarantine import Quarantine
from stormledger.settings import Settings
from stormledger.sources.csv_files import CsvFiles
from stormledger.sources.inputs import read_inputs
from stormledger.warehouse.store import Warehouse


class Downloads(NamedTuple):
    """The available source files, which may include previously landed ones, and an optional new rating lookup."""

    confirmed: CsvFiles
    reports: CsvFiles
    ratings: DataFrame | None = None


def publish_downloads(
    spark: SparkSession,
    downloads: Downloads,
    store_dir: str,
    site_dir: str,
    settings: Settings,
) -> Quarantine:
    """Land new files in ``store_dir``, fully rebuild the fact table, publish its valid events, and audit the site.

    Every confirmed file is loaded, so this suits an append-only feed; use the daily refresh for a feed that
    restates whole years. The result depends only on the set of landed files, so runs are idempotent.
    """
    data_dir = f"{store_dir}/data"
    land(
        spark,
        downloads.confirmed,
        downloads.reports,
        data_dir,
        settings,
        downloads.ratings,
    )
    details, reports, ratings = read_inputs(
        spark, data_dir, "storm_details", "storm_reports", "intensity_ratings"
    )

    warehouse = Warehouse(spark, f"{store_dir}/warehouse")
    quarantine = Quarantine(spark, f"{store_dir}/events")
    warehouse.raw_confirmed.replace(raw_confirmed(details, settings))
    warehouse.load_reports(reports, settings)
    quarantine.screen(warehouse.fact(ratings))

    valid_df = quarantine.sound()
    Site(spark, site_dir).release(
        valid_df, settings.clock, settings.shard_budget, allow_empty=True
    )
    if not valid_df.isEmpty():
        validate_site(spark, site_dir, settings.shard_budget)
    return quarantine
