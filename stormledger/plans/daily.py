"""Daily full refresh: rebuild all tables from the landed feeds, run data quality checks, and publish if they pass."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from stormledger.errors import CheckFailedError, ReleaseRejectedError
from stormledger.ingest.baseline import BaselineExtract
from stormledger.ingest.confirmed import raw_confirmed
from stormledger.ingest.listing import (
    is_from_files,
    select_files_by_year,
    require_past_files,
)
from stormledger.publishing.site import Site
from stormledger.quality.suite import QualityReport
from stormledger.settings import DEFAULTS, Settings
from stormledger.sources.inputs import Feeds
from stormledger.warehouse.store import Warehouse


class RefreshResult(NamedTuple):
    """Outcome of a refresh. ``held_back`` is the reason publishing was blocked, or None if it succeeded."""

    warehouse: Warehouse
    site: Site
    held_back: str | None


def _confirmed_sources(
    feeds: Feeds, settings: Settings, strict: bool, extract: BaselineExtract | None
) -> tuple[DataFrame, DataFrame]:
    """Return the source records split into baseline years and all other years."""
    files_by_year = select_files_by_year(feeds.listing, settings.years)
    if extract:
        baseline_files = extract.files()
    else:
        baseline_files = {
            year: name
            for year, name in files_by_year.items()
            if year <= settings.last_baseline_year
        }
    if strict:
        require_past_files(files_by_year | baseline_files, settings)
    non_baseline_df = feeds.details.filter(
        is_from_files(
            name for year, name in files_by_year.items() if year not in baseline_files
        )
    )
    return (
        extract.read()
        if extract
        else feeds.details.filter(is_from_files(baseline_files.values()))
    ), non_baseline_df


def refresh(
    feeds: Feeds,
    warehouse: Warehouse,
    settings: Settings,
    strict: bool = False,
    extract: BaselineExtract | None = None,
) -> RefreshResult:
    """Run a full refresh. Failed quality checks block publishing, but the tables are still updated.

    The first step overwrites the raw confirmed table, so it is safe to rerun after an interruption at any
    point. ``strict`` fails fast if a past year has no file. If ``extract`` is given, the years it covers
    are read from it, so their national files do not need to be retained.
    """
    baseline_df, non_baseline_df = _confirmed_sources(feeds, settings, strict, extract)
    warehouse.raw_confirmed.replace(raw_confirmed(baseline_df, settings))
    warehouse.raw_confirmed.append(raw_confirmed(non_baseline_df, settings))
    warehouse.load_reports(feeds.reports, settings)
    warehouse.build_marts(feeds.ratings)

    report = QualityReport(warehouse)
    site = Site(warehouse.spark, f"{warehouse.path}/site")
    report.run(feeds.ratings)
    try:
        report.require_pass()
        site.release(warehouse.fct_events.read(), settings.clock, settings.shard_budget)
    except (CheckFailedError, ReleaseRejectedError) as error:
        return RefreshResult(warehouse, site, str(error))
    return RefreshResult(warehouse, site, None)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Rebuild, validate and publish. Return Alabama's annual counts and whether the site was updated."""
    result = refresh(
        Feeds.read(spark, data_dir), Warehouse(spark, output_dir), settings, strict
    )
    annual_df = result.warehouse.agg_annual.read()
    return annual_df.withColumn("published", lit(result.held_back is None)).orderBy(
        asc_nulls_last("year")
    )
