"""Warehouse tables and the steps that load them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stormledger import schemas
from stormledger.ingest.reports import ReportWindow, raw_preliminary
from stormledger.operators.concurrency import run_concurrently
from stormledger.settings import Settings
from stormledger.sources.commits import Commit
from stormledger.sources.scratch import scratch_folder
from stormledger.sources.tables import BY_LOCAL_YEAR, PartitionSpec, Table
from stormledger.warehouse import marts
from stormledger.warehouse.catalog import Catalog
from stormledger.warehouse.fact import event_fact
from stormledger.warehouse.staging import (
    confirmed_cutoff,
    staged_confirmed,
    staged_preliminary,
)


class CataloguedTable(Table):
    """A table that updates its catalog entries, if any, after each commit."""

    def __init__(
        self,
        catalog: Catalog,
        name: str,
        schema: StructType,
        layout: PartitionSpec | None = None,
    ):
        super().__init__(catalog.spark, catalog.folder / name, schema, layout)
        self.catalog = catalog

    def superseded_folders(self) -> list[str]:
        """Return superseded directories, excluding those the catalog still references.

        The catalog can be stale if a job stopped between committing and updating its catalog entry.
        """
        in_use = self.catalog.folders_in_use()
        return [
            path
            for path in super().superseded_folders()
            if not any(folder in path for folder in in_use)
        ]

    def _commit(
        self, target: str, base: Commit, retained: dict[str, list[str]], metadata: dict
    ) -> None:
        super()._commit(target, base, retained, metadata)
        self.catalog.follow(self)


class Warehouse:
    """Tables stored under ``path`` or a new scratch directory. Each step overwrites whole tables and is safe to rerun."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or scratch_folder(spark, "warehouse")
        self.catalog = Catalog(spark, self.path, self.mart_tables, self.staging_views)
        self.raw_confirmed = CataloguedTable(
            self.catalog, "raw_confirmed", schemas.RAW_CONFIRMED
        )
        self.raw_preliminary = CataloguedTable(
            self.catalog, "raw_preliminary", schemas.RAW_PRELIMINARY
        )
        self.dim_intensities = CataloguedTable(
            self.catalog, "dim_intensities", schemas.INTENSITIES
        )
        self.fct_events = CataloguedTable(
            self.catalog, "fct_events", schemas.EVENTS, BY_LOCAL_YEAR
        )
        self.agg_annual = CataloguedTable(self.catalog, "agg_annual", schemas.ANNUAL)
        self.agg_county = CataloguedTable(self.catalog, "agg_county", schemas.COUNTY)
        self.agg_monthly = CataloguedTable(self.catalog, "agg_monthly", schemas.MONTHLY)
        self._cutoffs: dict[int, datetime | None] = {}

    def table(
        self, name: str, schema: StructType, layout: PartitionSpec | None = None
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema, layout)

    def mart_tables(self) -> dict[str, Table]:
        return {
            "dim_intensities": self.dim_intensities,
            "fct_events": self.fct_events,
            "agg_annual": self.agg_annual,
            "agg_county": self.agg_county,
            "agg_monthly": self.agg_monthly,
        }

    def tables(self) -> dict[str, Table]:
        return {
            "raw_confirmed": self.raw_confirmed,
            "raw_preliminary": self.raw_preliminary,
            **self.mart_tables(),
        }

    def staging_views(self) -> dict[str, DataFrame]:
        """Return both raw feeds conformed to the event schema. Staging views are never materialized."""
        return {
            "stg_confirmed": staged_confirmed(self.raw_confirmed.read()),
            "stg_preliminary": staged_preliminary(self.raw_preliminary.read()),
        }

    def relations(self) -> dict[str, DataFrame]:
        """Return the current contents of every table and view, keyed by name."""
        return {
            name: table.read() for name, table in self.tables().items()
        } | self.staging_views()

    def cutoff(self) -> datetime | None:
        """Return the raw confirmed table's latest UTC timestamp. The single-column scan is cached per table version."""
        version = self.raw_confirmed.version()
        if version not in self._cutoffs:
            self._cutoffs[version] = confirmed_cutoff(self.raw_confirmed.read())
        return self._cutoffs[version]

    def load_reports(self, feed: DataFrame, settings: Settings) -> None:
        """Overwrite the raw preliminary table with the reports in this run's report window."""
        self.raw_preliminary.replace(
            raw_preliminary(
                feed, ReportWindow.of_run(self.cutoff(), settings), settings
            )
        )

    def fact(self, ratings: DataFrame) -> DataFrame:
        """Build the event fact DataFrame from the current raw tables."""
        return event_fact(*self.staging_views().values(), ratings, self.cutoff())

    def build_marts(self, ratings: DataFrame) -> None:
        """Rebuild the dimension, the fact table and the three aggregates from the raw tables."""
        fact = self.fact(ratings)
        run_concurrently(
            self.spark,
            lambda: self.fct_events.replace(fact),
            lambda: self.dim_intensities.replace(ratings),
        )
        events = self.fct_events.read()
        run_concurrently(
            self.spark,
            lambda: self.agg_annual.replace(marts.annual_counts(events)),
            lambda: self.agg_county.replace(marts.aggregate_county_impact(events)),
            lambda: self.agg_monthly.replace(marts.monthly_seasonality(events)),
        )
