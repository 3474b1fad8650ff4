"""Historical baseline extract: decades of national files filtered to cohort tornadoes and stored as gzip CSV."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stormledger.errors import DataNotFoundError, OverlappingYearsError
from stormledger.functions.cohorts import COHORT_STATES
from stormledger.functions.times import UTC_OFFSET
from stormledger.ingest.confirmed import EVENT_TYPE, select_cohort_tornadoes
from stormledger.ingest.listing import (
    FilesByYear,
    file_year,
    is_from_files,
    select_files_by_year,
    require_files,
)
from stormledger.operators.concurrency import run_concurrently
from stormledger.schemas import (
    BIGINT,
    CONFIRMED_FIELDS,
    INT,
    STRING,
    struct,
    string_fields,
)
from stormledger.settings import Settings, year_range
from stormledger.sources.commits import Commit, VersionedFolder
from stormledger.sources.literals import literal_table

HEADERS = [field.upper() for field in CONFIRMED_FIELDS]

# Standard CSV that round-trips values unchanged. By default Spark would trim values, escape with a
# backslash, rewrite embedded line breaks and drop NUL characters.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "quoteAll": True,
    "compression": "gzip",
}


class BaselineExtract:
    """The baseline extract and its manifest. The manifest is the commit record, so the two stay consistent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def build(
        self,
        listing: DataFrame,
        details: DataFrame,
        first: int,
        last: int,
        settings: Settings,
        strict: bool = False,
    ) -> None:
        """Overwrite the extract with years ``first`` to ``last``. If ``strict``, raise when a year has no file."""
        self._add_years(
            listing,
            details,
            year_range(first, last),
            settings,
            strict,
            self.folder.latest(),
            kept={},
        )

    def append(
        self,
        listing: DataFrame,
        details: DataFrame,
        first: int,
        last: int,
        settings: Settings,
        strict: bool = False,
    ) -> None:
        """Append years to an existing extract without rewriting its files. Any overlap fails the entire append."""
        years = year_range(first, last)
        base_commit = self._committed()
        if overlap := [year for year in years if year in base_commit.record["years"]]:
            raise OverlappingYearsError(overlap)
        self._add_years(
            listing,
            details,
            years,
            settings,
            strict,
            base_commit,
            kept=base_commit.record,
        )

    def manifest(self) -> dict:
        """Return the stored manifest: source, listing URL, retrieval time, filter, years, file names and counts."""
        return self._committed().record

    def files(self) -> FilesByYear:
        """Return the source file name for each year that has one."""
        return {
            int(year): name for year, name in self.manifest()["filesByYear"].items()
        }

    def manifest_headline(self) -> DataFrame:
        """Return a single-row summary: source, retrieval time, year range, file count and event count."""
        manifest = self.manifest()
        provenance = (manifest["source"], manifest["retrievedAt"])
        years = manifest["years"]
        row = (
            *provenance,
            years[0],
            years[-1],
            len(manifest["filesByYear"]),
            manifest["eventCount"],
        )
        numeric_fields = {
            "first_year": INT,
            "last_year": INT,
            "file_count": INT,
            "event_count": BIGINT,
        }
        return literal_table(
            self.spark,
            [row],
            struct(**string_fields("source", "retrieved_at"), **numeric_fields),
        )

    def manifest_rows(self) -> DataFrame:
        """Return one row per manifest year with its source file, event count and the total across all years."""
        manifest = self.manifest()
        rows = [
            (
                year,
                manifest["filesByYear"].get(str(year)),
                manifest["eventsByYear"][str(year)],
                manifest["eventCount"],
            )
            for year in manifest["years"]
        ]
        schema = struct(
            file_year=INT, file_name=STRING, event_count=BIGINT, total_events=BIGINT
        )
        return literal_table(self.spark, rows, schema)

    def read(self) -> DataFrame:
        """Read the extract as ``file_year`` and the 20 source fields. Empty strings are read as null."""
        reader = self.spark.read.schema(
            struct(**string_fields(*HEADERS), file_year=INT)
        ).options(**CSV_OPTIONS)
        folder_dfs = [
            reader.csv(self.folder / name) for name in self.manifest()["folders"]
        ]
        df = reduce(DataFrame.union, folder_dfs).toDF(*CONFIRMED_FIELDS, "file_year")
        return df.selectExpr("file_year", *CONFIRMED_FIELDS)

    def _committed(self) -> Commit:
        latest = self.folder.latest()
        if not latest.version:
            raise DataNotFoundError(f"there is no manifest in {self.folder.path}")
        if not all(map(self.folder.exists, latest.record["folders"])):
            raise DataNotFoundError(
                f"the extract in {self.folder.path} lacks files that its manifest names"
            )
        return latest

    def _add_years(
        self,
        listing: DataFrame,
        details: DataFrame,
        years: range,
        settings: Settings,
        strict: bool,
        base_commit: Commit,
        kept: dict,
    ) -> None:
        new_files = select_files_by_year(listing, years)
        if strict:
            require_files(new_files, years)
        df = select_cohort_tornadoes(
            details.filter(is_from_files(new_files.values())), fold_case=True
        )
        extract = (
            df.select(*CONFIRMED_FIELDS, file_year())
            .toDF(*HEADERS, "file_year")
            .hint("rebalance", "file_year")
        )
        target = self.folder.new_data_folder()
        _, row_counts = run_concurrently(
            self.spark,
            lambda: extract.write.partitionBy("file_year")
            .options(**CSV_OPTIONS)
            .csv(self.folder / target),
            lambda: dict(df.groupBy("file_name").count().collect()),
        )
        counts = kept.get("eventsByYear", {}) | {
            str(year): row_counts.get(new_files.get(year), 0) for year in years
        }
        all_files = kept.get("filesByYear", {}) | {
            str(year): name for year, name in new_files.items()
        }
        manifest = {
            "source": "Yearly details files of the confirmed storm events feed",
            "sourceIndex": settings.source_index,
            "retrievedAt": settings.clock.isoformat() + UTC_OFFSET,
            "filter": {"eventType": EVENT_TYPE, "states": COHORT_STATES},
            "years": sorted(map(int, counts)),
            "filesByYear": dict(sorted(all_files.items())),
            "eventsByYear": dict(sorted(counts.items())),
            "eventCount": sum(counts.values()),
            "folders": [*kept.get("folders", []), target],
        }
        self.folder.commit(manifest, base_commit)
