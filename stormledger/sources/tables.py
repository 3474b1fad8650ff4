"""Parquet tables with a declared schema and atomic overwrite, append and partition overwrite."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from stormledger.errors import Refusal
from stormledger.schemas import enforce_schema
from stormledger.sources.commits import DATA_FOLDER, Commit, VersionedFolder
from stormledger.sources.literals import literal_table

WHOLE_TABLE = "*"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionSpec(NamedTuple):
    """Partitions a table into ``<name>=<value>`` folders by a SQL expression with low-cardinality, path-safe values.

    Without an expression, the input must supply the value in an extra column called ``name``. ``rebalance`` writes
    one file per small partition and splits large ones across tasks; a handful of values don't need that shuffle.
    """

    name: str
    expression: str | None = None
    rebalance: bool = True


BY_LOCAL_YEAR = PartitionSpec("year", "year(occurred_at)")


def _partition_names(values: Iterable) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in values}


class Table:
    """A versioned Parquet table. Every write validates column names and types first and commits atomically.

    ``notes`` hold small JSON metadata, such as the loaded files or the last batch ID. They are committed
    together with the data, so the two stay consistent if a job is interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionSpec | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.layout = layout
        self.folder = VersionedFolder(spark, path)

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self.folder.latest().version

    def notes(self) -> dict:
        return self.folder.latest().record.get("notes", {})

    def locations(self) -> dict[str, list[str]]:
        """Return each partition's Parquet folders in the current version."""
        partitions = self.folder.latest().record.get("partitions", {})
        return {
            value: [self.folder / name for name in names]
            for value, names in partitions.items()
        }

    def superseded_folders(self) -> list[str]:
        """Return the folders that belong only to older versions or interrupted writes.

        This class never deletes them. They are safe to remove once no job is writing or reading an older version.
        """
        data_folders = [
            f"{DATA_FOLDER}/{name}" for name in self.folder.names(DATA_FOLDER)
        ]
        if self.layout:
            data_folders = [
                f"{parent}/{name}"
                for parent in data_folders
                for name in self.folder.names(parent)
            ]
        active_paths = {path for paths in self.locations().values() for path in paths}
        return [
            self.folder / name
            for name in data_folders
            if self.folder / name not in active_paths
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes don't affect the result."""
        locations = self.locations()
        selected_partitions = (
            locations if partitions is None else sorted(_partition_names(partitions))
        )
        paths = [
            path for value in selected_partitions for path in locations.get(value, [])
        ]
        return (
            self._scan(paths) if paths else literal_table(self.spark, [], self.schema)
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [
            row[0]
            for row in df.selectExpr(self.layout.expression or self.layout.name)
            .distinct()
            .collect()
        ]

    def replace(
        self,
        df: DataFrame,
        notes: dict | None = None,
        then: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the table's data with ``df`` and its metadata with ``notes``.

        ``then`` receives the written rows without recomputing them, and returns rows to append in the same commit.
        """
        base_commit = self.folder.latest()
        target = self.folder.new_data_folder()
        self._writer(df).parquet(self.folder / target)
        if then:
            self._writer(then(self._scan([self.folder / target]))).mode(
                "append"
            ).parquet(self.folder / target)
        self._commit(target, base_commit, {}, notes or {})

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        """Append rows without deduplicating, creating the table if it doesn't exist."""
        self.replace_partitions(df, [], notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable, notes: dict | None = None
    ) -> None:
        """Drop the given partitions and append ``df``. Existing files in other partitions are unchanged."""
        base_commit = self.folder.latest()
        if any(
            base_commit.record.get(name, value) != value
            for name, value in self._definition().items()
        ):
            raise Refusal(
                f"{self.folder.path} has other columns or partitions, so it can only be replaced whole"
            )
        dropped = _partition_names(partitions)
        retained = {
            value: names
            for value, names in base_commit.record.get("partitions", {}).items()
            if value not in dropped
        }
        target = self.folder.new_data_folder()
        self._writer(df).parquet(self.folder / target)
        self._commit(
            target,
            base_commit,
            retained,
            base_commit.record.get("notes", {}) | (notes or {}),
        )

    def _definition(self) -> dict:
        return {
            "columns": self.schema.simpleString(),
            "layout": self.layout and self.layout.name,
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _commit(
        self,
        target: str,
        base_commit: Commit,
        retained: dict[str, list[str]],
        notes: dict,
    ) -> None:
        if self.layout:
            added = {
                entry.partition("=")[2]: f"{target}/{entry}"
                for entry in self.folder.names(target)
            }
        else:
            added = {WHOLE_TABLE: target}
        partitions = retained | {
            value: [*retained.get(value, []), name] for value, name in added.items()
        }
        self.folder.commit(
            {**self._definition(), "partitions": partitions, "notes": notes},
            base_commit,
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.layout is None:
            return enforce_schema(df, self.schema).write
        name, expression, rebalance = self.layout
        if expression:
            output_df = enforce_schema(df, self.schema).withColumn(
                name, expr(expression)
            )
        else:
            output_df = enforce_schema(df, self.schema, name)
        return (
            output_df.hint("rebalance", name) if rebalance else output_df
        ).write.partitionBy(name)
