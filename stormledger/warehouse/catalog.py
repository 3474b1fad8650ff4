"""Register warehouse tables and views in the Spark catalog, attach descriptions, and keep the entries up to date."""

import re
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from stormledger.errors import Refusal
from stormledger.functions.text import sql_text
from stormledger.sources.commits import DATA_FOLDER
from stormledger.sources.files import Folder
from stormledger.sources.tables import Table
from stormledger.warehouse.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS

DATABASE = "stormledger"
REGISTRATIONS_DIR = "databases"
OWNER_PROPERTY = "stormledger.folder"


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


class Catalog:
    """Manages a warehouse's catalog entries: external tables for marts and temporary views for staged feeds.

    Registered databases are recorded in the warehouse folder, so any job that later writes a table also
    updates its catalog location with a single ``ALTER TABLE``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        get_tables: Callable[[], Mapping[str, Table]],
        get_views: Callable[[], Mapping[str, DataFrame]],
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._tables = get_tables
        self._views = get_views

    def register(self, database: str = DATABASE) -> None:
        """Register the staged feeds and built marts. Entries owned by another warehouse are repointed to this one."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {sql_text(self.folder.path)}"
        )
        self.folder.make(f"{REGISTRATIONS_DIR}/name={database}")
        for name, table in self._tables().items():
            if not self.spark.catalog.tableExists(_quote_identifier(database, name)):
                self._create(
                    _quote_identifier(database, name), table, TABLE_DESCRIPTIONS[name]
                )
            elif self._owner(_quote_identifier(database, name)):
                self._point(_quote_identifier(database, name), table)
            else:
                raise Refusal(
                    f"{_quote_identifier(database, name)} exists and is not an external table of a warehouse"
                )
        self._define_views()

    def follow(self, updated_table: Table) -> None:
        """Refresh any catalog entries backed by ``updated_table``."""
        registered_tables = self._names()
        for name in (
            name for name, table in registered_tables.items() if table is updated_table
        ):
            self._point(name, updated_table)
        if registered_tables and updated_table not in self._tables().values():
            self._define_views()

    def folders_in_use(self) -> set[str]:
        """Return the ``data/<id>`` folders currently referenced by tables and views in the Spark catalog."""
        views = filter(self.spark.catalog.tableExists, self._views())
        files = (
            file
            for name in (*self._names(), *views)
            for file in self.spark.table(name).inputFiles()
        )
        return {
            folder
            for file in files
            for folder in re.findall(f"{DATA_FOLDER}/[0-9a-f]{{32}}", file)
        }

    def inventory(self, database: str = DATABASE) -> DataFrame:
        """List the registered relations with row and column counts, and whether each table is fully documented."""
        summaries = []
        for name in self._views():
            df = self.spark.table(name)
            summaries.append(
                _summarize_relation(df, name, "staging", "view", len(df.columns), None)
            )
        for name, table in self._tables().items():
            qualified_name = _quote_identifier(database, name)
            df, entry = self.spark.table(qualified_name), self.spark.catalog.getTable(
                qualified_name
            )
            fields = [
                field
                for field in df.schema
                if not (table.layout and field.name == table.layout.name)
            ]
            is_documented = all(
                [
                    entry.description,
                    *(field.metadata.get("comment") for field in fields),
                ]
            )
            summaries.append(
                _summarize_relation(
                    df, name, "marts", "table", len(fields), is_documented
                )
            )
        return reduce(DataFrame.union, summaries)

    def _names(self) -> dict[str, Table]:
        databases = [
            entry.removeprefix("name=")
            for entry in self.folder.names(REGISTRATIONS_DIR)
        ]
        tables = {
            _quote_identifier(database, name): table
            for database in databases
            for name, table in self._tables().items()
        }
        existing_names = filter(self.spark.catalog.tableExists, tables)
        return {
            name: tables[name]
            for name in existing_names
            if self._owner(name) == tables[name].folder.path
        }

    def _owner(self, name: str) -> str | None:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            OWNER_PROPERTY
        )

    def _define_views(self) -> None:
        for name, df in self._views().items():
            df.createOrReplaceTempView(name)

    def _create(self, name: str, table: Table, description: str) -> None:
        """Create an external table using partition discovery, so a location change applies to all partitions."""
        empty_df = table.read([])
        if table.layout:
            empty_df = empty_df.withColumn(
                table.layout.name, expr(table.layout.expression)
            )
        columns_ddl = ", ".join(
            f"{column} {dtype} COMMENT {sql_text(COLUMN_DESCRIPTIONS[column])}"
            for column, dtype in empty_df.dtypes
        )
        partition_clause = (
            f"PARTITIONED BY ({table.layout.name})" if table.layout else ""
        )
        ddl_session = self.spark.newSession()
        ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        ddl_session.sql(
            f"""CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} COMMENT {sql_text(description)}
            LOCATION {_get_table_location(table)} TBLPROPERTIES {_owner_property_sql(table)}"""
        )

    def _point(self, name: str, table: Table) -> None:
        self.spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES {_owner_property_sql(table)}"
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_get_table_location(table)}")


def _owner_property_sql(table: Table) -> str:
    return f"('{OWNER_PROPERTY}' = {sql_text(table.folder.path)})"


def _get_table_location(table: Table) -> str:
    """Return the table's single data folder as a SQL literal, creating an empty folder if it has no partitions."""
    paths = (
        path
        for partition_paths in table.locations().values()
        for path in partition_paths
    )
    folders = {path.rpartition("/")[0] if table.layout else path for path in paths}
    if len(folders) > 1:
        raise Refusal(
            f"{table.folder.path} was written in several steps; replace it whole to query it by name"
        )
    if not folders:
        table.folder.make("empty")
    return sql_text(next(iter(folders), table.folder / "empty"))


def _summarize_relation(
    df: DataFrame,
    name: str,
    layer: str,
    kind: str,
    column_count: int,
    is_documented: bool | None,
) -> DataFrame:
    return df.select(
        lit(name).alias("relation_name"),
        lit(layer).alias("layer"),
        lit(kind).alias("kind"),
        count("*").alias("row_count"),
        lit(column_count).alias("column_count"),
        lit(is_documented).cast("boolean").alias("described"),
    )
