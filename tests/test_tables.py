"""Table writes are atomic, and intermediate results go to the configured checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from stormledger.errors import ConcurrentWriteError, Refusal, SchemaMismatchError
from stormledger.schemas import INT, STRING, struct
from stormledger.sources.commits import VersionedFolder
from stormledger.sources.literals import literal_table
from stormledger.sources.scratch import materialize, scratch_root
from stormledger.sources.tables import PartitionSpec, Table
from tests.comparing import to_sorted_tuples

SCHEMA = struct(size=INT, name=STRING)


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(spark, values, SCHEMA)


@pytest.fixture(
    params=[None, PartitionSpec("bucket", "size")], ids=["plain", "partitioned"]
)
def table(spark, tmp_path, request):
    return Table(spark, str(tmp_path / "my table"), SCHEMA, request.param)


def test_replace_overwrites_and_append_keeps_duplicates(table, rows):
    table.append(rows((1, "a")))
    table.append(rows((1, "a"), (None, "b")))
    snapshot_df = table.read()
    table.replace(rows((3, "c")))
    assert to_sorted_tuples(snapshot_df) == [(1, "a"), (1, "a"), (None, "b")]
    assert to_sorted_tuples(table.read()) == [(3, "c")]


def test_replace_with_empty_input_preserves_schema(table, rows):
    table.replace(rows((1, "a")))
    table.replace(rows())
    assert table.read().schema == SCHEMA and table.read().isEmpty()


def test_failed_write_leaves_data_and_metadata_unchanged(spark, table, rows):
    table.replace(rows((1, "a")), {"load": 1})
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "int(id) AS size", "IF(id = 7, raise_error('lost'), 'x') AS name"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, {"load": 2})
    assert (to_sorted_tuples(table.read()), table.notes()) == ([(1, "a")], {"load": 1})


def test_write_reports_all_schema_mismatches_and_ignores_column_order(table, rows):
    table.replace(rows((1, "a")).select("name", "size"))
    with pytest.raises(SchemaMismatchError) as exc_info:
        table.replace(
            rows((2, "b")).select(col("size").cast("bigint"), lit(1).alias("bucket"))
        )
    assert exc_info.value.faults == {
        "name": "missing",
        "size": "wrong_type",
        "bucket": "extra",
    }
    assert table.read().columns == SCHEMA.names and to_sorted_tuples(table.read()) == [
        (1, "a")
    ]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, PartitionSpec("bucket", "size"))
    table.replace(rows((1, "a"), (2, "b"), (None, "c")))
    other_partition_files = table.read([1]).inputFiles()
    table.replace_partitions(rows((2, "new")), [2, None])
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "new")]
    assert table.read([1]).inputFiles() == other_partition_files


def test_append_rejects_changed_partitioning_or_schema(spark, table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(Refusal, match="replaced whole"):
        Table(
            spark, table.folder.path, SCHEMA, PartitionSpec("initial", "left(name, 1)")
        ).append(rows((2, "b")))
    with pytest.raises(Refusal, match="replaced whole"):
        Table(spark, table.folder.path, struct(name=STRING), table.layout).append(
            rows((2, "b")).drop("size")
        )


def test_superseded_folders_are_listed_but_not_deleted(table, rows):
    table.replace(rows((1, "a")))
    initial_locations = table.locations()
    assert table.superseded_folders() == []
    table.replace(rows((2, "b")))
    assert [table.superseded_folders()] == list(initial_locations.values())
    assert Path(table.superseded_folders()[0].removeprefix("file:")).exists()


def test_concurrent_commit_is_rejected(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for version in range(1, 12):
        base_commit = folder.latest()
        folder.commit({"number": version}, base_commit)
        assert folder.latest() == (version, {"number": version})
    with pytest.raises(ConcurrentWriteError):
        folder.commit({"number": 0}, base_commit)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(5)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))
