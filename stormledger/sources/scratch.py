"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stormledger.session import is_local
from stormledger.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="stormledger-", ignore_cleanup_errors=True
    )


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions can fall back to a temporary directory."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_scratch().name


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid4().hex}"


@cache
def _steps_folder(spark: SparkSession, root: str) -> str:
    return Folder(spark, root).make_temporary()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. The files are kept until the application exits.

    This truncates the lineage in a way that survives executor loss, and avoids recomputing a reused
    DataFrame. It also makes a join on a hot key safe: Spark broadcasts the result if its measured size
    is under the threshold, and otherwise can split the skewed partitions, which it can't do for a join
    that sits directly on an aggregate.
    """
    spark = df.sparkSession
    path = f"{_steps_folder(spark, scratch_root(spark))}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
