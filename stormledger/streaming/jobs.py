"""Base class and helpers for streaming jobs: checkpointing and size-limited micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stormledger.session import is_local
from stormledger.sources.files import Folder
from stormledger.sources.inputs import INPUT_SCHEMAS

BATCH_BYTES = 16 << 30


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_landing(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the named input table's schema.

    Each micro-batch reads at most ``batch_bytes``, or a single oversized file, regardless of the backlog.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs. The output and checkpoint share a folder so they stay together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
        )
        settings = {}
        if is_local(self.spark):
            # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _temporary_conf_defaults(self.spark, settings):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(*streams, availableNow=True).awaitTermination()


def foreach_materialized_batch(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], None], path: str
) -> DataStreamWriter:
    """Configure ``foreachBatch`` for a callback that reads its micro-batch more than once.

    The batch is materialized as temporary Parquet under ``path``, so each read gets column pruning and bounded
    splits. By contrast, a cached partition is many times larger than its source and must be fetched in full.
    """
    folder = Folder(stream.sparkSession, path)

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with folder.drafts() as temp_dir:
            batch_df.write.parquet(staging_path := folder / f"{temp_dir}/batch")
            write_batch(
                batch_df.sparkSession.read.schema(batch_df.schema).parquet(
                    staging_path
                ),
                batch_id,
            )

    return stream.writeStream.foreachBatch(materialize_and_write)
