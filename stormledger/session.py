"""SparkSession setup for the CLI and tests. The jobs also run in any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above this many groups, sketches fall back to sort-based aggregation. State-decade groups exceed the default.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    # On a local disk, listing the year partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(
    local_cores: int | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` threads, or on the master set by ``spark-submit``."""
    conf = dict(SETTINGS)
    if local_cores:
        conf |= LOCAL_SETTINGS
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    return (
        SparkSession.builder.appName("stormledger")
        .config(map=conf | (overrides or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
