"""Backfill a streaming job by replaying historical data in arrival order, one chunk (delivery) at a time."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx, when

from stormledger.errors import Refusal
from stormledger.sources.files import Folder
from stormledger.sources.inputs import read_input
from stormledger.streaming.jobs import BATCH_BYTES, StreamJob, read_landing

ARRIVAL_ORDER = {"storm_details": "row_id", "storm_reports": "arrival_seq"}
DELIVERIES = 3
EXTENT = "extent.json"


def backfill(
    job: StreamJob,
    data_dir: str,
    *tables: str,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run a job on the unprocessed rows of the named input tables and return its result.

    The job stops after each delivery and restarts from its checkpoint, as it would on a daily schedule. Each delivery
    is processed in micro-batches of ``batch_bytes``. A subsequent call resumes from the checkpoint and picks up any
    new rows. New files can also be written directly to ``landing/<table>`` in the job's folder.
    """
    folder = Folder(job.spark, job.path)
    pending = {}
    for table in tables:
        _stage_new_rows(
            folder, table, read_input(job.spark, data_dir, table), deliveries
        )
        increment_dirs = (
            f"history/{table}/{increment}"
            for increment in folder.names(f"history/{table}")
        )
        pending[table] = [
            f"{path}/{name}"
            for path in increment_dirs
            for name in folder.names(path)
            if name != EXTENT
        ]
        folder.make(f"landing/{table}")
    streams = [
        read_landing(job.spark, folder / f"landing/{table}", table, batch_bytes)
        for table in tables
    ]
    for index in range(max(1, *map(len, pending.values()))):
        for table in tables:
            for delivery_dir in pending[table][index : index + 1]:
                folder.move(
                    delivery_dir,
                    f"landing/{table}/{delivery_dir.replace('/', '-').replace('=', '-')}",
                )
        job.catch_up(*streams)
    return job.read()


def _stage_new_rows(folder: Folder, table: str, df: DataFrame, deliveries: int) -> None:
    """Atomically stage rows above the high-water mark as a new increment, split into roughly equal deliveries."""
    order_col = col(ARRIVAL_ORDER[table])
    increments = folder.names(f"history/{table}")
    extent = (
        json.loads(folder.read_text(f"history/{table}/{increments[-1]}/{EXTENT}"))
        if increments
        else {"rows": 0}
    )
    is_new = order_col > extent["last"] if increments else lit(True)
    quantiles = [index / deliveries for index in range(deliveries)]
    total_count, new_count, high_water_mark, lower_bounds = df.agg(
        count("*"),
        count_if(is_new),
        F.max(order_col),
        percentile_approx(when(is_new, order_col), quantiles, 100),
    ).first()
    if total_count - new_count != extent["rows"]:
        raise Refusal(
            f"{table} has changed below its last delivered row, so {folder.path} can't follow it"
        )
    if new_count:
        delivery = sum(
            ((order_col >= bound).cast("int") for bound in lower_bounds[1:]), lit(0)
        )
        with folder.drafts() as temp_dir:
            writer = (
                df.filter(is_new)
                .withColumn("delivery", delivery)
                .write.partitionBy("delivery")
            )
            writer.parquet(folder / f"{temp_dir}/pack")
            folder.write_text(
                f"{temp_dir}/pack/{EXTENT}",
                json.dumps({"rows": total_count, "last": high_water_mark}),
            )
            folder.make(f"history/{table}")
            folder.move(f"{temp_dir}/pack", f"history/{table}/{len(increments):06d}")
