"""Run independent Spark jobs concurrently so that a small job doesn't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run all jobs to completion and return their results, or raise the first failure in argument order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inherit_job_group(job)) for job in jobs]
    return [future.result() for future in futures]
