"""Concurrent execution of a job's independent writes."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run ``writes`` concurrently, wait for all of them, and raise if any failed.

    Intended for writes that are too small to saturate the cluster individually.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()
