"""Submit independent Spark jobs concurrently so that short stages don't leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS_SETTING = "spark.staygauge.concurrentJobs"


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool. Return results in input order, or re-raise the first exception."""
    max_workers = int(spark.conf.get(CONCURRENT_JOBS_SETTING, "8"))
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        # Each call gets its own copy of the caller's context, job group and scheduler properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
