"""Run independent Spark jobs concurrently so that straggler tasks do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 16


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    Waits for all jobs before returning or raising, so no write is still running after a failure.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(min(len(jobs), MAX_THREADS)) as pool:
        targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply ``job`` concurrently to a few items, such as tables, and return results in order."""
    return run_concurrently(spark, *(partial(job, item) for item in items))
