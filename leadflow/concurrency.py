"""Concurrent execution of independent Spark jobs, so that small jobs share the cluster."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Result = TypeVar("_Result")
_MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], _Result]]
) -> list[_Result]:
    """Run `jobs` in a thread pool and return their results in input order.

    Each job inherits the caller's job group, tags and scheduler pool.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
