"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 9


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run jobs in a thread pool and return their results in input order.

    Jobs inherit the caller's job group and context. Boosting runs many short Spark jobs in
    sequence, so training one model at a time leaves most cores idle.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
