"""Run independent loads concurrently so that one load's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_LOADS = 6


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to every item in a thread pool and return the results in input order.

    If a call fails, the others still finish before its error is raised. The Spark jobs inherit the
    caller's job group, so cancelling the group cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_LOADS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
