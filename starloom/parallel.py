"""Submit independent Spark jobs concurrently so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def try_run_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_a_time: int | None = None,
) -> dict[Item, Future[Result]]:
    """Run ``action`` on the items concurrently and return completed futures, including failures.

    The threads inherit the caller's job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(at_a_time) as pool:
        return {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }


def run_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on the items concurrently, raising the first failure once all have finished."""
    return {
        item: future.result()
        for item, future in try_run_parallel(spark, action, items).items()
    }
