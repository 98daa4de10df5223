"""Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These threads only block on Spark, so the pool size is independent of the driver's core count.
_MAX_CONCURRENT_ACTIONS = 16


def submit(spark: SparkSession, pool: Executor, action: Callable[[], T]) -> Future[T]:
    """Submit an action that inherits the caller's job group and tags, so cancellation propagates to it."""
    return pool.submit(inheritable_thread_target(spark)(action))


@contextmanager
def overlapping(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield `schedule(action, *dependencies)`, which runs an action once its dependencies have succeeded.

    On exit, wait for all actions to finish, then raise the first failure in submission order.
    """
    futures: list[Future] = []

    def schedule(action: Callable[[], T], *dependencies: Future) -> Future[T]:
        def run_after_dependencies() -> T:
            for dependency in dependencies:
                dependency.result()
            return action()

        futures.append(submit(spark, pool, run_after_dependencies))
        return futures[-1]

    # Actions depend only on earlier submissions, so the oldest can always run and the pool can't deadlock.
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        try:
            yield schedule
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run all actions concurrently to completion, then return their results or raise the first failure."""
    with overlapping(spark) as schedule:
        futures = [schedule(action) for action in actions]
    return [future.result() for future in futures]
