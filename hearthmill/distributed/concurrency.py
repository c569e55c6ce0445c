"""Submit independent Spark jobs concurrently to improve executor utilization."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map `func` over `items` in threads that inherit the caller's job group, tags and scratch scope."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each call separately, because a wrapper holds a single mutable copy of the job properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run the callables concurrently and return their results in input order."""
    return map_concurrently(spark, lambda func: func(), funcs)


class ConcurrencyLimiter:
    """Throttles jobs that cache their input. Once all cores are saturated, extra jobs would only consume memory."""

    def __init__(self):
        self._running: list[int] = []
        self._changed = threading.Condition()

    @contextmanager
    def take(self, num_tasks: int, num_cores: int) -> Iterator[None]:
        """Block until a job with `num_tasks` tasks may start. Two jobs may always run, so one uses the other's idle time."""
        with self._changed:
            self._changed.wait_for(
                lambda: len(self._running) < 2 or sum(self._running) < 2 * num_cores
            )
            self._running.append(num_tasks)
        try:
            yield
        finally:
            with self._changed:
                self._running.remove(num_tasks)
                self._changed.notify_all()
