"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Result]], max_workers: int = 1
) -> Iterator[Result]:
    """Run up to ``max_workers`` tasks at a time and yield their results in input order.

    The threads only submit jobs, which inherit the caller's job group and scheduler pool. If a task
    fails, its exception is raised after the running tasks finish.
    """
    if max_workers == 1:
        yield from (task() for task in tasks)
        return
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        yield from (future.result() for future in futures)
