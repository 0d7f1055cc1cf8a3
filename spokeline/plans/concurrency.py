"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 16


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results. A failure is raised after all have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_concurrency: int
) -> list[Any]:
    """Run the actions in order, up to ``max_concurrency`` at a time, and return their results.

    An action starts once the one ``max_concurrency`` positions before it has succeeded. A failure is raised
    after the in-flight actions have finished.
    """
    results, futures = [], deque()
    with ThreadPoolExecutor(max_concurrency) as pool:
        for action in actions:
            if len(futures) == max_concurrency:
                results.append(futures.popleft().result())
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
    return results + [future.result() for future in futures]
