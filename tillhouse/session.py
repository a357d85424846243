"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many different query plans in one session, so cache generated code and share it between them.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let AQE use a shuffled hash join, which avoids sorting, when one side's partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def create_session(
    app_name: str = "tillhouse", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. Master, memory and partition counts are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool, so one table's straggler tasks don't leave the cluster idle.

    Results are returned in input order. On failure, pending actions are cancelled and the first error is
    raised once the running actions have finished.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def once_each(func: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Memoize `func` with a lock per item, so concurrent calls for the same item wait for the first to finish."""
    cached_func, locks = cache(func), {}

    def get_or_compute(item: Item) -> Result:
        with locks.setdefault(item, Lock()):
            return cached_func(item)

    return get_or_compute
