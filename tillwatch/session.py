"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 12

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

_SESSION_DEFAULTS = {
    "spark.app.name": "tillwatch",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, and codegen for wide tables often produces them.
    _METHOD_LIMIT: "8000",
    # One feature build generates several times more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the plan description after each stage, listing every column by default.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column operation triples the cost of building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session tuned for wide tables. The library also works with any other session.

    Master and resources are left to the deployment. ``settings`` extend or override the defaults.
    """
    return SparkSession.builder.config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile.

    An explicitly configured limit is left unchanged. The limit affects performance, not results.
    """
    if spark.conf.get(_METHOD_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(_METHOD_LIMIT, _SESSION_DEFAULTS[_METHOD_LIMIT])
    try:
        yield
    finally:
        spark.conf.unset(_METHOD_LIMIT)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that the Spark jobs run concurrently.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(min(max_workers, _MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Call independent functions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
